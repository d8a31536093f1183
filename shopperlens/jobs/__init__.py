"""Batch jobs that publish or maintain tables. Each is safe to rerun, including after an interrupted run."""
