"""Tests for the corpus operators. All texts, URLs and pages built by these tests are synthetic."""
