"""Retail analyses implemented as DataFrame transformations. Reading and writing data is left to the caller."""
