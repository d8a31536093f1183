"""Custom exceptions raised by the library."""


class SourceError(ValueError):
    """An input table is missing or lacks a required column."""


class DataCheckError(ValueError):
    """The data failed a validation check that must pass before a result is published."""
