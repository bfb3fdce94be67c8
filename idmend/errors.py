"""Errors raised by the jobs."""


class DataTestError(RuntimeError):
    """Raised when a data test fails, aborting the job before its next write."""
