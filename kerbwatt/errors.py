"""Custom exceptions and error helpers for the jobs."""

from py4j.protocol import Py4JJavaError


class DataError(ValueError):
    """Raised when data violates a constraint that a job relies on. The job stops before overwriting its output."""


def root_cause(error: Py4JJavaError) -> str:
    """Return the message of a JVM exception's root cause."""
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause.getMessage()
