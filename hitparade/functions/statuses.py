"""Predicates on the HTTP status, which is logged as a string and may not be a single valid code."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rlike


def _matches(status: Column | str, pattern: str) -> Column:
    return coalesce(rlike(status, lit(pattern)), lit(False))


def is_server_error(status: Column | str = "http_status") -> Column:
    """Return true for an exact 5xx code; false for null, padded or multi-valued statuses."""
    return _matches(status, r"\A5[0-9]{2}\z")


def is_success(status: Column | str = "http_status") -> Column:
    """Return true for an exact 2xx or 3xx code; false for anything else."""
    return _matches(status, r"\A[23][0-9]{2}\z")
