"""Predicates on a response's HTTP `status`. Null is a timeout and matches only `is_unconfirmed`."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandsync.functions.amounts import coalesce_zero


def is_success() -> Column:
    """Check for a 2xx status."""
    return coalesce_zero("status").between(200, 299)


def is_rate_limited() -> Column:
    """Check for HTTP 429 (Too Many Requests)."""
    return F.col("status").eqNullSafe(HTTPStatus.TOO_MANY_REQUESTS.value)


def is_rejected() -> Column:
    """Check for a non-retryable client error: any 4xx status except 429."""
    return coalesce_zero("status").between(400, 499) & ~is_rate_limited()


def is_unconfirmed() -> Column:
    """Check for a timeout or server error, which leaves the outcome of the write unknown."""
    return F.col("status").isNull() | (F.col("status") >= 500)
