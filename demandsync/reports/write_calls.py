"""Reports on write request outcomes: delivery lag, unresolved failures and rate limiting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsync.functions.amounts import coalesce_zero
from demandsync.functions.dates import seconds_between
from demandsync.functions.json_text import build_struct
from demandsync.functions.status import is_rate_limited, is_success, is_unconfirmed
from demandsync.operators.groups import (
    add_running_aggregates,
    flag_rows,
    max_before,
    min_after,
)
from demandsync.schemas import ORDER_KEY
from demandsync.session import materialize
from demandsync.sources.responses import deduplicate_responses

# The sender's retry policy: the retry limit, and the delay when a response has no Retry-After.
MAX_RETRIES = 5
DEFAULT_WAIT_SECONDS = 1

_CALL_SORT_COLUMNS = ["received_at", "response_id"]


def _get_distinct_calls(responses: DataFrame) -> DataFrame:
    return materialize(deduplicate_responses(responses.drop("request_body", "body")))


def find_unresolved_failures(responses: DataFrame) -> DataFrame:
    """Return orders whose last write failed, summarizing the failures since their last success."""
    calls = add_running_aggregates(
        _get_distinct_calls(responses),
        ORDER_KEY,
        _CALL_SORT_COLUMNS,
        later_success=min_after(F.when(is_success(), True)),
    )
    sort_key = F.struct(*_CALL_SORT_COLUMNS)
    trailing_calls = calls.filter(F.col("later_success").isNull()).groupBy(*ORDER_KEY)
    return trailing_calls.agg(
        F.count_if(~is_success()).alias("failures"),
        F.min(F.when(~is_success(), F.col("received_at"))).alias("first_failed_at"),
        F.max("received_at").alias("last_failed_at"),
        F.max_by("method", sort_key).alias("last_method"),
        F.max_by("status", sort_key).alias("last_status"),
        F.bool_or(is_success()).alias("ever_succeeded"),
        F.max_by("response_id", sort_key).alias("last_response_id"),
    ).filter(F.col("failures") > 0)


def find_rate_limit_episodes(
    responses: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Return one row per run of consecutive rate-limited attempts for the same order and method.

    Attempts are grouped into runs by the next response that was not rate-limited.
    """
    outcome = build_struct(call=F.struct(*_CALL_SORT_COLUMNS), succeeded=is_success())
    write_key = [*ORDER_KEY, "method"]
    calls = add_running_aggregates(
        _get_distinct_calls(responses),
        write_key,
        _CALL_SORT_COLUMNS,
        ended_by=min_after(F.when(~is_rate_limited(), outcome)),
    )
    retry_after_seconds = F.regexp_extract(
        "retry_after", r"\A *([0-9]{1,9}) *\z", 1
    ).try_cast("bigint")
    episodes = (
        calls.filter(is_rate_limited())
        .groupBy(*write_key, "ended_by")
        .agg(
            F.min_by("response_id", F.struct(*_CALL_SORT_COLUMNS)).alias(
                "first_response_id"
            ),
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            F.count("*").alias("attempts"),
            F.sum(F.coalesce(retry_after_seconds, F.lit(DEFAULT_WAIT_SECONDS))).alias(
                "wait_seconds"
            ),
        )
    )
    return episodes.select(
        "first_response_id",
        *write_key,
        "started_at",
        "ended_at",
        "attempts",
        "wait_seconds",
        (F.col("attempts") > max_retries).alias("exhausted"),
        F.coalesce("ended_by.succeeded", F.lit(False)).alias("recovered"),
    )


def _filter_possible_creates(responses: DataFrame) -> DataFrame:
    return responses.filter(
        (F.col("method") == "POST") & (is_success() | is_unconfirmed())
    )


def find_due_retries(
    requests: DataFrame, failures: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the due `requests` for orders in `failures`, joined with their failure details.

    `may_duplicate` flags a create request if an earlier attempt was, or may have been, accepted.
    """
    possible_creates = (
        _filter_possible_creates(responses).select(*ORDER_KEY, "method").distinct()
    )
    return flag_rows(
        requests.join(failures, ORDER_KEY),
        "may_duplicate",
        possible_creates,
        possible_creates.columns,
    )


def find_duplicate_creates(responses: DataFrame) -> DataFrame:
    """Return refs with more than one create request that was, or may have been, accepted."""
    creates = (
        deduplicate_responses(_filter_possible_creates(responses))
        .groupBy(*ORDER_KEY)
        .agg(
            F.count_if(is_success()).alias("accepted"),
            F.count_if(is_unconfirmed()).alias("unconfirmed"),
            F.min("received_at").alias("first_sent_at"),
            F.max("received_at").alias("last_sent_at"),
        )
    )
    return creates.filter(F.col("accepted") + F.col("unconfirmed") > 1)


def compute_delivery_lag(
    requests: DataFrame, responses: DataFrame, digests: DataFrame
) -> DataFrame:
    """Return one row per logged request with its attempt count and time to acceptance.

    Each response is matched to the latest request with the same order, method and digest that was
    emitted at or before the response arrived. This as-of join unions both into one timeline to
    avoid comparing every response with every request.
    """
    write_key = [*ORDER_KEY, "method"]
    match_key = [*write_key, "body_digest"]
    request_sort_key = F.struct("emitted_at", "request_id")
    request_events = requests.select(
        *match_key, F.col("emitted_at").alias("at"), request_sort_key.alias("request")
    )
    response_events = deduplicate_responses(responses).join(digests, "response_id")
    timeline = request_events.unionByName(
        response_events.select(
            *match_key, F.col("received_at").alias("at"), is_success().alias("accepted")
        ),
        allowMissingColumns=True,
    )
    # Requests have a null `accepted`, so they sort before responses with the same timestamp.
    matched_events = add_running_aggregates(
        materialize(timeline.filter(F.col("body_digest").isNotNull())),
        match_key,
        ["at", "accepted"],
        answered=max_before(F.col("request")),
    )
    attempts = (
        matched_events.filter(F.col("accepted").isNotNull())
        .groupBy("answered.request_id")
        .agg(
            F.count("*").alias("attempts"),
            F.min("at").alias("first_attempt_at"),
            F.min(F.when(F.col("accepted"), F.col("at"))).alias("accepted_at"),
        )
    )
    latest_requests = requests.groupBy(write_key).agg(
        F.max(request_sort_key)["request_id"].alias("request_id")
    )
    state = (
        F.when(F.col("accepted_at").isNotNull(), "accepted")
        .when(F.col("attempts").isNull(), "never_attempted")
        .otherwise("failed")
    )
    requests_with_attempts = requests.join(attempts, "request_id", "left")
    return flag_rows(
        requests_with_attempts, "is_latest", latest_requests, ["request_id"]
    ).select(
        "request_id",
        *write_key,
        "emitted_at",
        coalesce_zero("attempts").alias("attempts"),
        "first_attempt_at",
        "accepted_at",
        F.floor(seconds_between(F.col("emitted_at"), F.col("accepted_at")))
        .cast("bigint")
        .alias("lag_seconds"),
        state.alias("state"),
        (~F.col("is_latest")).alias("superseded"),
    )
