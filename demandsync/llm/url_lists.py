"""Check each capture against the blocklists and allowlists in effect at its fetch time.

A list is a change log of entries `(list_name, pattern, action, effective_at, expires_at)`. A
pattern is a domain, including its subdomains, optionally followed by whole path segments. The
action is `block`, `allow` or `remove`. All time columns must have the same timestamp type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsync.llm.tables import join_lookup, materialize_table, restore_columns, wrap
from demandsync.operators.groups import (
    add_running_aggregates,
    add_range_partitioned_aggregates,
    max_before,
    min_after,
)

# In ascending order of priority, used to break ties between entries.
_ACTIONS = ("remove", "allow", "block")
# Scheme, user and port are optional and skipped; the capture groups are the host and the path.
_URL_PATTERN = (
    r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)
_RULE_KEY = ["list_name", "pattern"]


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _action_priority(action: Column) -> Column:
    return F.array_position(F.lit(list(_ACTIONS)), action)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries into half-open validity intervals `[valid_from, valid_to)`.

    An entry is valid until it expires or is superseded by the next entry for its list and pattern.
    A null `effective_at` or `valid_to` leaves that end unbounded. For entries with the same
    timestamp, precedence is `block`, `allow`, `remove`, with ties broken by the latest expiry.
    Entries without a host or a known action are ignored. A null `list_name` is a list of its own.
    """
    labels = _host_labels(F.col("pattern"))
    segments = _path_segments(F.col("pattern"))
    ranked_entry = F.struct(
        _action_priority(F.col("action")),
        F.col("expires_at").isNull(),
        "expires_at",
        "action",
    )
    changes = materialize_table(
        entries.filter((F.size(labels) > 0) & F.col("action").isin(*_ACTIONS))
        .groupBy(
            "list_name",
            _build_pattern(labels, segments).alias("pattern"),
            F.size(labels).alias("n_labels"),
            F.size(segments).alias("n_segments"),
            F.col("effective_at").alias("valid_from"),
        )
        .agg(F.max(ranked_entry).alias("terms"))
    )
    with_next = add_running_aggregates(
        changes, _RULE_KEY, ["valid_from"], next_at=min_after(F.col("valid_from"))
    )
    intervals = with_next.select(
        *_RULE_KEY,
        "n_labels",
        "n_segments",
        "terms.action",
        "valid_from",
        F.least("terms.expires_at", "next_at").alias("valid_to"),
    )
    is_non_empty = F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(True))
    return intervals.filter((F.col("action") != "remove") & is_non_empty)


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `blocked` and the entry that determined it to each capture `(url, fetched_at, ...)`.

    The entry's `list_name`, `pattern`, `action`, `valid_from` and `valid_to` are null if no entry
    was active; added columns replace any of the same name. Multiple active entries are ranked by
    longest domain, then longest path, then `block` over `allow`, then greatest list name.

    Every input row is returned once, including duplicates. A null or hostless URL is not blocked.
    A capture with a null `fetched_at` is checked against open-ended entries only.
    """
    intervals = materialize_table(build_validity_intervals(entries))
    capture_key = F.struct("url", "fetched_at").alias("capture")
    active = _as_of_join(
        _match_patterns(captures.select(capture_key), intervals), intervals
    )
    precedence = F.struct(
        "n_labels", "n_segments", _action_priority(F.col("action")), "list_name"
    )
    entry_cols = [*_RULE_KEY, "action", "valid_from", "valid_to"]
    best_matches = active.groupBy("capture").agg(
        F.max_by(F.struct(*entry_cols), precedence).alias("entry")
    )
    joined = join_lookup(wrap(captures, capture_key), best_matches, "capture", "left")
    is_blocked = F.col("entry.action").eqNullSafe("block")
    return restore_columns(
        joined,
        {"blocked": is_blocked} | {name: F.col("entry")[name] for name in entry_cols},
    )


def _match_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the list and pattern of every entry that matches a capture's URL, ignoring time.

    Each URL is exploded into its domain suffixes and path prefixes, up to the maximum pattern
    depth, so matching becomes an equi-join. Top-level domains and large hosts are hot keys.
    """
    max_labels, max_segments = intervals.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()
    url = F.col("capture.url")
    labels = F.col("labels")
    segments = F.col("segments")
    suffix_lengths = F.sequence(
        F.lit(1), F.least(F.size(labels), F.lit(max_labels or 1))
    )
    prefix_lengths = F.sequence(
        F.lit(0), F.least(F.size(segments), F.lit(max_segments or 0))
    )
    pattern = _build_pattern(
        F.slice(labels, -F.col("suffix"), F.col("suffix")),
        F.slice(segments, 1, F.col("prefix")),
    )
    candidates = (
        captures.withColumns(
            {"labels": _host_labels(url), "segments": _path_segments(url)}
        )
        .filter(F.size(labels) > 0)
        .withColumn("suffix", F.explode(suffix_lengths))
        .withColumn("prefix", F.explode(prefix_lengths))
        .select("capture", pattern.alias("pattern"))
    )
    return join_lookup(candidates, intervals.select(*_RULE_KEY).distinct(), "pattern")


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe to the interval for its list and pattern that contains its fetch time.

    Both sides are unioned and sorted, and each probe takes the latest preceding interval. The rows
    are range-partitioned evenly, so frequently crawled or updated hosts do not cause skew.
    """
    fetched_at = F.col("capture.fetched_at")
    interval = F.struct(
        *_RULE_KEY, "valid_from", "valid_to", "action", "n_labels", "n_segments"
    )
    start_events = intervals.select(
        *_RULE_KEY,
        F.lit(False).alias("undated"),
        F.col("valid_from").alias("at"),
        F.lit(False).alias("is_probe"),
        interval.alias("interval"),
    )
    probe_events = probes.withColumns(
        {"undated": fetched_at.isNull(), "at": fetched_at, "is_probe": F.lit(True)}
    )
    timeline = add_range_partitioned_aggregates(
        start_events.unionByName(probe_events, allowMissingColumns=True),
        [],
        [*_RULE_KEY, "undated", "at", "is_probe"],
        {"latest": max_before(F.col("interval"))},
    )
    latest = F.col("latest")
    is_match = (
        latest["list_name"].eqNullSafe(F.col("list_name"))
        & (latest["pattern"] == F.col("pattern"))
        & (latest["valid_to"].isNull() | (fetched_at < latest["valid_to"]))
    )
    return timeline.filter(F.col("is_probe") & is_match).select("capture", "latest.*")
