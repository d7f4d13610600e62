"""Tests for matching captures to effective-dated URL lists. All hosts and lists are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from demandsync.llm.url_lists import flag_blocked_captures, build_validity_intervals
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_sorted

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp_ntz,"
    " expires_at timestamp_ntz"
)
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"


def day_to_timestamp(day_offset: float | None) -> datetime | None:
    return None if day_offset is None else datetime(2024, 9, 1) + timedelta(day_offset)


def create_entries_df(spark, rows):
    return create_df(
        spark,
        ENTRIES_SCHEMA,
        [
            (*row[:3], day_to_timestamp(row[3]), day_to_timestamp(row[4]))
            for row in rows
        ],
    )


def run_judge_captures(spark, captures, entries):
    captures_df = create_df(
        spark,
        CAPTURES_SCHEMA,
        [
            (page_id, url, day_to_timestamp(day))
            for page_id, (url, day) in enumerate(captures)
        ],
    )
    return flag_blocked_captures(
        with_conflicting_columns(captures_df), create_entries_df(spark, entries)
    )


def test_entry_is_valid_until_expired_or_superseded(spark):
    entries = [
        ("x", "A.test.", "block", None, None),
        ("x", "a.test", "remove", 2, None),
        ("x", "a.test", "allow", 4, None),
        ("x", "a.test", "block", 4, 5),
        ("x", "a.test", "block", 4, 6),
        ("x", "https://a.test/", "allow", 8, 20),
        ("x", "a.test", "block", 9, None),
        ("x", "a.test", "block", 9, None),
        (None, "a.test", "block", 3, 1),
        ("x", None, "block", 1, None),
        ("x", "/path", "block", 1, None),
        ("x", "b.test", None, 1, None),
    ]
    intervals_df = build_validity_intervals(create_entries_df(spark, entries))
    assert collect_sorted(
        intervals_df, "pattern", "valid_from", "valid_to", "action"
    ) == [
        ("a.test", None, day_to_timestamp(2), "block"),
        ("a.test", day_to_timestamp(4), day_to_timestamp(6), "block"),
        ("a.test", day_to_timestamp(8), day_to_timestamp(9), "allow"),
        ("a.test", day_to_timestamp(9), None, "block"),
    ]


def test_most_specific_active_entry_takes_precedence(spark):
    entries = [
        ("spam", "bad.test", "block", 1, None),
        ("spam", "bad.test", "remove", 5, None),
        ("spam", "bad.test", "block", 7, None),
        ("appeals", "bad.test/news", "allow", 2, 3),
        (None, "shop.test", "block", None, 4),
    ]
    cases = [
        ("http://bad.test/", 0.99, False, None),
        ("http://bad.test/", 1, True, "bad.test"),
        ("http://bad.test/", 1, True, "bad.test"),
        ("http://bad.test/", 5, False, None),
        ("http://bad.test/", None, True, "bad.test"),
        (" HTTPS://me@WWW.Bad.Test.:8080/a?b#c", 8, True, "bad.test"),
        ("http://notbad.test/?u=me@bad.test", 2, False, None),
        ("http://bad.test/news/1", 2, False, "bad.test/news"),
        ("http://bad.test/news/1", 3, True, "bad.test"),
        ("http://bad.test/newsletter", 2, True, "bad.test"),
        ("http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000, 2, True, "bad.test"),
        ("shop.test", -9999, True, "shop.test"),
        ("shop.test", None, False, None),
        ("", 2, False, None),
        (None, None, False, None),
    ]
    flagged_df = run_judge_captures(spark, [case[:2] for case in cases], entries)
    actual = collect_sorted(flagged_df, "page_id", "blocked", "pattern", "capture")
    assert [row[1:] for row in actual] == [(*case[2:], "mine") for case in cases]


def test_blocked_flags_match_changelog_replay_with_skewed_hosts(spark):
    rng = Random(0)
    hosts = ["hot.test"] * 4 + ["a.test", "b.test"]
    changelog = [
        (
            rng.choice("xy"),
            rng.choice(hosts),
            rng.choice(["block", "remove"]),
            day,
            day + 4,
        )
        for day in range(120)
    ]
    captures = [(rng.choice(hosts), rng.randrange(130)) for _ in range(400)]

    def is_blocked(host: str, day: int) -> bool:
        latest_by_list = {
            entry[0]: entry
            for entry in changelog
            if entry[1] == host and entry[3] <= day
        }
        return any(
            entry[2] == "block" and day < entry[4] for entry in latest_by_list.values()
        )

    actual = collect_sorted(
        run_judge_captures(spark, captures, changelog), "page_id", "blocked"
    )
    assert [blocked for _, blocked in actual] == [
        is_blocked(*capture) for capture in captures
    ]


def test_handles_empty_input(spark):
    assert collect_sorted(
        run_judge_captures(spark, [("a.test", 1)], []), "blocked"
    ) == [(False,)]
    assert run_judge_captures(spark, [], [("x", "a.test", "block", 1, None)]).isEmpty()
