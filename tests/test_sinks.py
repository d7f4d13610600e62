from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from demandsync.schemas import REQUESTS_SCHEMA
from demandsync.sinks.batches import BatchLog, CompactedLog, KeyedTable
from demandsync.sinks.documents import OrderDocuments
from demandsync.sinks.outbox import Outbox
from tests.support import to_multiset, create_df, collect_sorted
from tests.worked_example import DAY

SCHEMA = "key int, value int"


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    assert log.read().isEmpty()
    log.append(0, create_df(spark, SCHEMA, [(1, 1)]))
    log.append(0, create_df(spark, SCHEMA, [(2, 2)]))
    log.append(1, create_df(spark, SCHEMA, []))
    assert collect_sorted(log.read(), "batch", "key") == [(0, 1)]
    assert log.next_batch_id() == 2


def test_compacted_log_reads_all_rows_from_latest_snapshot_and_later_batches(
    spark, tmp_path
):
    log = CompactedLog(spark, str(tmp_path / "log"), SCHEMA, ["key"], snapshot_every=3)
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 6]:
        log.append(batch_id, create_df(spark, SCHEMA, [(batch_id % 2, batch_id)] * 2))
    assert to_multiset(log.read()) == {
        (batch_id % 2, batch_id): 2 for batch_id in range(7)
    }
    input_dirs = {tuple(file.split("/")[-3:-1]) for file in log.read().inputFiles()}
    assert input_dirs == {("log_snapshots", "batch=5"), ("log", "batch=6")}


def test_keyed_table_matches_dict_model_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=3)
    rng, model, expected_versions = Random(0), {}, []
    for batch_id in range(8):
        changed_keys = rng.sample([None, 1, 2, 3], 2)
        changes = {key: rng.sample(range(9), rng.randrange(3)) for key in changed_keys}
        rows = [(key, value) for key, values in changes.items() for value in values]
        keys_df = create_df(spark, "key int", [(key,) for key in changes])
        table.replace(batch_id, keys_df, create_df(spark, SCHEMA, rows))
        model |= changes
        expected_versions.append(
            {(key, value): 1 for key, values in model.items() for value in values}
        )

    assert table.snapshots.batch_ids() == [2, 5]
    assert [
        to_multiset(table.read(before=batch_id + 1)) for batch_id in range(8)
    ] == expected_versions


def test_interrupted_merge_preserves_previous_table_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(0, create_df(spark, SCHEMA, [(1, 1)]))

    # A writer that crashes during commit leaves data files without the _SUCCESS marker.
    uncommitted_df = create_df(spark, SCHEMA, [(1, 2)]).withColumn(
        "removed", F.lit(False)
    )
    uncommitted_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{tmp_path}/changes/batch=1")
    assert collect_sorted(table.read(), "key", "value") == [(1, 1)]

    table.upsert(table.changes.next_batch_id(), create_df(spark, SCHEMA, [(1, 3)]))
    assert collect_sorted(table.read(), "key", "value") == [(1, 3)]


def requests(spark, **bodies_by_ref: str):
    rows = [(1, ref, DAY, "POST", None, 0, body) for ref, body in bodies_by_ref.items()]
    return create_df(spark, REQUESTS_SCHEMA, rows)


def test_outbox_emits_changes_and_removes_only_in_scope_requests(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path))
    outbox.publish(requests(spark, a="1", b="1", c="1", d="1"))
    outbox.publish(
        requests(spark, a="1", b="2"), covered=lambda df: df.filter("ref <> 'd'")
    )

    second_batch_df = outbox.history().filter("batch = 1")
    assert collect_sorted(second_batch_df, "ref", "body", "removed") == [
        ("b", "2", False),
        ("c", None, True),
    ]
    assert collect_sorted(outbox.standing(), "ref", "body") == [
        ("a", "1"),
        ("b", "2"),
        ("d", "1"),
    ]


def test_outbox_publish_is_idempotent_per_batch(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path))
    for body in "12":
        outbox.publish(requests(spark, a=body), batch_id=20241020)
    assert collect_sorted(outbox.history(), "batch", "body") == [(20241020, "1")]
    with pytest.raises(ValueError, match="before batch 20241020"):
        outbox.publish(requests(spark, a="3"), batch_id=5)


def test_merge_rewrites_only_changed_documents(spark, tmp_path):
    table = OrderDocuments(spark, str(tmp_path))
    table.merge(requests(spark, a="1", b="1"))
    table.merge(requests(spark, a="1", b="2"))
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/changes/batch=1"), "ref") == [
        ("b",)
    ]
    assert collect_sorted(table.read(), "ref", "sent_body") == [("a", "1"), ("b", "2")]
