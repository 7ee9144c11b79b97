"""Streams over small landed loads, with a restart and late lines, equal the batch result."""

import os
from datetime import date

import pytest

from tests.conftest import assert_same_rows
from tests.rows import frame, line
from tillroll.functions.columns import with_time_fields
from tillroll.operators import kpis, quality
from tillroll.session import run_dir
from tillroll.streaming import batches
from tillroll.streaming import kpis as sk
from tillroll.streaming import quality as sq
from tillroll.streaming.sources import pos_line_stream

NOW = {"availableNow": True}

FIRST = [
    line(1, "2026-01-05 10:00:00", store="A", sales=100, txn="T1"),
    line(2, "2026-01-05 10:00:00", store="A", sales=100, txn="T1"),  # a repeat: counts twice
    line(3, "2026-01-13 10:00:00", store="B", sales=300, cost=None, txn="T2"),
    line(4, None, store="B", txn="T3"),
]
LATE = [
    line(5, "2026-01-06 12:00:00", store="B", sales=700, loaded="2026-01-20 00:00:00", txn="T4"),  # late
    line(6, "2026-01-14 12:00:00", store=None, sales=50, txn="T5"),
]


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_store_stream_survives_restart_and_takes_late_lines(spark):
    run = run_dir(spark, "test_stream")
    landing, table, ckpt = f"{run}/landing", f"{run}/table", f"{run}/ckpt"
    frame(spark, FIRST).write.parquet(landing)
    _run(sk.start_store_ranking(pos_line_stream(spark, landing, 1), table, ckpt, NOW))
    frame(spark, LATE).write.mode("append").parquet(landing)
    _run(sk.start_store_ranking(pos_line_stream(spark, landing, 1), table, ckpt, NOW))
    # A third run with nothing new changes nothing.
    _run(sk.start_store_ranking(pos_line_stream(spark, landing, 1), table, ckpt, NOW))
    expected = kpis.store_ranking(with_time_fields(frame(spark, FIRST + LATE))).select(*sk.STORE_RANKING_COLUMNS)
    assert_same_rows(sk.read_store_ranking(spark, table).collect(), expected.collect())
    w02 = {r.store: r.sales_rank for r in sk.read_store_ranking(spark, table).collect() if r.week_label == "2026-W02"}
    assert w02 == {"B": 1, "A": 2}


def test_quality_stream_equals_batch_report(spark):
    run = run_dir(spark, "test_stream")
    landing, ckpt = f"{run}/landing", f"{run}/ckpt"
    counts, keys = f"{run}/counts", f"{run}/keys"
    frame(spark, FIRST).write.parquet(landing)
    for q in sq.start_quality_streams(pos_line_stream(spark, landing, 1), counts, keys, ckpt, NOW):
        _run(q)
    frame(spark, LATE + FIRST[:1]).write.mode("append").parquet(landing)
    for q in sq.start_quality_streams(pos_line_stream(spark, landing, 1), counts, keys, ckpt, NOW):
        _run(q)
    everything = frame(spark, FIRST + LATE + FIRST[:1])
    got = sq.current_findings(spark, everything.columns, counts, keys)
    assert_same_rows(got.collect(), quality.quality_report(everything).collect())


def test_key_counts_add_up_and_a_replayed_batch_counts_nothing_twice(spark):
    schema = "transaction_id STRING, date DATE, n BIGINT"
    path = f"{run_dir(spark, 'test_key_counts')}/keys"
    monday, tuesday, wednesday = date(2026, 1, 5), date(2026, 1, 6), date(2026, 1, 7)
    # Lines with a repeated key after each batch: T1 twice; T1 3 times and null 3 times; T2 5 times more.
    steps = [([("T1", monday, 2), (None, None, 1)], 2), ([("T1", monday, 1), ("T2", tuesday, 1), (None, None, 2)], 6),
             ([("T2", tuesday, 4), ("T3", wednesday, 1)], 11)]
    for batch_id, (rows, repeated) in enumerate(steps):
        for _ in range(2):  # the second time is a replay
            batches.add_key_counts(spark.createDataFrame(rows, schema), path, ["transaction_id"], batch_id)
            assert batches.repeated_lines(spark, path) == repeated


def test_a_batch_stopped_halfway_is_not_read_and_its_replay_completes_it(spark, monkeypatch):
    monkeypatch.setattr(batches, "SNAPSHOT_EVERY", 3)
    path, schema = f"{run_dir(spark, 'test_batches')}/table", "week STRING, total BIGINT"
    totals = {}
    for batch_id in range(8):
        changed = {f"W{batch_id % 3}": batch_id, None: 10 * batch_id}
        rows = spark.createDataFrame(list(changed.items()), schema)
        batches.write_batch(rows, path, ["week"], batch_id)
        # A stop before the write is complete leaves files without Spark's mark.
        (folder,) = [n for n, b in batches.finished_folders(spark, path).items() if b == batch_id]
        os.remove(f"{path}/{folder}/_SUCCESS")
        if totals:
            assert {r.week: r.total for r in batches.read_current(spark, path, ["week"]).collect()} == totals
        batches.write_batch(rows, path, ["week"], batch_id)
        totals |= changed
        assert {r.week: r.total for r in batches.read_current(spark, path, ["week"]).collect()} == totals


@pytest.mark.parametrize("start, read, keys", [
    (sk.start_weekly_store_kpis, lambda s, t: sk.read_kpi_table(s, t, sk.STORE_KEYS), sk.STORE_KEYS),
    (sk.start_dept_category_kpis, lambda s, t: sk.read_kpi_table(s, t, sk.DEPT_CATEGORY_KEYS), sk.DEPT_CATEGORY_KEYS)])
def test_a_stream_that_dies_in_a_write_ends_equal_to_the_batch_result(spark, monkeypatch, start, read, keys):
    run = run_dir(spark, "test_stream")
    landing, table, ckpt = f"{run}/landing", f"{run}/table", f"{run}/ckpt"
    frame(spark, FIRST).write.parquet(landing)
    _run(start(pos_line_stream(spark, landing, 1), table, ckpt, NOW))
    frame(spark, LATE).write.mode("append").parquet(landing)
    real = sk.write_batch

    def die_after_write(rows, path, keys, batch_id):
        real(rows, path, keys, batch_id)
        (folder,) = [n for n, b in batches.finished_folders(spark, path).items() if b == batch_id]
        os.remove(f"{path}/{folder}/_SUCCESS")
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made up for the test"):
        patch.setattr(sk, "write_batch", die_after_write)
        start(pos_line_stream(spark, landing, 1), table, ckpt, NOW).awaitTermination()
    _run(start(pos_line_stream(spark, landing, 1), table, ckpt, NOW))
    expected = kpis.kpis(with_time_fields(frame(spark, FIRST + LATE)), keys)
    assert_same_rows(read(spark, table).collect(), expected.collect())
