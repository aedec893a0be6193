"""The rate-limited backlog, stream state and windows that close, with stops and many batches."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from loglens.plans import streams
from loglens.sources.tables import MESSAGES_SCHEMA, log_messages
from loglens.streaming import jobs
from tests.oracle import assert_same

START = datetime(2024, 3, 1)


def message(offset: int, second: int, value: bytes | None = b"a||x", partition: int = 0):
    return None, value, "t", partition, offset, START + timedelta(seconds=second)


def test_rate_limit_takes_every_message_once_in_bounded_steps(spark, sf0001):
    taken = streams.stream_rate_limit(spark, sf0001)
    assert all(row.last_offset - row.first_offset < 30 for row in taken.collect())
    assert_same(taken, sf0001, streams.STREAM_RATE_LIMIT_SQL)


@pytest.mark.parametrize("cuts", [[], [3], [1, 2, 5, 6]])
def test_windows_are_corrected_for_late_lines_whatever_the_batches(spark, scratch, cuts):
    rows = [message(0, 5), message(1, 31, None), message(2, 7), message(3, 40), message(4, 65), message(5, 59),
            message(6, 66), message(0, 3, partition=1)]
    store = f"{scratch}/in"
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):       # one batch each, with a copy of an old message
        spark.createDataFrame(rows[a:b] + rows[:1], MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(store)
        stream = spark.readStream.schema(MESSAGES_SCHEMA).parquet(store)
        jobs.run(jobs.close_windows(spark, stream, f"{scratch}/job"))
    got = Counter()
    for row in streams.read_batches(spark, f"{scratch}/job", "published").collect():
        got[row.w - 1709251200 // 30, "on_time"] += row.on_time
        got[row.w - 1709251200 // 30, "late"] += row.late
    # The window from second 60 on is still open, as is the only one of the other partition.
    assert +got == {(0, "on_time"): 1, (0, "late"): 1, (1, "on_time"): 1, (1, "late"): 1}
    last = jobs.state(spark, f"{scratch}/job")
    still_open = last.read("open_windows", last.latest_before()).collect()
    assert sorted((row.partition, row.on_time) for row in still_open) == [(0, 2), (1, 1)]


def test_registry_updates_write_only_what_changed(spark, scratch):
    registry = spark.createDataFrame([("a", 5, "1"), ("z", 1, "0")], "host string, hit_count bigint, status string")
    for rows in ([message(0, 0), message(1, 1)], [message(1, 1), message(2, 2, b"b||")]):
        spark.createDataFrame(rows, MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(MESSAGES_SCHEMA).parquet(f"{scratch}/in")
        jobs.run(jobs.registry_updates(spark, stream, registry, f"{scratch}/job"))
    changes = sorted(tuple(row) for row in spark.read.parquet(f"{scratch}/job/changes").where("hit_count > 0").collect())
    assert changes == [("a", 7, "1", 0), ("b", 1, "0", 1)]


def test_archived_messages_keep_line_breaks(spark, scratch):
    # Made-up values that look like the marks of the archive.
    values = ["a||1\n2", "a||\\n", "a||\\b\\", "\n", "", "a||\t\r\n\r", "\\\n\\b"]
    rows = [message(i, i, v.encode()) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGES_SCHEMA).write.parquet(f"{scratch}/log_messages.parquet")
    spark.createDataFrame([], "host string, hit_count bigint, status string").write.parquet(f"{scratch}/host_registry.parquet")
    for job in (streams.batch_archive, streams.stream_count_and_host_archive):
        assert [row.line for row in job(spark, scratch).orderBy("offset").collect()] == values


def test_window_archive_reads_only_files_of_finished_tasks(spark, scratch):
    rows = [message(0, 0), message(1, 31), message(2, 32, b"||x")]
    spark.createDataFrame(rows, MESSAGES_SCHEMA).write.parquet(f"{scratch}/log_messages.parquet")
    spark.createDataFrame([], "host string, hit_count bigint, status string").write.parquet(f"{scratch}/host_registry.parquet")
    for _ in range(2):      # the second run has nothing to add and finds a file that a failed task left behind
        archive = streams.stream_count_and_host_archive(spark, scratch, f"{scratch}/job")
        assert sorted((r.offset, r.window_start.second, r.host, r.line) for r in archive.collect()) == [
            (0, 0, "a", "a||x"), (1, 30, "a", "a||x"), (2, 30, "", "||x")]
        files = sorted(Path(scratch).glob("job/archive/batch_id=0/window=*/host=*/*.txt"))
        assert len(files) >= 3
        files[0].with_name("part-left.txt").write_bytes(files[0].read_bytes())
