"""Uploaded log files: line reading across file blocks, copies of a file, lookalike hosts."""

from __future__ import annotations

from datetime import datetime

import pytest

from loglens.operators.lookalikes import lookalikes
from loglens.plans.uploads import registry_snapshot_history
from loglens.session import session_conf
from loglens.sources.files import read_rotated_files, read_uploads, write_uploads
from loglens.sources.tables import LOG_FILES_SCHEMA, LOG_LINES_SCHEMA
from loglens.streaming import intake, jobs
from loglens.streaming.sources import parquet_stream

# Made-up uploads: carriage returns, empty lines, no final line end, a byte-order mark.
TEXTS = {1: "a||1\r\n\nb||2", 2: "", 3: "\n", 4: "\ufeffc||3\nd\n\n", 5: "\ufeff\ne", 6: "  x\x0by\x85\n"}


def lines(text: str) -> list[str]:
    parts = text.split("\n")
    return parts[:-1] if parts[-1] == "" else parts


def upload(upload_id: int, text: str, name: str = "f", hour: int = 0):
    return upload_id, name, datetime(2024, 3, 1, hour), text


def test_uploads_survive_as_text_files(spark, scratch):
    write_uploads(spark.createDataFrame([upload(i, t) for i, t in TEXTS.items()], LOG_FILES_SCHEMA), f"{scratch}/t")
    got = sorted(tuple(row) for row in read_uploads(spark, f"{scratch}/t").collect())
    assert got == [(i, n, line) for i, text in TEXTS.items() for n, line in enumerate(lines(text), 1)]


def test_a_large_file_is_numbered_across_blocks(spark, tmp_path):
    want = ["\ufefffirst"] + [f"{i}" * (i % 7) for i in range(5000)]
    (tmp_path / "log").write_text("\n".join(want), encoding="utf-8")
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        read = read_rotated_files(spark, str(tmp_path))
        assert read.select("file_name").distinct().count() == 1
        assert [row.line for row in read.orderBy("line_no").collect()] == want


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 3, 2, 1, 0], [2, 0, 4, 1, 3]])
def test_the_latest_copy_is_valid_in_any_order_of_arrival(spark, scratch, order):
    rows = [upload(1, "old\nlines\n", "a", 1), upload(2, "new\n", "a", 2), upload(3, "gone\n", "b", 1),
            upload(4, "", "b", 1), upload(5, "x\nx", "c", 1)]
    for place in order:         # one upload per batch, the stream stopped after each
        spark.createDataFrame([rows[place]], LOG_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = parquet_stream(spark, f"{scratch}/in", LOG_FILES_SCHEMA)
        jobs.run(intake.store_uploads(spark, stream, f"{scratch}/job"))
    got = sorted(tuple(row) for row in intake.stored_lines(spark, f"{scratch}/job").collect())
    assert got == [("a", 1, "new"), ("c", 1, "x"), ("c", 2, "x")]


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def test_lookalikes_match_a_comparison_of_all_names(spark):
    listed = ["shop.example", "Mail.example", "a", "", "été.example", "aab"]
    known = ["shop.examples"]
    seen = ["shop.exampl", "shop.examplee", "shop.examples", "SHOP.EXAMPLE", "sh0p.EXAMPLE", "hsop.example", "b", "",
            "ab", "aaab", "mail.exbmple", "ete.example", "éte.example", "\U0001f600", "shop.example" * 400]
    registry = spark.createDataFrame([(h, 0, "1") for h in listed] + [(h, 0, "0") for h in known],
                                     "host string, hit_count bigint, status string")
    counts = spark.createDataFrame([(h, i) for i, h in enumerate(seen)], "host string, n bigint")
    low = lambda name: "".join(c.lower() if c.isascii() else c for c in name)
    want = {(h, w, i) for i, h in enumerate(seen) for w in listed
            if h not in listed + known and one_edit_apart(low(h), low(w))}
    got = [tuple(row) for row in lookalikes(counts, registry).collect()]
    assert set(got) == want and len(got) == len(want)
    assert lookalikes(counts, registry.where("status = '0'")).count() == 0


def test_first_files_do_not_depend_on_batches(spark, scratch):
    registry = spark.createDataFrame([("known", 5, "1")], "host string, hit_count bigint, status string")
    batches = [[("f2", 1, "new||"), ("f2", 2, "known||")], [("f1", 1, "new||")], [("f1", 2, "new||"), ("f3", 1, "new||")]]
    for rows in batches:        # file f1 comes late and in two parts
        (spark.createDataFrame(rows, LOG_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in"))
        stream = parquet_stream(spark, f"{scratch}/in", LOG_LINES_SCHEMA)
        jobs.run(jobs.registry_first_one(spark, stream, registry, f"{scratch}/job"))
    store = jobs.state(spark, f"{scratch}/job")
    assert store.committed_ids() == [0, 1, 2]
    got = sorted(tuple(row) for row in store.read("registry", 2).collect())
    assert got == [("known", 6, "1"), ("new", 3, "0")]      # 1 for both lines of f1, then f2 and f3


def test_history_has_one_row_per_day(spark, sf001):
    history = registry_snapshot_history(spark, sf001)
    assert history.dtypes == [(name, "bigint") for name in ("batch_id", "hosts", "total_hits", "hosts_added")]
    rows = history.orderBy("batch_id").collect()
    assert [row.batch_id for row in rows] == list(range(len(rows)))
    assert all(b.hosts - a.hosts == b.hosts_added for a, b in zip(rows, rows[1:]))
