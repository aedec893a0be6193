"""Rotated text files read as (file_name, line_no, line), in batch and as a stream."""

from __future__ import annotations

from pathlib import Path

from loglens.sources.files import read_rotated_files, stream_rotated_files, write_text
from loglens.streaming import jobs

# Made-up log files for the test: CRLF endings, empty lines, a file without a final
# newline, one that ends in an empty line, and one with a lone carriage return.
FILES = {
    "upload.log.1": "a.example||1\r\nb.example||2\r\n",
    "upload.log.2": "c.example||3\n\n||x\nlast-without-newline",
    "upload.log.3": "d.example||4\n\n",
    "upload.log.4": "e.example||5\rstill-line-one\n",
    "upload.log.5": "",
}

EXPECTED = {
    "upload.log.1": ["a.example||1\r", "b.example||2\r"],
    "upload.log.2": ["c.example||3", "", "||x", "last-without-newline"],
    "upload.log.3": ["d.example||4", ""],
    "upload.log.4": ["e.example||5\rstill-line-one"],
    "upload.log.5": [],
}


def _write(folder: Path) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in FILES.items():
        (folder / name).write_bytes(text.encode("utf-8"))


def _as_dict(rows):
    got: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        got.setdefault(Path(r.file_name).name, []).append((r.line_no, r.line))
    return got


def _expected():
    return {k: list(enumerate(v, start=1)) for k, v in EXPECTED.items() if v}


def test_read_rotated_files(spark, scratch):
    folder = Path(scratch) / "logs"
    _write(folder)
    got = _as_dict(read_rotated_files(spark, str(folder)).collect())
    assert got == _expected()


def test_stream_rotated_files_reads_each_file_once(spark, scratch):
    folder = Path(scratch) / "logs"
    _write(folder)
    root = f"{scratch}/job"
    stream = stream_rotated_files(spark, str(folder), max_files_per_trigger=2)
    jobs.run(jobs.ingest_files(stream, root))
    jobs.run(jobs.ingest_files(stream_rotated_files(spark, str(folder)), root))
    got = _as_dict(spark.read.parquet(f"{root}/lines").collect())
    assert got == _expected()


def test_text_sink_round_trip(spark, scratch):
    lines = [("x||1\r",), ("",), ("y",), ("  z  ",)]
    df = spark.createDataFrame(lines, "line string")
    write_text(df, f"{scratch}/out")
    back = spark.read.option("lineSep", "\n").text(f"{scratch}/out").collect()
    assert sorted(r.value for r in back) == sorted(v for (v,) in lines)


def test_seed_from_whitelist_files(spark, scratch):
    from loglens.plans.registry_jobs import seed_from_whitelist_files
    folder = Path(scratch) / "wl"
    folder.mkdir()
    # Made-up whitelist files: CRLF endings, a blank line, repeats, comment and wildcard lines.
    (folder / "a.txt").write_bytes(b"a.example\r\n\r\nb.example\r\n# comment\r\n")
    (folder / "b.txt").write_bytes(b"b.example\n*.wild.example\nA.example \n")
    registry = spark.createDataFrame([("b.example", 9, "0"), ("z.example", 4, "0")],
                                     "host string, hit_count bigint, status string")
    got = {r.host: (r.hit_count, r.status) for r in
           seed_from_whitelist_files(spark, registry, str(folder)).collect()}
    assert got == {"a.example": (0, "1"), "": (0, "1"), "b.example": (0, "1"),
                   "# comment": (0, "1"), "*.wild.example": (0, "1"), "A.example ": (0, "1"),
                   "z.example": (4, "0")}
