"""Hand-built cases for the line, registry, filter and archive rules, including
odd rows (empty lines, delimiter-only lines, padded hosts, bad counters)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.functions import fields_of, host_of, normal_host, tokens_of, utf16_longer_than_one
from loglens.functions.glob import glob_to_regex
from loglens.operators import filtering, records
from loglens.operators import registry as reg
from loglens.operators.ranking import add_rank, by_count_then_host

# Made-up log lines for the test, covering empty, delimiter-only and padded lines.
LINES = [
    ("a||b", "a", ["a", "b"]),
    ("a", "a", ["a"]),
    ("", "", [""]),
    ("||x", "", ["", "x"]),
    ("a||", "a", ["a"]),
    ("a||||b||", "a", ["a", "", "b"]),
    ("a|||b", "a", ["a", "|b"]),
    ("a|b||c", "a|b", ["a|b", "c"]),
    (" A ||x", " A ", [" A ", "x"]),
    ("||", "", []),
    ("||||", "", []),
    ("a|||", "a", ["a", "|"]),
    ("a||\r", "a", ["a", "\r"]),
    ("a||b||\r", "a", ["a", "b", "\r"]),
]


def test_host_and_fields(spark):
    df = spark.createDataFrame([(line,) for line, _, _ in LINES], "line string")
    got = {r.line: (r.host, r.fields) for r in
           df.select("line", host_of("line").alias("host"), fields_of("line").alias("fields")).collect()}
    for line, host, fields in LINES:
        assert got[line] == (host, fields), line


TOKENS = [("a b", ["a", "b"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a ", ["a"]),
          ("", [""]), ("  ", []), ("a\tb c", ["a\tb", "c"]), ("Ab  ", ["Ab"])]


def test_tokens(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKENS], "line string")
    got = {r.line: r.t for r in df.select("line", tokens_of("line").alias("t")).collect()}
    for line, toks in TOKENS:
        assert got[line] == toks, repr(line)


def test_normal_host_and_length(spark):
    df = spark.createDataFrame([(" A.Example.:8080 ",), ("a.example.",), ("x:80:90",), ("",),
                                ("é",), ("\U0001F600",), ("ab",)], "h string")
    got = [(r.n, r.longer) for r in df.select(normal_host("h").alias("n"),
                                              utf16_longer_than_one("h").alias("longer")).collect()]
    assert [g[0] for g in got] == ["a.example", "a.example", "x:80", "", "é", "\U0001F600", "ab"]
    assert [g[1] for g in got] == [True, True, True, False, False, True, True]


def _registry(spark, rows):
    return spark.createDataFrame(rows, "host string, hit_count bigint, status string")


def _counts(spark, pairs):
    return spark.createDataFrame(pairs, "host string, n bigint")


@pytest.mark.parametrize("mode,expected,order", [
    ("actual", {"a.example": 3, "b.example": 5, "c.example": 1, "d.example": 2, "w.example": 0},
     ["b", "a", "d", "c", "w"]),
    ("one", {"a.example": 3, "b.example": 3, "c.example": 1, "d.example": 1, "w.example": 0},
     ["a", "b", "c", "d", "w"]),
    ("zero", {"a.example": 3, "b.example": 2, "c.example": 0, "d.example": 0, "w.example": 0},
     ["a", "b", "c", "d", "w"]),
])
def test_merge_modes(spark, mode, expected, order):
    empty = _registry(spark, [])
    seeded = reg.load_whitelist(empty, spark.createDataFrame([("a.example",), ("w.example",)], "host string"))
    b0 = _counts(spark, [("a.example", 2), ("b.example", 3), ("c.example", 1)])
    b1 = _counts(spark, [("a.example", 1), ("b.example", 2), ("d.example", 2)])
    after = reg.merge_counts(reg.merge_counts(seeded, b0, mode), b1, mode)
    rows = {r.host: (r.hit_count, r.status) for r in after.collect()}
    assert {h: c for h, (c, _) in rows.items()} == expected
    assert rows["a.example"][1] == "1" and rows["b.example"][1] == "0" and rows["w.example"][1] == "1"
    ranked = add_rank(after, by_count_then_host("hit_count")).orderBy("rank").collect()
    assert [r.host[0] for r in ranked] == order
    assert [r.rank for r in ranked] == [1, 2, 3, 4, 5]


def _fixture_registry(spark):
    return _registry(spark, [("a.example", 3, "1"), ("b.example", 5, "0"), ("c.example", 1, "0"),
                             ("d.example", 2, "0"), ("w.example", 0, "1")])


def test_reload_put_and_glob(spark):
    base = _fixture_registry(spark)
    reloaded = {r.host: (r.hit_count, r.status) for r in
                reg.load_whitelist(base, spark.createDataFrame([("b.example",)], "host string")).collect()}
    assert reloaded["b.example"] == (0, "1") and reloaded["a.example"] == (3, "1")
    puts = spark.createDataFrame([(1, "c.example", None, "1"), (2, "z.example", None, None),
                                  (3, "n.example", 7, None), (4, "n.example", None, "x"),
                                  (5, "n.example", 9, None)],
                                 "put_id bigint, host string, hit_count bigint, status string")
    put = {r.host: (r.hit_count, r.status) for r in reg.apply_puts(base, puts).collect()}
    assert put["c.example"] == (1, "1") and "z.example" not in put and put["n.example"] == (9, "x")
    def scan(p):
        return sorted(r.host for r in reg.glob_scan(base, p).collect())
    assert scan("[ab].*") == ["a.example", "b.example"]
    assert len(scan("?.example")) == 5 and scan("example") == []
    assert reg.purge(base, "*").count() == 0


def test_glob_translation(spark):
    hosts = spark.createDataFrame([(h,) for h in ["a*b", "axb", "a.b", "ab", "[x]", "c", "", "A.b"]],
                                  "host string")
    def sel(p):
        return sorted(r.host for r in hosts.where(F.col("host").rlike(glob_to_regex(p))).collect())
    assert sel("a\\*b") == ["a*b"]
    assert sel("a?b") == ["a*b", "a.b", "axb"]
    assert sel("[^a]*") == ["A.b", "[x]", "c"]
    assert sel("[a-c]") == ["c"]
    assert sel("\\[x\\]") == ["[x]"]
    assert sel("*") == sorted(["a*b", "axb", "a.b", "ab", "[x]", "c", "", "A.b"])


def test_import_dump(spark):
    # Made-up registry entries for the test, with deliberately malformed counters.
    rows = [("h1", "node-1", {"COUNT": "12", "STATUS": "0"}), ("h2", "node-1", {"COUNT": "+7", "STATUS": "1"}),
            ("h3", "node-2", {"COUNT": "-3", "STATUS": "0"}), ("h4", "node-2", {"COUNT": "007", "STATUS": "0"}),
            ("h5", "node-3", {"COUNT": " 12 ", "STATUS": "0"}), ("h6", "node-3", {"COUNT": "1.5", "STATUS": "0"}),
            ("h7", "node-4", {"COUNT": "", "STATUS": "0"}), ("h8", "node-4", {"COUNT": "x", "STATUS": "0"}),
            ("h9", "node-5", {"STATUS": "0"}), ("h10", "node-5", {"COUNT": "2147483648", "STATUS": "1"}),
            ("h11", "node-6", {"COUNT": "5"}), ("h12", "node-6", {"COUNT": "99999999999999999999", "STATUS": "0"}),
            ("h13", "node-6", {"COUNT": "١٢", "STATUS": "0"}), ("h14", "node-6", {"COUNT": "12\n", "STATUS": "0"})]
    df = spark.createDataFrame(rows, "host string, node string, attrs map<string,string>")
    got = {r.host: (r.hit_count, r.reason) for r in reg.import_dump(df).collect()}
    assert got["h1"] == (12, None) and got["h2"] == (7, None) and got["h3"] == (-3, None)
    assert got["h4"] == (7, None) and got["h10"] == (2147483648, None)
    for h in ["h5", "h6", "h7", "h8", "h9", "h12", "h13", "h14"]:
        assert got[h] == (None, "bad_count"), h
    assert got["h11"] == (5, "missing_status")


def test_second_filter_scopes(spark):
    base = _fixture_registry(spark)
    lines = spark.createDataFrame([("a.example||1",), ("b.example||2",), ("A.example||3",),
                                   ("z.example||4",), ("z.example||4",)], "line string")
    kept_all = sorted(r.line for r in filtering.second_filter(lines, base, "all").collect())
    assert kept_all == ["A.example||3", "z.example||4", "z.example||4"]
    kept_wl = sorted(r.line for r in filtering.second_filter(lines, base, "whitelist").collect())
    assert kept_wl == ["A.example||3", "b.example||2", "z.example||4", "z.example||4"]


@pytest.mark.parametrize("registered,kept", [(100, 9999), (500, 2868), (1000, 372)])
def test_bloom_saturation(spark, registered, kept):
    registry = spark.range(registered).select(F.concat(F.lit("in"), F.col("id")).alias("host"))
    lines = spark.range(10000).select(F.concat(F.lit("out"), F.col("id"), F.lit("||x")).alias("line"))
    assert filtering.bloom_filter(lines, registry, 1920, 13).count() == kept
    exact = filtering.second_filter(lines, registry.withColumn("status", F.lit("0")))
    assert exact.count() == 10000


def test_sized_bloom_keeps_almost_everything(spark):
    registry = spark.range(1000).select(F.concat(F.lit("in"), F.col("id")).alias("host"))
    lines = spark.range(10000).select(F.concat(F.lit("out"), F.col("id"), F.lit("||x")).alias("line"))
    inside = spark.range(1000).select(F.concat(F.lit("in"), F.col("id"), F.lit("||y")).alias("line"))
    kept = filtering.sized_bloom_filter(lines.unionByName(inside), registry, 0.0001)
    hosts = kept.select(host_of("line").alias("h"))
    assert hosts.where(F.col("h").startswith("in")).count() == 0
    assert hosts.count() >= 10000 - max(1, 10)


def test_malformed_reasons(spark):
    df = spark.createDataFrame([("f", 1, ""), ("f", 2, "||"), ("f", 3, "||||"), ("f", 4, "||x"),
                                ("f", 5, "|||"), ("f", 6, "||\r"), ("f", 7, " "), ("f", 8, "a||b")],
                               "file_name string, line_no bigint, line string")
    rejects, passed = records.split_malformed(df)
    got = {r.line_no: r.reason for r in rejects.collect()}
    assert got == {1: "empty_line", 2: "only_delimiters", 3: "only_delimiters", 4: "empty_host",
                   5: "empty_host", 6: "empty_host"}
    assert sorted(r.line_no for r in passed.collect()) == [7, 8]


def test_jobs_in_one_folder_continue_one_registry(spark, sf0001, scratch):
    from loglens.plans import registry_jobs as jobs
    seeded = {r.host: r.hit_count for r in jobs.whitelist_seed(spark, sf0001, scratch).collect()}
    counts = {r.host: r.n for r in records.host_counts(spark.read.parquet(f"{sf0001}/log_lines.parquet")).collect()}
    merged = jobs.registry_merge_counts(spark, sf0001, out_dir=scratch)
    want = {h: seeded.get(h, 0) + counts.get(h, 0) for h in seeded.keys() | counts.keys()}
    assert {r.host: r.hit_count for r in merged.collect()} == want
    assert jobs.host_top_k(spark, sf0001, 1, registry_dir=scratch).first().hit_count == max(want.values())


def test_variants_with_a_final_sigma_meet(spark):
    from loglens.functions.hosts import normal_host
    rows = spark.createDataFrame([("\u0391\u03a3",), ("\u03b1\u03c3:80",)], "h string")
    assert rows.select(normal_host("h")).distinct().count() == 1
