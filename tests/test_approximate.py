"""Jobs whose results are estimates or subsets, checked against exact answers
computed by DuckDB within their allowed error."""

from __future__ import annotations

from loglens.plans import filters, traffic
from tests.oracle import duck

EXACT_DAILY_HOSTS = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       count(DISTINCT split_part(decode(value), '||', 1)) AS hosts
FROM log_messages WHERE value IS NOT NULL GROUP BY 1"""


def test_approx_distinct_hosts_within_five_percent(spark, sf001):
    got = {r.day: r.hosts for r in traffic.approx_distinct_hosts(spark, sf001).collect()}
    _, rows = duck(sf001, EXACT_DAILY_HOSTS)
    exact = dict(rows)
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] >= 1 and abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_sized_bloom_export_within_allowance(spark, sf001, scratch):
    got = filters.second_filter_bloom_export(spark, sf001, out_dir=f"{scratch}/out")
    kept = {(r.file_name, r.line_no, r.line) for r in got.collect()}
    _, exact_rows = duck(sf001, filters.SECOND_FILTER_EXPORT_SQL)
    exact = set(exact_rows)
    assert kept <= exact
    exact_hosts = {line.split("||", 1)[0] for _, _, line in exact}
    kept_hosts = {line.split("||", 1)[0] for _, _, line in kept}
    assert len(exact_hosts - kept_hosts) <= max(1, 0.001 * len(exact_hosts))
    # A host keeps all its rows or none.
    for host in kept_hosts:
        assert {r for r in exact if r[2].split("||", 1)[0] == host} <= kept
    text = spark.read.text(f"{scratch}/out").count()
    assert text == len(got.collect())
