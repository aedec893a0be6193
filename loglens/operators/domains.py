"""Traffic by domain: every host counts for itself and for all domains above it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def domains_of(host: Column | str) -> Column:
    """The host and the text after each of its dots, empty texts left out.  A host of only
    digits, dots and colons is an address and has no domain above it."""
    h = F.col(host) if isinstance(host, str) else host
    labels = F.split(h, r"\.", -1)
    above = F.transform(F.sequence(F.lit(2), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    alone = h.rlike(r"\A[0-9.:]+\z") | ~h.contains(".")
    return F.when(alone, F.array(h)).otherwise(F.concat(F.array(h), F.filter(above, lambda d: d != "")))


def domain_traffic(counts: DataFrame) -> DataFrame:
    """Distinct hosts and lines at or below every domain.  ``counts`` has one row (host, n)
    per host, so that a busy host is added up before it reaches its domains."""
    return (counts.select(F.explode(domains_of("host")).alias("domain"), "n")
            .groupBy("domain").agg(F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("n")))
