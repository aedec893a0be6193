"""Secret scanning with an incremental ledger of blobs.

Texts are addressed by their content.  The ledger records which blob was scanned by which
rule version and what was found, so a text that returns under another path, or in a later
run, is not scanned again; only new texts and new rule versions cost work.  Findings are
joined back to every path that holds the blob.

Everything runs as built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,place:int,end:int,kind:string,version:int>"
LEDGER = f"blob string, rules array<string>, spans array<{SPAN}>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose leftmost non-overlapping matches are secrets, if the text of
    ``group`` has at least ``least`` characters.  Raise ``version`` with every change."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    # name = value, the name in either case
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                      r"""([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),     # access key ids, 20 characters or more
    Rule("hex", 1, r"[0-9a-f]{24,}"),            # long hexadecimal keys
)


def spans_of(text: Column, rule: Rule, place: int = 0) -> Column:
    """Spans of a rule's matches in code points.  A match begins after all earlier matches
    and the text between them, which a split at the same pattern returns."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"))
        found = F.when(F.length(part["value"]) >= rule.least, F.concat(so_far["found"], F.array(span)))
        return F.struct(end.alias("at"), F.coalesce(found, so_far["found"]).alias("found"))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, begin, step, lambda x: x["found"])).otherwise(none)


def scan(versions: DataFrame, ledger: str, text_column: str = "text",
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find the secrets of every version.

    ``versions`` holds one row per path and version; ``ledger`` is a folder that keeps
    what was scanned, made on first use and added to by every run.  Returns the columns
    of ``versions`` without the text, plus ``_blob`` (SHA-256 of the text) and ``_spans``,
    the findings of ``rules`` by start and then in the order of the rules.

    Null texts count as empty.  Repeated rows are scanned once and all returned.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    blob = F.sha2(text, 256)
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    done = (spark.read.schema(LEDGER).parquet(ledger).groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("done")))
    keys = [rule.key for rule in rules]
    new = (versions.select(blob.alias("blob"), text.alias("text")).dropDuplicates(["blob"])
           .join(done, "blob", "left")
           .withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
           .withColumn("rules", F.array_except(F.array(*map(F.lit, keys)), "done"))
           .where(F.size("rules") > 0))
    found = [F.when(F.array_contains("rules", rule.key), spans_of(F.col("text"), rule, place))
             .otherwise(F.array().cast(f"array<{SPAN}>")) for place, rule in enumerate(rules)]
    new.select("blob", "rules", F.concat(*found).alias("spans")).write.mode("append").parquet(ledger)

    current = reduce(lambda a, b: a | b, [(F.col("span.kind") == r.kind) & (F.col("span.version") == r.version)
                                          for r in rules])
    findings = (spark.read.schema(LEDGER).parquet(ledger).where(F.size("spans") > 0)
                .select("blob", F.explode("spans").alias("span")).where(current)
                .groupBy("blob").agg(F.array_sort(F.collect_set("span")).alias("_spans"))
                .withColumnRenamed("blob", "_blob"))
    return (versions.withColumn("_blob", blob).drop(text_column).join(findings, "_blob", "left")
            .withColumn("_spans", F.coalesce("_spans", F.array().cast(f"array<{SPAN}>"))))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """Replace the spans, sorted by start, by ``mark``; overlapping ones become one."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(so_far: Column, span: Column) -> Column:
        between = text.substr(so_far["at"] + 1, F.greatest(span["start"] - so_far["at"], F.lit(0)))
        out = F.when(span["start"] >= so_far["at"], F.concat(so_far["out"], between, F.lit(mark)))
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"),
                        F.coalesce(out, so_far["out"]).alias("out"))

    rest = lambda x: F.concat(x["out"], text.substr(x["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(text)
