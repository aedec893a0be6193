"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a budget of words.  A budget of more than the source holds is met by
complete epochs first.  What remains is filled by a weighted sample without replacement:
each document draws an exponential key, divided by its quality weight, and documents are
taken by rising key until their words reach the budget.

The running sum is taken over buckets of the key first and over single documents only in
the one bucket where a source's budget ends, so a source with most of the documents is
never sorted in one task.  Buckets are steps of the key's logarithm, so none holds more than
about one document in 4,000, whatever the weights.  What a source takes is then described by a
single cut-off key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import stored, word_count
from loglens.operators.ranking import add_rank

BUCKETS_PER_DOUBLING = 1024
FEW_SOURCES = 1 << 16     # tables of up to so many sources go to every task


def sampling_key(doc_id: Column, quality: Column, seed: int = 0) -> Column:
    """Positive key, the same in every run; better documents draw lower ones."""
    drawn = F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 12).cast("double")
    return -F.ln((drawn + 0.5) / float(1 << 52)) / F.greatest(F.lit(1e-300), F.least(F.lit(1e300), quality))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_epochs: int = 3) -> DataFrame:
    """Add ``target`` to a table of (``source``, ``source_size``).

    Sources in code point order, null last, take turns at ``weights`` and share the total
    size by them.  No target exceeds ``most_epochs`` times its source; what is cut off is
    shared again by weight among the others.
    """
    turn = F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")
    sources = stored(add_rank(sources, [F.col("source").asc_nulls_last()])
                     .withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)).drop("rank"), "mix-sources")
    cap = F.col("source_size") * most_epochs
    rate, before = 0.0, None
    while rate != before:
        before = rate
        full = (cap < F.col("weight") * rate) if rate else F.lit(False)
        row = sources.agg(F.sum("source_size"), F.sum(F.when(full, cap)),
                          F.sum(F.when(~full, F.col("weight")))).first()
        rate = ((row[0] or 0) - (row[1] or 0)) / row[2] if row[2] else before
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(rate))).drop("weight")


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        quality: DataFrame | None = None, weights: tuple[int, ...] = (5, 2, 1), most_epochs: int = 3,
        seed: int = 0, usual_quality: float = 0.75) -> DataFrame:
    """Words that the mix takes of every document.

    ``quality`` optionally gives (``doc_id``, ``weight``); only the ratios of weights count.
    Documents without one weigh ``usual_quality``, and those that weigh 0 or less come last.  Returns ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` and ``taken``: the document's words times the epochs and
    the sample that take it.  The sample stops before the budget is passed; the document
    that fits the remaining gap best then fills it.

    Null and empty texts have size 0 and add nothing; a null source is a source of its
    own.  Repeated rows with the same id are taken or left together.
    """
    sized = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(source_column).alias("source"),
                        word_count(F.col(text_column)).alias("size"))
    weight = F.lit(usual_quality)
    if quality is not None:
        sized = sized.join(quality.select("doc_id", "weight").dropDuplicates(["doc_id"]), "doc_id", "left")
        weight = F.coalesce(F.nanvl(F.col("weight").cast("double"), weight), weight)
    sized = stored(sized.select("doc_id", "source", "size", sampling_key(F.col("doc_id"), weight, seed).alias("key")),
                   "mix-sizes")
    bucket = F.floor(F.log2("key") * BUCKETS_PER_DOUBLING)
    parts = sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    totals = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(totals, weights, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("epochs", epochs)
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))

    few = totals.count() <= FEW_SOURCES

    def of_source(frame: DataFrame, more: DataFrame) -> DataFrame:
        """Join figures of sources without dealing out documents by source, if they are few."""
        more = more.withColumnRenamed("source", "_source")
        more = F.broadcast(more) if few else more
        return frame.join(more, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")

    rising = Window.partitionBy("source").orderBy("bucket")
    last = (of_source(parts.withColumn("reached", F.sum("words").over(rising)), targets.select("source", "rest"))
            .where("reached > rest")
            .groupBy("source").agg(F.min_by(F.struct("bucket", F.expr("reached - words").alias("before"), "rest"),
                                            "bucket").alias("last"))
            .select("source", "last.*"))
    in_order = Window.partitionBy("source").orderBy("key", "doc_id")
    edge = (of_source(sized, last).where(bucket == F.col("bucket"))
            .withColumn("reached", F.col("before") + F.sum("size").over(in_order))
            .where("reached <= rest")
            .groupBy("source").agg(F.max(F.struct("key", "doc_id")).alias("edge"),
                                   F.max("reached").alias("reached")))
    cuts = stored(of_source(of_source(targets, last.select("source", "bucket", "before")), edge)
                  .select("source", "source_size", "target", "epochs", F.col("bucket").alias("last_bucket"), "edge",
                          (F.col("rest") - F.coalesce("reached", "before")).alias("gap")), "mix-cuts")
    sampled = F.coalesce((bucket < F.col("last_bucket"))
                         | ((bucket == F.col("last_bucket")) & (F.struct("key", "doc_id") <= F.col("edge"))), F.lit(False))
    off = F.abs(F.col("size") - F.col("gap"))
    filler = (of_source(sized, cuts).where(~sampled & (off < F.col("gap")))
              .groupBy("source").agg(F.min(F.struct(off.alias("off"), "doc_id")).alias("filler"))
              .select("source", F.col("filler.doc_id").alias("filler_id")))
    extra = F.coalesce(F.col("doc_id") == F.col("filler_id"), F.lit(False))
    return (of_source(sized, of_source(cuts, filler))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * (F.col("epochs") + (sampled | extra).cast("int"))).cast("long").alias("taken")))
