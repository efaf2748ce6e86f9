"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a random but fixed order.  A document's
virtual finish time is the number of tokens its source has sent once it is
through, divided by the source's target.  Sorting all sources by that time
interleaves them in proportion to their targets, and cutting at time 1 spends
the total budget, since each source has then sent its target.

Running totals within a source are taken over short slices of its queue plus the
sums of the slices before, so a source with a third of all rows is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firescope.llm.common import store, table, words

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_COPIES = 2
SLICE_ROWS = 1000


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget: float = BUDGET, most: int = MOST_COPIES) -> DataFrame:
    """One row per source of ``sizes`` (source, size): its size, number of
    documents and target.

    Sources in code point order, null last, have the weights in turn and share
    ``budget`` times all tokens.  None gets more than ``most`` times its size;
    the excess goes to the others by weight.  That is one water level: target =
    min(most * size, level * weight), and the level is the largest of the levels
    that result if the k sources with the lowest caps for their weight are full.
    The windows here are over the table of sources, one short row each.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    capped = totals.withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), (place % len(weights)).cast("int")).cast("double")
    ).withColumn("cap", F.col("source_size") * float(most))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * budget - full) / rest
    return capped.withColumn("source_no", place).withColumn("level", level).withColumn("level", F.max("level").over(everything)).select(
        "source", "source_no", "source_size", "source_docs",
        F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def queued(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One short row per document: ``key``, ``source``, ``size`` in words and
    ``place``, a hash that fixes the order within the source."""
    return docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), F.size(words(F.col(text))).cast("long").alias("size"),
        F.xxhash64(F.col(key), F.col(text), F.col(source)).alias("place"))


def planned(queue: DataFrame, weights=WEIGHTS, budget: float = BUDGET, most: int = MOST_COPIES) -> DataFrame:
    """The rows of ``queue`` with ``source_size``, ``target``, ``times`` (virtual
    finish time of each copy that the mix takes) and ``taken`` (words so taken).

    Whole documents are taken: the one that reaches past the target counts if at
    least half of it lies before.  Rows equal in key, text and source share one
    fate.  A source without words has target 0 and sends nothing.
    """
    targets = source_targets(queue, weights, budget, most)
    # ``place`` is uniform over the 64-bit numbers; its upper half picks the slice.
    slices = F.ceil(F.col("source_docs") / SLICE_ROWS)
    rows = queue.withColumnRenamed("source", "queue_source").join(
        targets, F.col("queue_source").eqNullSafe(F.col("source"))
    ).withColumn("slice", F.shiftright((F.shiftright("place", 32) + (1 << 31)) * slices, 32))
    before = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source_no", "slice").agg(F.sum("size").alias("slice_size")).select(
        "source_no", "slice", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("start"))
    # The default range frame gives rows of one place the same running total.
    within = F.sum("size").over(Window.partitionBy("source_no", "slice").orderBy("place"))
    rows = rows.withColumn("within", within).join(starts, ["source_no", "slice"])
    finish = F.col("start") + F.col("within")
    times = F.array(*[
        F.when((F.col("target") > 0) & (n * F.col("source_size") + finish - F.col("size") / 2 <= F.col("target")),
               (n * F.col("source_size") + finish) / F.col("target"))
        for n in range(most)])
    return rows.select("key", "source", "size", "place", "source_size", "target",
                       F.array_compact(times).alias("times")).withColumn("taken", F.size("times") * F.col("size"))


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **targets) -> DataFrame:
    """The mix itself: the rows of ``docs``, columns as they were, each as often
    as the mix takes it, sorted by virtual finish time."""
    plan = planned(store(queued(docs, key, text, source), "queue"), **targets)
    times = plan.where(F.size("times") > 0).groupBy("place").agg(F.first("times").alias("times"))
    rows = docs.select(F.struct("*").alias("row"),
                       F.xxhash64(F.col(key), F.col(text), F.col(source)).alias("place"))
    return rows.join(times, "place").select("row", "place", F.explode("times").alias("time")).orderBy(
        "time", "place").select("row.*")


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    return planned(store(queued(table(spark, folder, "documents")), "queue")).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", "taken", "source", "times")
