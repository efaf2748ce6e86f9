"""Reports over calls of every kind, before they are narrowed down to fires."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firescope.plans.incidents import AUDIT_COLUMNS, KEY, SOURCE_ORDER, stored_consolidated, with_creation_date
from firescope.plans.stages import raw

MINUTES_OUT = 60
COMPARED = AUDIT_COLUMNS[2:]
DAY = 86_400


def overlapping_calls(calls: DataFrame, minutes: int = MINUTES_OUT) -> DataFrame:
    """How many calls each station faces at once, if every call keeps it out for
    ``minutes`` (a day at most).

    ``calls`` has one row per call with its ``creation_date`` and date-time text, of
    which the local time to the second counts.  Calls of one second are counted first.
    Each day is looked at on its own, together with the calls of the evening before
    that may still go on, so a busy station is spread over many tasks."""
    time = F.trim("creation_date_time")
    seconds = F.coalesce(F.nullif(F.regexp_extract(time, r"^.{16}:(\d\d)", 1), F.lit("")), F.lit("00"))
    clock = F.concat(F.substring(time, 12, 5), F.lit(":"), seconds)
    starts = calls.where(F.col("caserne").isNotNull()).groupBy("caserne", "creation_date", clock.alias("clock")).agg(
        F.count(F.lit(1)).alias("n"))
    start = sum(F.substring("clock", at, 2).cast("int") * size for at, size in ((1, 3600), (4, 60), (7, 1)))
    out = minutes * 60
    starts = starts.withColumn("second", start).withColumn("day", F.col("creation_date"))
    late = starts.where(F.col("second") > DAY - out).withColumn("day", F.date_add("day", 1)).withColumn("second", F.col("second") - DAY)
    before = Window.partitionBy("caserne", "day").orderBy("second").rangeBetween(1 - out, 0)
    busy = starts.unionByName(late).withColumn("at_once", F.sum("n").over(before)).where("second >= 0")
    found = busy.groupBy("caserne").agg(
        F.sum("n").alias("calls"), F.sum(F.when(F.col("at_once") > 1, F.col("n")).otherwise(0)).alias("overlapping"),
        F.min(F.struct((-F.col("at_once")).alias("at_once"), "creation_date", "clock")).alias("peak"))
    return found.select(
        "caserne", "calls", "overlapping", (F.col("overlapping") / F.col("calls")).alias("share"),
        (-F.col("peak.at_once")).alias("peak"),
        F.concat_ws(" ", F.col("peak.creation_date").cast("string"), "peak.clock").alias("peak_time"))


def export_changes(exports: DataFrame, order: list[str] = SOURCE_ORDER) -> DataFrame:
    """How far overlapping exports agree: for each pair of files and column, the shared
    incidents whose value stayed the same, changed, was filled or was lost.

    A file's copy of an incident is its row with the lowest line number.  All copies of
    an incident meet in one row, so the exports are shuffled once."""
    copy = F.struct("line_no", *COMPARED)
    copies = with_creation_date(exports).where(F.col("creation_date").isNotNull()).groupBy(*KEY).agg(
        *[F.min(F.when(F.col("source_file") == name, copy)).alias(f"copy{i}") for i, name in enumerate(order)])
    pairs = list(combinations(range(len(order)), 2))
    both = F.explode(F.filter(F.array(*[F.when(
        F.col(f"copy{i}").isNotNull() & F.col(f"copy{j}").isNotNull(),
        F.struct(F.lit(order[i]).alias("older_file"), F.lit(order[j]).alias("newer_file"), F.col(f"copy{i}").alias("a"), F.col(f"copy{j}").alias("b")))
        for i, j in pairs]), lambda p: p.isNotNull()))
    met = copies.select(both.alias("p")).select("p.*")

    def counts(c: str):
        a, b = F.col(f"a.{c}"), F.col(f"b.{c}")
        return F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("shared"), F.count_if(a.eqNullSafe(b)).alias("same"),
                        F.count_if(a != b).alias("changed"), F.count_if(a.isNull() & b.isNotNull()).alias("filled"),
                        F.count_if(a.isNotNull() & b.isNull()).alias("lost")).alias(c)

    seen = met.groupBy("older_file", "newer_file").agg(*map(counts, COMPARED)).select(
        "older_file", "newer_file", F.inline(F.array(*COMPARED)))
    frame = exports.sparkSession.createDataFrame(
        [(order[i], order[j], c) for i, j in pairs for c in COMPARED], "older_file string, newer_file string, column_name string")
    return frame.join(seen, frame.columns, "left").na.fill(0).select(
        *frame.columns, "shared", "same", "changed", "filled", "lost")


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables.

def run_overlapping_calls(spark, base_dir: str) -> DataFrame:
    return overlapping_calls(stored_consolidated(spark, base_dir))


def run_export_changes(spark, base_dir: str) -> DataFrame:
    return export_changes(raw(spark, base_dir, "incident_exports"))
