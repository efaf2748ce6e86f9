"""URL rules by host and path, matched through hashed expressions.

A url expands into the pairs (host suffix, path prefix) that a rule could name.
The pairs meet the rules in an equi-join on the first digits of a digest; the
full digest then confirms, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firescope.llm.common import table

#: host suffix, path prefix, verdict
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
DEFAULT = "allow"
PREFIX_DIGITS = 8


def host(url: Column) -> Column:
    """Lower-case host after the first ``://``; empty without one."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host_part: Column, path_part: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host_part, path_part), 256)


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "rule_host string, rule_path string, rule_verdict string")


def matched(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct ``url``: host, path, and the deciding ``rule`` and
    ``rule_verdict`` (null if no rule fits).

    The rule with the longest host and path wins; of equally long ones the
    longer host, then ``block``.  Only path lengths and host depths that occur
    in the rules are expanded, so odd urls with thousands of labels stay cheap.
    """
    rules = rules.select(
        "*", _digest(F.col("rule_host"), F.col("rule_path")).alias("rule_digest")
    ).withColumn("short", F.substring("rule_digest", 1, PREFIX_DIGITS))
    shapes = rules.agg(F.collect_set(F.length("rule_path")).alias("lengths"),
                       F.collect_set(F.size(F.split("rule_host", r"\."))).alias("depths"))  # one row
    seen = urls.select("url").distinct().select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    tried = seen.crossJoin(F.broadcast(shapes)).select(
        "url", "path", F.split("host", r"\.").alias("labels"), "lengths", F.explode("depths").alias("depth")
    ).where(F.col("depth") <= F.size("labels")).select(
        "url", "path", F.array_join(F.slice("labels", -F.col("depth"), F.col("depth")), ".").alias("suffix"),
        F.explode("lengths").alias("length")
    ).where(F.col("length") <= F.length("path")).select(
        "url", _digest(F.col("suffix"), F.expr("substring(path, 1, length)")).alias("digest"))
    hits = tried.withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)).join(rules, "short").where(
        F.col("digest") == F.col("rule_digest"))
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"),
                    (F.col("rule_verdict") == "block"))
    best = hits.groupBy("url").agg(F.max_by(
        F.struct(F.concat("rule_host", "rule_path").alias("rule"), "rule_verdict"), rank).alias("best"))
    return best.select("url", "best.*")


def judged(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT) -> DataFrame:
    """Columns ``row`` (the input row), ``host``, ``path``, ``rule``, ``verdict``.

    A null url and one without ``://`` have an empty host and path, fit no rule
    and get ``default``.  Repeated urls are judged once and joined back.
    """
    rows = pages.select(F.struct("*").alias("row"), F.col(url).alias("url"))
    return rows.join(matched(rows.where(F.col("url").contains("://")), rules), "url", "left").select(
        "row", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule",
        F.coalesce("rule_verdict", F.lit(default)).alias("verdict"))


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the url of every page."""
    return judged(table(spark, folder, "pages").select("page_id", "url"), rule_table(spark)).select(
        "row.page_id", "host", "path", "rule", "verdict")
