"""Census report files stored as raw Latin-1 lines.

Each report has two title lines, a blank line, a header line starting with
``Geography``, one line per place, then a blank line and a symbols legend.
Fields are comma separated with double-quote quoting.  Parsing keeps the
file name and line number of every value, so the reports can be reshaped by
column position and name without collecting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENCODING = "ISO-8859-1"
HEADER_PREFIX = "Geography"
FOOTER_MARKER = "Symbols"
# Commas outside double-quoted sections.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# 'Name (Type)': the place name and its bracketed type.
_NAME_TYPE = r"^(.*?)\s*\(([^()]*)\)\s*$"
SUPPRESSED = ["x", ".."]


def decoded_lines(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", F.decode(F.col("raw"), ENCODING).alias("text"))


def report_cells(lines: DataFrame) -> DataFrame:
    """Long form of every report's table: file_name, line_no, pos (0-based
    field position), column_name (from the header) and value (quotes removed,
    surrounding spaces trimmed).  Only lines after the header and before the
    first empty or legend line are kept."""
    text = decoded_lines(lines)
    bounds = (text.groupBy("file_name")
              .agg(F.min(F.when(F.col("text").startswith(HEADER_PREFIX), F.col("line_no"))).alias("header_no")))
    marked = text.join(bounds, "file_name").where(F.col("line_no") > F.col("header_no"))
    cut = (marked.where((F.trim("text") == "") | F.col("text").contains(FOOTER_MARKER))
           .groupBy("file_name").agg(F.min("line_no").alias("cut_no")))
    data = (marked.join(cut, "file_name", "left")
            .where(F.col("cut_no").isNull() | (F.col("line_no") < F.col("cut_no"))))
    header = (text.join(bounds, "file_name").where(F.col("line_no") == F.col("header_no"))
              .select("file_name", F.posexplode(F.split("text", _FIELD_SPLIT)).alias("pos", "column_name")))
    cells = data.select("file_name", "line_no", F.posexplode(F.split("text", _FIELD_SPLIT)).alias("pos", "raw"))
    unquoted = F.regexp_replace(F.regexp_replace(F.trim("raw"), r'^"(.*)"$', "$1"), '""', '"')
    header = header.withColumn(
        "column_name", F.regexp_replace(F.regexp_replace(F.trim("column_name"), r'^"(.*)"$', "$1"), '""', '"'))
    return (cells.withColumn("value", F.trim(unquoted)).drop("raw")
            .join(header, ["file_name", "pos"], "left"))


def split_name_type(col):
    """(name, type) from 'Name (Type)'; both null without a bracketed type."""
    has = col.rlike(_NAME_TYPE)
    return (F.when(has, F.regexp_extract(col, _NAME_TYPE, 1)),
            F.when(has, F.regexp_extract(col, _NAME_TYPE, 2)))


def report_table(cells: DataFrame, file_name: str, names: list[str]) -> DataFrame:
    """One report as a wide table: geography, type and its measure columns in
    header order, renamed to ``names``.  'x' and '..' are null."""
    f = cells.where(F.col("file_name") == file_name)
    geo = f.where(F.col("pos") == 0).select("line_no", F.col("value").alias("__g"))
    name, kind = split_name_type(F.col("__g"))
    geo = geo.select("line_no", name.alias("geography"), kind.alias("type"))
    num = F.when(~F.col("value").isin(*SUPPRESSED), F.col("value").try_cast("double"))
    measures = (f.where((F.col("pos") >= 1) & (F.col("pos") <= len(names)))
                .groupBy("line_no").pivot("pos", list(range(1, len(names) + 1)))
                .agg(F.first(num)))
    wide = geo.join(measures, "line_no", "left")
    return wide.select("geography", "type",
                       *[F.col(f"`{i + 1}`").alias(n) for i, n in enumerate(names)]) \
        .where(F.col("geography").isNotNull() & F.col("type").isNotNull())
