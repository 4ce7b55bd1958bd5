"""Split a CSV file into records in parallel, with support for multiline quoted fields.

Whether a line starts inside a quoted field depends on all preceding lines. The quote state
transition is computed independently for each file block, and these transitions, one row per
block, are then combined in a prefix scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.functions.parsing import CSV_FIELD_PATTERN
from hustings.sources.scratch import Scratch

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
# Matches a line that starts a record and ends inside a quoted field.
_OPENS_QUOTE_PATTERN = rf'\A(?:{CSV_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
# For a line that starts inside a quoted field, the first pattern matches if it also ends inside
# one, and the second if it ends the record.
_CONTINUES_QUOTE_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}(?:",(?:{CSV_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN})?\z'
_CLOSES_QUOTE_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}"(?:,{CSV_FIELD_PATTERN})*+\z'

# Matches a line and its terminator in text split on LF or CR. Splitting on CR may break up a
# CRLF, leaving the LF at the start of the next line.
_LINE_PATTERNS = {"\n": r"[^\r\n]*+(?:\r\n|\r|\n)", "\r": r"(?:\A\n)?+[^\r\n]*+[\r\n]"}
_MAX_FIELDS_INSPECTED = 1_000


def read_csv_records(
    spark: SparkSession, path: str, scratch: Scratch | None = None
) -> DataFrame:
    """Read each record of an RFC 4180 file as a raw ``line`` with its starting ``line_no``.

    Line endings may be any mix of LF, CRLF and CR, and are preserved inside quoted fields. A
    record with malformed quoting ends at its line break and does not consume later lines. Files
    in a folder are concatenated in name order. The result is backed by files in ``scratch``.
    """
    lines = (scratch or Scratch(spark, "csv-lines")).keep(
        _scan_block_quote_state(_read_lines(spark, path))
    )
    starts_in_quotes = F.coalesce("anchor_before", "enters_open") != F.col(
        "flipped_before"
    )
    is_continuation = starts_in_quotes & F.coalesce(
        "next_closes", "later_closes", F.lit(False)
    )
    record_start = F.coalesce(
        F.col("lines_before") + F.col("stop_before"), "earlier_stop"
    )
    line_no = F.when(is_continuation, record_start).otherwise(
        F.col("lines_before") + F.col("place")
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("lines_before", "place", "raw"))
    )["raw"]
    return (
        lines.join(F.broadcast(_propagate_block_state(lines)), "block")
        .groupBy(line_no.alias("line_no"))
        .agg(F.btrim(F.array_join(sorted_lines, ""), F.lit("\r\n")).alias("line"))
    )


def detect_line_end(spark: SparkSession, path: str) -> str:
    """Detect the line separator: CR if most of the first lines end in a bare CR, otherwise LF."""
    fields = spark.read.text(path, lineSep=",").selectExpr(
        f"left(value, {_MAX_FIELDS_INSPECTED})"
    )
    sample = ",".join(row[0] for row in fields.take(_MAX_FIELDS_INSPECTED))
    return (
        "\r" if sample.count("\r") - sample.count("\r\n") > sample.count("\n") else "\n"
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``raw`` line with its terminator, source ``block`` and sort keys in that block."""
    line_sep = detect_line_end(spark, path)
    lines = F.regexp_extract_all(
        F.concat("value", F.lit(line_sep)), F.lit(_LINE_PATTERNS[line_sep]), 0
    )
    chunks = spark.read.text(path, lineSep=line_sep).selectExpr(
        "value",
        "struct(_metadata.file_path, _metadata.file_block_start) AS block",
        "monotonically_increasing_id() AS serial",
    )
    return chunks.select("block", "serial", F.posexplode(lines).alias("part", "raw"))


def _scan_block_quote_state(lines: DataFrame) -> DataFrame:
    """Compute each line's quote state relative to its own block.

    A ``stop`` is a boundary line that a quoted field cannot continue through, so a multiline
    record can only extend from one boundary to the next. A boundary that could both open and
    close a record toggles the quote state; any other sets it to a known value. For the latter,
    ``anchor`` is the initial block state that would produce that value after the toggles so far.
    """
    block_window = Window.partitionBy("block").orderBy("serial", "part")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = Window.partitionBy("block").orderBy(
        F.desc("serial"), F.desc("part")
    )
    text = F.btrim("raw", F.lit("\r\n"))
    line_flags = {
        "stop": ~text.rlike(_CONTINUES_QUOTE_PATTERN),
        "opens": text.rlike(_OPENS_QUOTE_PATTERN),
        "closes": text.rlike(_CLOSES_QUOTE_PATTERN),
    }
    toggles_state = F.col("opens") & F.col("closes")
    running_columns = {
        "place": F.row_number().over(block_window),
        "flipped": F.count_if(toggles_state).over(running_window) % 2 == 1,
    }
    boundary_columns = {
        "anchor": F.when(
            F.col("stop") & ~toggles_state, F.col("opens") != F.col("flipped")
        ),
        "stop_place": F.when(F.col("stop"), F.col("place")),
    }
    context_columns = {
        "flipped_before": F.col("flipped") != toggles_state,
        "anchor_before": F.last("anchor", True).over(preceding_window),
        "stop_before": F.last("stop_place", True).over(preceding_window),
        "next_closes": F.last(F.when(F.col("stop"), F.col("closes")), True).over(
            reverse_window
        ),
    }
    scanned = (
        lines.withColumns(line_flags)
        .withColumns(running_columns)
        .withColumns(boundary_columns)
        .withColumns(context_columns)
    )
    return scanned.drop("serial", "part", *line_flags)


def _propagate_block_state(lines: DataFrame) -> DataFrame:
    """Propagate quote state and line offsets across blocks, returning one row per block.

    The unpartitioned windows process only these per-block rows.
    """
    blocks = lines.groupBy("block").agg(
        F.count("*").alias("lines"),
        F.max_by("flipped", "place").alias("flips"),
        F.expr("max_by(anchor, place) FILTER (WHERE anchor IS NOT NULL) AS anchor"),
        F.max("stop_place").alias("last_stop"),
        F.min_by("next_closes", "place").alias("closes"),
    )
    preceding_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_columns = {
        "lines_before": F.coalesce(F.sum("lines").over(preceding_window), F.lit(0)),
        "flipped": F.count_if("flips").over(preceding_window) % 2 == 1,
    }
    anchor = F.last(F.col("anchor") != F.col("flipped"), True).over(preceding_window)
    return blocks.withColumns(running_columns).select(
        "block",
        "lines_before",
        (F.coalesce(anchor, F.lit(False)) != F.col("flipped")).alias("enters_open"),
        F.last(F.col("lines_before") + F.col("last_stop"), True)
        .over(preceding_window)
        .alias("earlier_stop"),
        F.last("closes", True).over(following_window).alias("later_closes"),
    )
