"""Parsing numeric text lines into vectors, with rejected lines kept aside with a reason.

Three line formats are read:

* dense points: `0.125 -3.2 1.0e-2`, split on single spaces;
* count-matrix rows: non-negative integer counts split at every non-word character, so `1.5`
  reads as the two counts 1 and 5 (the format is meant for whole counts only);
* labelled rows: `label,f1 f2 ... fd`.

A file is one data set with one width: the most frequent field count among its parsed lines
(ties to the smaller). Lines of another width are rejected as ragged. Every parser returns a
`Parsed` triple: valid rows, rejected rows (path, line_no, reason) and a per-file profile. Bad
fields never fail the job; they are quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.numbers import finite_double
from tablelearn.functions.text import strip_control
from tablelearn.operators.joins import join_skewed
from tablelearn.operators.numbering import number_within_groups
from tablelearn.operators.text import distinct_lines

NULL_LINE = "null line"
EMPTY_FIELD = "empty field"
NOT_A_NUMBER = "not a finite number"
NOT_DIGITS = "not a count"
MISSING_PIECE = "missing label or features"
BAD_LABEL = "bad label"
RAGGED = "ragged"


@dataclass
class Parsed:
    """Valid rows, quarantined rows with their reason, and one profile row per file."""

    valid: DataFrame
    rejected: DataFrame
    profile: DataFrame


# A character that no decimal number has; control characters around a field are trimmed.
_FOREIGN = "[^0-9+.eE \\x00-\\x1f-]"


def _all_finite(text: Column, values: Column) -> Column:
    """Every field of `text` is a finite decimal; `values` holds the fields cast to doubles.

    Without foreign characters only decimals survive the cast: no suffixes, NaN or Infinity. The
    line is scanned once and its fields are checked one by one, so its width doesn't matter.
    """
    bad = F.exists(values, lambda v: v.isNull() | (F.abs(v) == F.lit(float("inf"))))
    return ~text.rlike(_FOREIGN) & ~bad


def _with_width(classified: DataFrame, shapes: DataFrame) -> DataFrame:
    """Attach each file's width and mark lines of another width as ragged.

    `classified` has path, line_no, n_fields and reason (null when the line parsed). `shapes`
    holds only those key and shape columns, classified before deduplication (copies of a line
    classify alike), so counting widths shuffles a few bytes per line rather than its text. The
    width table has one row per file, built from a partial aggregate per (file, field count).
    """
    parsed = shapes.where(F.col("reason").isNull())
    per_width = parsed.groupBy("path", "n_fields").agg(F.count(F.lit(1)).alias("_lines"))
    widths = per_width.groupBy("path").agg(
        F.max_by("n_fields", F.struct(F.col("_lines"), -F.col("n_fields"))).alias("width")
    )
    joined = join_skewed(classified, widths, "path", "left")
    ragged = F.col("reason").isNull() & (F.col("n_fields") != F.col("width"))
    return joined.withColumn("reason", F.when(ragged, F.lit(RAGGED)).otherwise(F.col("reason")))


def _split_result(status: DataFrame, value_cols: list[str]) -> Parsed:
    valid = status.where(F.col("reason").isNull()).select("path", "line_no", *value_cols)
    rejected = status.where(F.col("reason").isNotNull()).select("path", "line_no", "reason")
    is_valid = F.col("reason").isNull()
    is_ragged = F.col("reason") == F.lit(RAGGED)
    profile = status.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(is_valid, 1)).alias("n_valid"),
        F.count(F.when(~is_valid & ~is_ragged, 1)).alias("n_bad"),
        F.count(F.when(is_ragged, 1)).alias("n_ragged"),
        F.first("width", ignorenulls=True).cast("int").alias("width"),
    )
    return Parsed(valid, rejected, profile)


def parse_point_lines(lines: DataFrame, line_col: str = "line") -> Parsed:
    """Dense points: trim the line, split on each single space, every field a finite decimal.

    Empty fields (blank line, doubled space), tabs between numbers, NaN, Infinity, overflow,
    decimal commas and non-ASCII minus signs reject the line. The fields are cast as one array;
    only rejected lines are looked at again to name the reason.
    """
    raw = lines.select("path", "line_no", F.col(line_col).alias("line"))
    trimmed = strip_control(F.col("line"))
    fields = F.split(trimmed, " ", -1)
    values = fields.try_cast("array<double>")
    shaped = _all_finite(trimmed, values)
    empty = F.exists(fields, lambda f: strip_control(f) == F.lit(""))
    reason = (
        F.when(F.col("line").isNull(), F.lit(NULL_LINE))
        .when(shaped, F.lit(None).cast("string"))
        .when(empty, F.lit(EMPTY_FIELD))
        .otherwise(F.lit(NOT_A_NUMBER))
    )
    columns = [
        "path",
        "line_no",
        values.alias("features"),
        F.size(fields).alias("n_fields"),
        reason.alias("reason"),
    ]
    classified = distinct_lines(raw).select(*columns)
    shapes = distinct_lines(raw.select(*columns).select("path", "line_no", "n_fields", "reason"))
    return _split_result(_with_width(classified, shapes), ["features"])


def parse_count_lines(lines: DataFrame, line_col: str = "line") -> Parsed:
    """Count-matrix rows: trim, split at every character outside [A-Za-z0-9_], drop empty
    pieces at the end only; every piece must be ASCII digits. An inner empty piece (doubled
    separator, leading minus, blank line) rejects the line. See `number_documents` for ids."""
    raw = lines.select("path", "line_no", F.col(line_col).alias("line"))
    body = F.regexp_replace(strip_control(F.col("line")), "[^A-Za-z0-9_]+\\z", "")
    pieces = F.split(body, "[^A-Za-z0-9_]", -1)
    empty = F.array_contains(pieces, "")
    shaped = ~body.rlike("[A-Za-z_]") & ~empty
    reason = (
        F.when(F.col("line").isNull(), F.lit(NULL_LINE))
        .when(shaped, F.lit(None).cast("string"))
        .when(empty, F.lit(EMPTY_FIELD))
        .otherwise(F.lit(NOT_DIGITS))
    )
    columns = [
        "path",
        "line_no",
        pieces.try_cast("array<double>").alias("counts"),
        F.size(pieces).alias("n_fields"),
        reason.alias("reason"),
    ]
    classified = distinct_lines(raw).select(*columns)
    shapes = distinct_lines(raw.select(*columns).select("path", "line_no", "n_fields", "reason"))
    parsed = _split_result(_with_width(classified, shapes), ["counts"])
    profile = parsed.profile.select(
        "path",
        "n_lines",
        "n_valid",
        (F.col("n_bad") + F.col("n_ragged")).alias("n_rejected"),
        "width",
    )
    return Parsed(parsed.valid, parsed.rejected, profile)


def number_documents(count_rows: DataFrame) -> DataFrame:
    """(path, line_no, doc_id, counts): each file's valid rows numbered 0.. in line order."""
    numbered = number_within_groups(count_rows, ["path"], ["line_no"], "doc_id")
    return numbered.select("path", "line_no", "doc_id", "counts")


def parse_labeled_lines(lines: DataFrame, line_col: str = "line", zero_last: bool = False) -> Parsed:
    """Labelled rows `label,f1 f2 ... fd`.

    The line is split at commas with empty pieces at the end dropped; pieces after the second
    are ignored. The label and each space-separated feature, trimmed of characters <= U+0020,
    must be finite decimals; an empty feature field rejects, empty fields at the end are
    dropped. `zero_last=True` keeps the width but sets the last feature to 0.0, in the legacy
    layout; the last field is still checked.
    """
    raw = lines.select("path", "line_no", F.col(line_col).alias("line"))
    pieces = F.split(F.regexp_replace(F.col("line"), ",+\\z", ""), ",", -1)
    label = finite_double(strip_control(F.get(pieces, 0)))
    feature_text = F.regexp_replace(F.coalesce(F.get(pieces, 1), F.lit("")), " +\\z", "")
    fields = F.when(feature_text == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(feature_text, " ", -1)
    )
    values = fields.try_cast("array<double>")
    shaped = _all_finite(feature_text, values)
    empty = F.exists(fields, lambda f: strip_control(f) == F.lit(""))
    reason = (
        F.when(F.col("line").isNull(), F.lit(NULL_LINE))
        .when((F.size(pieces) < 2) | (F.size(fields) == 0), F.lit(MISSING_PIECE))
        .when(label.isNull(), F.lit(BAD_LABEL))
        .when(shaped, F.lit(None).cast("string"))
        .when(empty, F.lit(EMPTY_FIELD))
        .otherwise(F.lit(NOT_A_NUMBER))
    )
    features = values
    if zero_last:
        zeroed = F.concat(F.slice(values, 1, F.size(values) - 1), F.array(F.lit(0.0)))
        features = F.when(F.size(values) > 0, zeroed)
    columns = [
        "path",
        "line_no",
        label.alias("label"),
        features.alias("features"),
        F.size(fields).alias("n_fields"),
        reason.alias("reason"),
    ]
    classified = distinct_lines(raw).select(*columns)
    shapes = distinct_lines(raw.select(*columns).select("path", "line_no", "n_fields", "reason"))
    return _split_result(_with_width(classified, shapes), ["label", "features"])
