"""Jobs that parse the numeric line tables and profile each file before a fit.

`point_lines`, `count_lines` and `labeled_lines` hold (path, line_no, line); each path is one
data set. Parsing never fails on dirty input: rejected lines are quarantined with a reason,
available from the `parsed_*` functions as `Parsed.rejected`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.operators.parsing import (
    Parsed,
    number_documents,
    parse_count_lines,
    parse_labeled_lines,
    parse_point_lines,
)
from tablelearn.session import read_table


def parsed_points(spark: SparkSession, data_dir: str) -> Parsed:
    return parse_point_lines(read_table(spark, data_dir, "point_lines"))


def parsed_counts(spark: SparkSession, data_dir: str) -> Parsed:
    return parse_count_lines(read_table(spark, data_dir, "count_lines"))


def parsed_labeled(spark: SparkSession, data_dir: str, zero_last: bool = False) -> Parsed:
    return parse_labeled_lines(read_table(spark, data_dir, "labeled_lines"), zero_last=zero_last)


def point_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, line_no, features) for every valid, non-ragged point line."""
    return parsed_points(spark, data_dir).valid


def point_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, line_no, reason) for every quarantined point line."""
    return parsed_points(spark, data_dir).rejected


def point_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, n_lines, n_valid, n_bad, n_ragged, width) per point file."""
    return parsed_points(spark, data_dir).profile


def count_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, line_no, doc_id, counts) for every valid count-matrix line."""
    return number_documents(parsed_counts(spark, data_dir).valid)


def count_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, line_no, reason) for every quarantined count-matrix line."""
    return parsed_counts(spark, data_dir).rejected


def count_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, n_lines, n_valid, n_rejected, width) per count-matrix file."""
    return parsed_counts(spark, data_dir).profile


def labeled_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, line_no, label, features) for every valid labelled line."""
    return parsed_labeled(spark, data_dir).valid


def labeled_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, line_no, reason) for every quarantined labelled line."""
    return parsed_labeled(spark, data_dir).rejected


def labeled_line_parse_zero_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with the last feature set to 0.0, in the legacy layout, which zeroes the last feature."""
    return parsed_labeled(spark, data_dir, zero_last=True).valid


def labeled_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, n_lines, n_valid, n_bad, n_ragged, width) per labelled file."""
    return parsed_labeled(spark, data_dir).profile
