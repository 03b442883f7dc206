"""Profile an export before loading it: detect header drift and infer column formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.functions.forms import TextFormat
from stockwright.functions.quantities import total
from stockwright.operators.joins import join_summary, union_all
from stockwright.sources import records

# Ordered from narrowest to widest, so the first match is the most specific.
INFERRED_FORMS = (
    forms.integer,
    forms.identifier,
    forms.dec7,
    forms.iso_date,
    forms.dmy_date,
    forms.timestamp,
)


def detect_header_drift(lines_df: DataFrame) -> DataFrame:
    """Compare each file's header to its baseline and count records with the wrong number of fields.

    The baseline is the header of the first file, in path order, with the same file name.
    """
    headers_df = records.headers(lines_df).withColumn("file_name", records.file_name())
    baselines_df = headers_df.groupBy("file_name").agg(
        F.min("file_path").alias("baseline_path"),
        F.min_by("header", "file_path").alias("baseline"),
    )
    record_counts_df = (
        records.filter_record_lines(lines_df)
        .groupBy(
            "file_path", F.size(records.split_line(F.col("line_text"))).alias("width")
        )
        .count()
        .join(headers_df, "file_path")
        .groupBy("file_path")
        .agg(
            F.sum("count").alias("records"),
            F.sum(F.when(F.col("width") != F.size("header"), F.col("count"))).alias(
                "wrong"
            ),
        )
    )

    def format_array_difference(left: str, right: str) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    is_reordered = F.array_intersect("header", "baseline") != F.array_intersect(
        "baseline", "header"
    )
    return (
        join_summary(headers_df, baselines_df, "file_name")
        .join(record_counts_df, "file_path", "left")
        .select(
            "file_path",
            "baseline_path",
            format_array_difference("header", "baseline").alias("added_columns"),
            format_array_difference("baseline", "header").alias("missing_columns"),
            is_reordered.alias("reordered"),
            F.zeroifnull("records").alias("record_count"),
            F.zeroifnull("wrong").alias("wrong_width_count"),
        )
    )


def infer_forms(lines_df: DataFrame, min_percent: int = 95) -> DataFrame:
    """Infer each table column's format: the first to match `min_percent` of its non-missing values."""
    fields_df = records.parse_records(lines_df).select(
        "table_name", "fields", F.posexplode("header").alias("place", "column_name")
    )
    # A field with embedded quotes matches no format, so there is no need to unescape it.
    values_df = fields_df.select(
        "table_name", "column_name", F.get("fields", "place").alias("value")
    )
    all_columns_df = records.headers(lines_df).select(
        "table_name", F.explode("header").alias("column_name")
    )

    def count_matches(text_format: TextFormat) -> Column:
        # Fast path: most values are short digit strings, which all match the same formats as "1".
        is_match = F.when(F.col("few_digits"), text_format.fits("'1'")).otherwise(
            text_format.fits("value")
        )
        return total(is_match.cast("int")).alias(text_format.name)

    match_counts_df = (
        union_all(
            [values_df.where(~F.col("value").isin("", forms.NULL_TEXT)), all_columns_df]
        )
        .withColumn("few_digits", F.col("value").rlike(r"^[0-9]{1,9}\z"))
        .groupBy("table_name", "column_name")
        .agg(F.count("value").alias("text"), *map(count_matches, INFERRED_FORMS))
    )
    present_count = F.col("text")

    def build_candidate(format_name: str) -> Column:
        return F.struct(
            F.lit(format_name).alias("inferred_form"),
            F.col(format_name).alias("fitting_count"),
        )

    def meets_threshold(format_name: str) -> Column:
        return (present_count > 0) & (
            F.col(format_name) * 100 >= present_count * min_percent
        )

    candidates = (
        F.when(meets_threshold(fmt.name), build_candidate(fmt.name))
        for fmt in INFERRED_FORMS
    )
    return match_counts_df.withColumn(
        "best", F.coalesce(*candidates, build_candidate("text"))
    ).select(
        "table_name", "column_name", present_count.alias("present_count"), "best.*"
    )
