"""Read and parse carrier files: a header line, then one unquoted, pipe-delimited record per member coverage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    size,
    split,
    when,
)

from rollcall.functions.conditions import any_of
from rollcall.functions.dates import date_literal, parse_iso_date
from rollcall.functions.text import first_matching_label
from rollcall.model import FILE_LINES, CARRIER_FIELDS, SNAPSHOT_WIDTHS
from rollcall.operators.ordering import add_global_row_number, add_row_number_per_key
from rollcall.run import Month

# File names are not unique across carriers or months.
FILE_KEY = ("carrier_name", "recon_month", "source_file_name")
LINE_KEY = ("source_file_name", "line_no")
FIELD_COUNT = "FIELD_COUNT"
BAD_DATE = "BAD_DATE"
TOO_WIDE = "TOO_WIDE"


def read_carrier_files(
    spark: SparkSession, path: str, carrier: str, month: Month, received_date: date
) -> DataFrame:
    """Read one delivery's text files and number the lines within each file. Large files are split across tasks."""
    lines_df = spark.read.text(path).select(
        col("value").alias("line_text"),
        col("_metadata.file_name").alias("source_file_name"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place_in_block"),
    )
    numbered_df = add_row_number_per_key(
        lines_df, ["path"], ["block", "place_in_block"], "line_no"
    )
    delivery_cols = {"carrier_name": lit(carrier), "recon_month": lit(month.key)}
    return FILE_LINES.shape(
        numbered_df, {**delivery_cols, "file_process_dt": date_literal(received_date)}
    )


def is_record_line() -> Column:
    """Return a predicate that excludes header and empty lines."""
    return (col("line_no") != 1) & (col("line_text") != "")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each record into typed columns, or set the first applicable ``reject_reason``. Strings are kept as is."""
    tokens = col("_pieces")
    fields = {
        name: nullif(get(tokens, index), lit(""))
        for index, name in enumerate(CARRIER_FIELDS)
    }
    parsed_dates = {
        name: parse_iso_date(fields[name])
        for name, dtype in CARRIER_FIELDS.items()
        if dtype == "date"
    }
    reject_conditions = {
        FIELD_COUNT: size(tokens) != len(CARRIER_FIELDS),
        BAD_DATE: any_of(
            fields[name].isNotNull() & value.isNull()
            for name, value in parsed_dates.items()
        ),
        TOO_WIDE: any_of(
            length(fields[name]) > SNAPSHOT_WIDTHS[name]
            for name in ("mbr_ssn_num", "subscr_ssn_num")
        ),
    }
    is_valid = is_record_line() & col("reject_reason").isNull()
    return (
        lines_df.withColumn("_pieces", split("line_text", r"\|"))
        .withColumn(
            "reject_reason",
            when(is_record_line(), first_matching_label(reject_conditions)),
        )
        .withColumns(
            {
                name: when(is_valid, value)
                for name, value in {**fields, **parsed_dates}.items()
            }
        )
        .drop("_pieces")
    )


def assign_seq_nums(lines_df: DataFrame, first_seq_num: int) -> DataFrame:
    """Assign a consecutive seq_num to each distinct record line, ordered by received date, file and line number."""
    keys_df = (
        lines_df.filter(is_record_line())
        .select("file_process_dt", *LINE_KEY)
        .distinct()
    )
    order_by = [asc_nulls_last("file_process_dt"), *LINE_KEY]
    return add_global_row_number(keys_df, order_by, "seq_num", first_seq_num).drop(
        "file_process_dt"
    )
