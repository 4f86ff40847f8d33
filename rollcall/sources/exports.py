"""File exports for external consumers. Every format round-trips losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from rollcall.sources.files import PARQUET_OPTIONS
from rollcall.sources.tables import Table

# In delimited files, null is written as an empty field and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "sep": "|",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"parquet": PARQUET_OPTIONS, "json": {}, "csv": _CSV_OPTIONS}
# Spark reads a quoted empty string as null unless nullValue is overridden, so set it to a Unicode noncharacter.
_READ_OPTIONS = {
    **_WRITE_OPTIONS,
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\uffff"},
}

FORMATS = tuple(_WRITE_OPTIONS)


def export_by_carrier(
    table: Table, df: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Write ``carrier=<name>`` partitions under a new ``path``. Each task writes one file per carrier in its input."""
    carrier = when(col("carrier_name") == "", "(empty)").otherwise(
        coalesce("carrier_name", lit("(none)"))
    )
    writer = table.shape(df).withColumn("carrier", carrier).write.partitionBy("carrier")
    writer.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)


def export_rows(df: DataFrame, path: str, file_format: str = "parquet") -> int:
    """Write ``df`` to a new ``path`` and return the row count."""
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write
    writer.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)
    return observation.get["rows"]


def read_export(
    spark: SparkSession, table: Table, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read an export with the table's declared schema, failing on malformed records."""
    options = {
        **_READ_OPTIONS[file_format],
        "mode": "FAILFAST",
        "recursiveFileLookup": "true",
    }
    return (
        spark.read.format(file_format).options(**options).schema(table.ddl).load(path)
    )
