"""Decode CDC messages. All functions support both streaming and batch DataFrames.

A message's value is the JSON object ``{"before", "after", "source": {"schema", "table", "lsn"}, "op", "ts_ms"}``.
A *delivery* is a valid message for a captured table. Deliveries with the same table, row id and log sequence number
(LSN) are duplicates of one *change*, and deduplication keeps the first to arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    current_timestamp,
    date_from_unix_date,
    exists,
    explode,
    from_json,
    get,
    get_json_object,
    json_object_keys,
    lit,
    min_by,
    octet_length,
    struct,
    when,
)

from rollcall.functions.conditions import all_of, any_of, holds
from rollcall.functions.text import first_matching_label
from rollcall.operators.ranking import first_per_key
from rollcall.sources.tables import Table, columns_of_type

READ, INSERT, UPDATE, DELETE, TRUNCATE = OPS = ("r", "c", "u", "d", "t")
CHANGE_KEY = ("table_name", "id", "lsn")

TOMBSTONE = "TOMBSTONE"
MALFORMED = "MALFORMED"
EXCLUDED = "EXCLUDED"
INVALID = "INVALID"
ACCEPTED = "ACCEPTED"

# Columns that replica and history tables store alongside a captured table's own fields.
_RESERVED_NAMES = frozenset(
    "id lsn msg_seq live op from_lsn to_lsn ended_by commit_no".split()
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


@dataclass(frozen=True, eq=False)
class CapturedTable:
    """A CDC source table. ``fields`` holds its columns other than the primary key, the bigint ``id``."""

    name: str
    fields: Mapping[str, str]
    schema: str = "public"

    def __post_init__(self) -> None:
        if conflicts := _RESERVED_NAMES.intersection(self.fields):
            raise ValueError(
                f"{self.name} cannot have fields named {', '.join(sorted(conflicts))}"
            )

    @property
    def columns(self) -> dict[str, str]:
        return {"id": "bigint", **self.fields}

    def image(self, side: str) -> Column:
        """Return the decoded column that holds this table's typed ``before`` or ``after`` image."""
        return col(f"{self.name}_{side}")


PERSON = CapturedTable(
    "person",
    {
        **columns_of_type("string", "first_name last_name"),
        "birth_date": "date",
        **columns_of_type("string", "ssn email"),
    },
)
APPLICATION = CapturedTable(
    "application",
    {**columns_of_type("string", "logical_id status"), "revision": "bigint"},
)
PLAN_ENROLLMENT = CapturedTable(
    "plan_enrollment",
    {
        **columns_of_type("bigint", "appln_id person_id"),
        "plan_cd": "string",
        **columns_of_type("date", "cov_start_dt cov_end_dt"),
        "status": "string",
    },
)
CAPTURED = (PERSON, APPLICATION, PLAN_ENROLLMENT)


def is_change_for_table(table: CapturedTable) -> Column:
    """Check whether a decoded row is a delivery for this table."""
    return col("table_name") == table.name


def select_by_table(
    tables: Sequence[CapturedTable], build_expr: Callable[[CapturedTable], Column]
) -> Column:
    """Evaluate the expression that ``build_expr`` returns for each delivery's source table."""
    return coalesce(
        *(when(is_change_for_table(table), build_expr(table)) for table in tables)
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into every filter that uses it."""
    return explode(array(expr))


def _parse(messages: DataFrame, tables: Sequence[CapturedTable]) -> DataFrame:
    """Parse the message value into the ``_sent`` struct, which is null unless the value is exactly one JSON object.

    Ids, LSNs and timestamps are null unless they are JSON integers. Other row fields are parsed as strings.
    """
    payload = col("msg_value")
    size = octet_length("msg_value")
    row_ddl = Table(
        "row",
        {
            **{name: "string" for table in tables for name in table.fields},
            "id": "bigint",
        },
    ).ddl
    source_ddl = "struct<schema: string, table: string, lsn: bigint>"
    envelope_ddl = f"before: struct<{row_ddl}>, after: struct<{row_ddl}>, source: {source_ddl}, op: string, ts_ms: bigint, size: int"
    # The parser ignores trailing content after a complete value. Wrap the payload in an array to detect it.
    wrapped = concat(
        lit('{"list":['), payload, lit(',{"size":'), size.cast("string"), lit("}]}")
    )
    parsed = from_json(
        wrapped, f"list array<struct<{envelope_ddl}>>, flaw string", _STRICT_JSON
    )
    envelope, sentinel = (get("_parsed.list", index) for index in (0, 1))
    # A corrupt record is either a syntax error or just a type mismatch. Reparse only those few to tell them apart.
    untyped = from_json(
        wrapped, "list array<struct<size: string>>, flaw string", _STRICT_JSON
    )
    has_valid_syntax = exists(
        array(untyped),
        lambda x: x["flaw"].isNull()
        & (get(x["list"], 1)["size"] == size.cast("string")),
    )
    is_well_formed = when(
        col("_parsed.flaw").isNull(), sentinel["size"] == size
    ).otherwise(has_valid_syntax)
    parsed_df = messages.withColumn("_parsed", _evaluate_once(parsed))
    return parsed_df.withColumn(
        "_sent", _evaluate_once(when(is_well_formed, envelope))
    ).drop("_parsed")


def _typed_image(table: CapturedTable, side: str) -> Column:
    """Cast a row image to the table's schema. Dates arrive as epoch days; missing or invalid fields become null."""
    image = col(f"_sent.{side}")

    def cast_field(name: str, dtype: str) -> Column:
        return (
            date_from_unix_date(image[name].try_cast("int"))
            if dtype == "date"
            else image[name].try_cast(dtype)
        )

    fields = [
        cast_field(name, dtype).alias(name) for name, dtype in table.columns.items()
    ]
    return when(is_change_for_table(table) & image.isNotNull(), struct(*fields))


def decode(
    messages: DataFrame, tables: Sequence[CapturedTable] = CAPTURED
) -> DataFrame:
    """Add a ``disposition`` to each message, plus table_name, op, lsn, id, ts_ms and row images for deliveries."""
    op = col("_sent.op")
    source = col("_sent.source")
    header = {
        "table_name": source["table"],
        "op": op,
        "lsn": source["lsn"],
        "id": when(op == DELETE, col("_sent.before.id")).when(
            op != TRUNCATE, col("_sent.after.id")
        ),
        "ts_ms": col("_sent.ts_ms"),
    }
    is_valid = (
        op.isin(*OPS)
        & header["lsn"].isNotNull()
        & (header["id"].isNotNull() | (op == TRUNCATE))
    )
    dispositions = {
        TOMBSTONE: col("msg_value").isNull(),
        MALFORMED: col("_sent").isNull(),
        EXCLUDED: ~is_captured(source["schema"], source["table"], tables),
        INVALID: ~holds(is_valid),
        ACCEPTED: lit(True),
    }
    images = {
        f"{table.name}_{side}": _typed_image(table, side)
        for table in tables
        for side in ("before", "after")
    }
    return (
        _parse(messages, tables)
        .withColumn("disposition", _evaluate_once(first_matching_label(dispositions)))
        .withColumns(
            {name: when(is_valid_change(), value) for name, value in header.items()}
        )
        .withColumns(images)
        .drop("_sent")
    )


def parse_headers(messages: DataFrame) -> DataFrame:
    """Extract source_schema, source_table, op and lsn from every well-formed message, even for uncaptured tables."""
    source = col("_sent.source")
    well_formed_df = _parse(messages, ()).filter(col("_sent").isNotNull())
    return well_formed_df.select(
        source["schema"].alias("source_schema"),
        source["table"].alias("source_table"),
        "_sent.op",
        "_sent.source.lsn",
    )


def is_captured(
    schema: Column, table_name: Column, tables: Sequence[CapturedTable]
) -> Column:
    """Check whether a source schema and table name exactly match one of ``tables``. The result is never null."""
    return holds(
        any_of(
            (schema == table.schema) & (table_name == table.name) for table in tables
        )
    )


def image_field_names(side: str) -> Column:
    """Return all field names in the ``before`` or ``after`` image, declared or not, or null if there is no image."""
    return json_object_keys(get_json_object("msg_value", f"$.{side}"))


def has_full_before(table: CapturedTable) -> Column:
    """Check whether a delivery's before image contains every column of its table. Explicit nulls count as present."""
    all_non_null = all_of(
        table.image("before")[name].isNotNull() for name in table.columns
    )
    has_all_fields = (
        F.size(array_except(lit(list(table.columns)), image_field_names("before"))) == 0
    )
    return holds(table.image("before").isNotNull() & (all_non_null | has_all_fields))


def is_valid_change() -> Column:
    """Check whether a decoded message is a valid change to a captured table."""
    return col("disposition") == ACCEPTED


def is_malformed() -> Column:
    """Check whether a decoded message failed parsing or validation."""
    return col("disposition").isin(MALFORMED, INVALID)


def deliveries(
    messages: DataFrame, tables: Sequence[CapturedTable] = CAPTURED
) -> DataFrame:
    """Decode messages and return the valid changes, including duplicates."""
    return decode(messages, tables).filter(is_valid_change())


def deduplicate_changes(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Return one row per change, with its key and ``cols`` from the first delivery, however late duplicates arrive.

    When streaming, the state store tracks the timestamp of the batch in which each change first appeared, and only
    that batch emits it. The stream must be written in update output mode.
    """
    if not df.isStreaming:
        return first_per_key(df, CHANGE_KEY, ["msg_seq"]).select(*CHANGE_KEY, *cols)
    return (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(*CHANGE_KEY)
        .agg(
            min_by(struct(*cols), "msg_seq").alias("first"),
            F.min("batch_time").alias("first_seen"),
        )
        .filter(col("first_seen") == current_timestamp())
        .select(*CHANGE_KEY, "first.*")
    )
