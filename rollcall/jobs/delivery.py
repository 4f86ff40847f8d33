"""Export the report as an extract for reporting tools and as outbound files for carriers."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from rollcall.functions.stamps import update_audit_values
from rollcall.functions.text import first_matching_label, is_blank
from rollcall.model import ReportStatus
from rollcall.operators.updates import update_where
from rollcall.plans.report import FLAG_COLUMNS, REPORT, VALUE_COLUMNS
from rollcall.plans.states import has_status
from rollcall.run import Run
from rollcall.session import run_concurrently
from rollcall.sources.exports import export_by_carrier, read_export
from rollcall.sources.tables import Table, columns_of_type
from rollcall.sources.warehouse import Append, ReplacePartitions, Warehouse

JOB = "rollcall.report_delivery"

EXTRACT = Table(
    "report_extract",
    {
        **columns_of_type("bigint", "feed_seq_num snap_rec_seq_num"),
        **columns_of_type("string", "carrier_name record_flag"),
        **VALUE_COLUMNS,
        **FLAG_COLUMNS,
    },
)

OUTBOUND_FILE = Table(
    "outbound_file",
    {
        **columns_of_type("string", "report_id recon_month carrier_name logical_id"),
        **FLAG_COLUMNS,
        **VALUE_COLUMNS,
    },
)

DELIVERY_LOG = Table(
    "report_delivery_log",
    {
        "batch_run_id": "bigint",
        **columns_of_type("string", "report_id carrier_name failure_reason folder"),
    },
)


@dataclass(frozen=True)
class DeliveryResult:
    """The output folder (``None`` if no rows were pending) and the sent and failed row counts."""

    folder: str | None
    sent: int
    failed: int


def export_report(
    report_df: DataFrame, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Export report rows with snapshot values, feed values and all flags, partitioned by carrier, and read them back."""
    export_by_carrier(
        EXTRACT,
        report_df.withColumn("record_flag", col("subscr_id_match_flag")),
        folder,
        file_format,
    )
    return read_export(report_df.sparkSession, EXTRACT, folder, file_format)


def _failure_reason() -> Column:
    """Return the reason a row is undeliverable: no carrier, no member identifier, or a line break in a field."""
    id_columns = [
        f"{side}_{name}"
        for side in ("snap", "feed")
        for name in ("mbr_id", "mem_ssn", "subscr_ssn")
    ]
    text_columns = [
        name
        for name, dtype in OUTBOUND_FILE.columns.items()
        if dtype == "string" and name not in FLAG_COLUMNS
    ]
    return first_matching_label(
        {
            "NO_CARRIER": is_blank("carrier_name"),
            "NO_IDENTIFIER": is_blank(concat_ws("", *id_columns)),
            "LINE_BREAK": concat_ws("", *text_columns).rlike(r"[\r\n]"),
        }
    )


def deliver_report(warehouse: Warehouse, run: Run, outbox: str) -> DeliveryResult:
    """Write the month's pending report rows as delimited files per carrier, and mark each row as sent or failed.

    Each attempt writes to a new folder under ``outbox``. The status updates and the delivery log, which records that
    folder, are published only after the files are complete. Transfer only the folders listed in the log: this ensures
    that no row is marked as sent without being in a file, or sent twice after a crash.
    """
    partitions = [run.month.key]
    is_failed = col("failure_reason").isNotNull()
    report_df = warehouse.read(REPORT, partitions).withColumn(
        "failure_reason", _failure_reason()
    )
    pending_df = report_df.filter(has_status(ReportStatus.PENDING))
    if pending_df.isEmpty():
        return DeliveryResult(None, 0, 0)
    folder = f"{outbox.rstrip('/')}/{run.month.key}-{run.batch_id}-{uuid4().hex[:12]}"
    updates = {
        "processing_status": when(is_failed, ReportStatus.FAILED).otherwise(
            ReportStatus.SENT
        ),
        **update_audit_values(JOB, run.started_at),
    }
    log_df = pending_df.withColumn("folder", when(~is_failed, folder))
    writes = [
        Append(DELIVERY_LOG, log_df, {"sent": ~is_failed, "failed": is_failed}),
        ReplacePartitions(
            REPORT,
            update_where(report_df, has_status(ReportStatus.PENDING), updates),
            partitions,
        ),
    ]
    # Rebalance to write a few evenly sized files per carrier. Spark still splits a large carrier across many tasks.
    outbound_df = pending_df.filter(~is_failed).hint("rebalance", "carrier_name")
    staged, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.stage(*writes),
            lambda: export_by_carrier(OUTBOUND_FILE, outbound_df, folder, "csv"),
        ],
    )
    warehouse.publish(staged)
    return DeliveryResult(folder, **staged[0].counts)
