"""Stage the profiles, contacts and plan catalog from the normalized tables of the system of record."""

from __future__ import annotations

from pyspark.sql.functions import col

from rollcall.model import CONTACTS, PLAN_CATALOG, PROFILES
from rollcall.operators.joins import union_by_name
from rollcall.plans.normalized import LINKED_KINDS, plan_catalog
from rollcall.sources.tables import Catalog, Table
from rollcall.sources.warehouse import ReplacePartitions, Warehouse


def get_assembled_table(table: Table) -> Table:
    """Extend the profiles or contacts schema with ``detail_found``, which flags whether a link's detail row exists."""
    return Table(table.name, {**table.columns, "detail_found": "boolean"})


def assemble_sources(warehouse: Warehouse, source_catalog: Catalog) -> dict[str, int]:
    """Overwrite the plan catalog and the versions of ``LINKED_KINDS``, and return row and missing-detail counts.

    Existing versions of kinds keyed directly by member, such as emails and employments, are preserved.
    """

    def build_write(table: Table) -> ReplacePartitions:
        linked_kinds = [linked for linked in LINKED_KINDS if linked.joined is table]
        preserved_df = warehouse.read(table).filter(
            ~col("kind").isin([linked.kind for linked in linked_kinds])
        )
        assembled_df = union_by_name(
            [
                *(linked.versions(source_catalog) for linked in linked_kinds),
                preserved_df,
            ]
        )
        return ReplacePartitions(
            get_assembled_table(table),
            assembled_df,
            counts={"missing": ~col("detail_found")},
        )

    staged_writes = warehouse.commit(
        build_write(PROFILES),
        build_write(CONTACTS),
        ReplacePartitions(PLAN_CATALOG, plan_catalog(source_catalog)),
    )
    row_counts = {staged.write.table.name: staged.row_count for staged in staged_writes}
    return {
        **row_counts,
        "missing_details": sum(
            staged.counts.get("missing", 0) for staged in staged_writes
        ),
    }
