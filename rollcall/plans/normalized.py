"""Normalized schema of the system of record, and the joins that denormalize it into the snapshot source tables.

A member's name, attributes, phone or address is stored as an effective-dated *link* row that references a *detail* row
holding the values. Several links may share a detail, and an address detail also references a *place*. A plan *variant*
belongs to a *plan*, which belongs to an *issuer*.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from rollcall.functions.dates import time_literal
from rollcall.model import CONTACTS, MEMBER_KEY, PROFILES
from rollcall.operators.joins import lookup
from rollcall.sources.tables import Catalog, Table, columns_of_type

# Sentinel detail_end_date for links with no detail row, so they are never treated as current versions.
MISSING_DETAIL_END = datetime(1970, 1, 1)

PLACE_COLUMNS = "line1_address line2_address line3_address city zip_code state_code country_code".split()
PLACES = Table(
    "place",
    {"place_id": "bigint", **{name: CONTACTS.columns[name] for name in PLACE_COLUMNS}},
)

VARIANTS = Table("plan_variant", {"plan_id": "bigint", "enrt_cd": "string"})
PLANS = Table("plan", columns_of_type("bigint", "plan_id issuer_id"))
ISSUERS = Table("issuer", {"issuer_id": "bigint", "carrier_name": "string"})


@dataclass(frozen=True)
class LinkedKind:
    """Maps a version ``kind`` to its denormalized table (``joined``), ``id_column`` and detail columns (``values``)."""

    kind: str
    joined: Table
    id_column: str
    values: Sequence[str]

    @property
    def links(self) -> Table:
        date_cols = columns_of_type(
            "timestamp_ntz", "effective_start_date effective_end_date"
        )
        return Table(
            f"{self.kind.lower()}_link",
            {
                **columns_of_type("bigint", f"version_id {MEMBER_KEY} detail_id"),
                **date_cols,
            },
        )

    @property
    def details(self) -> Table:
        timestamp_cols = columns_of_type(
            "timestamp_ntz", "detail_end_date create_datetime update_datetime"
        )
        value_cols = {
            name: {**self.joined.columns, **PLACES.columns}[name]
            for name in self.values
        }
        return Table(
            f"{self.kind.lower()}_detail",
            {"detail_id": "bigint", **timestamp_cols, **value_cols},
        )

    def versions(self, catalog: Catalog) -> DataFrame:
        """Left join all links, including ended ones, to their details. ``detail_found`` flags whether one exists."""
        details = catalog.read(self.details).withColumn("detail_found", lit(True))
        if "place_id" in self.values:
            details = lookup(details, catalog.read(PLACES), ["place_id"])
        joined = lookup(catalog.read(self.links), details, ["detail_id"]).fillna(
            False, ["detail_found"]
        )
        end_date = when(col("detail_found"), col("detail_end_date")).otherwise(
            time_literal(MISSING_DETAIL_END)
        )
        return joined.withColumns(
            {
                self.id_column: col("version_id"),
                "kind": lit(self.kind),
                "detail_end_date": end_date,
            }
        )


LINKED_KINDS = (
    LinkedKind(
        "NAME", PROFILES, "profile_id", "first_name middle_name last_name".split()
    ),
    LinkedKind(
        "ATTR",
        PROFILES,
        "profile_id",
        "birth_date gender_code ssn_tx csa_csf_num itprwy_code".split(),
    ),
    LinkedKind(
        "PHONE",
        CONTACTS,
        "contact_id",
        "is_primary_code type_code phone_number".split(),
    ),
    LinkedKind(
        "ADDRESS",
        CONTACTS,
        "contact_id",
        "type_code is_mailing_address_code same_as_mailing_code is_international_address_code place_id".split(),
    ),
)


def plan_catalog(catalog: Catalog) -> DataFrame:
    """Return one row per plan variant, with its issuer ID and name where available."""
    variants = lookup(catalog.read(VARIANTS), catalog.read(PLANS), ["plan_id"])
    return lookup(variants, catalog.read(ISSUERS), ["issuer_id"])
