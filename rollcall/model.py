"""Input table schemas: the system of record, its snapshot, carrier feeds, and the change data capture (CDC) log.

Bigint columns ending in ``_cd`` or ``_code``, or named ``member_type``, are foreign keys to the code table.
"""

from __future__ import annotations

from rollcall.sources.tables import Table, columns_of_type

CODES = Table(
    "reference_data",
    {
        "reference_data_id": "bigint",
        **columns_of_type("string", "reference_type reference_code"),
        "effective_end_date": "timestamp_ntz",
        "external_code": "string",
    },
)

PLAN_CATALOG = Table(
    "plan_catalog",
    {
        "plan_id": "bigint",
        "enrt_cd": "string",
        "issuer_id": "bigint",
        "carrier_name": "string",
    },
)

MEMBERS = Table(
    "person_mbrsh",
    {
        **columns_of_type("bigint", "person_mbrsh_id person_id appln_id"),
        "logcl_appln_id_tx": "string",
        "appln_status_cd": "bigint",
        "appln_rtrd_cd": "string",
        **columns_of_type(
            "bigint", "is_primary_application_code is_cover_required_code"
        ),
        "effective_end_date": "timestamp_ntz",
    },
)

_VERSION_COLUMNS = {
    "person_mbrsh_id": "bigint",
    "kind": "string",
    **columns_of_type(
        "timestamp_ntz",
        "effective_start_date effective_end_date detail_end_date create_datetime update_datetime",
    ),
}

PROFILES = Table(
    "person_profile",
    {
        "profile_id": "bigint",
        **_VERSION_COLUMNS,
        **columns_of_type("string", "first_name middle_name last_name"),
        "birth_date": "timestamp_ntz",
        **columns_of_type(
            "string", "ssn_tx csa_csf_num payroll_office_number organization_code"
        ),
        **columns_of_type("bigint", "gender_code itprwy_code member_type reln_cd"),
    },
)

CONTACTS = Table(
    "person_contact",
    {
        "contact_id": "bigint",
        **_VERSION_COLUMNS,
        **columns_of_type(
            "bigint",
            "is_primary_code type_code is_mailing_address_code same_as_mailing_code",
        ),
        **columns_of_type(
            "string",
            "phone_number email line1_address line2_address line3_address city zip_code",
        ),
        **columns_of_type(
            "bigint", "state_code country_code is_international_address_code"
        ),
    },
)

LEGACY_MEMBERS = Table(
    "legacy_person",
    {
        **columns_of_type("bigint", "legacy_id person_mbrsh_id person_id appln_id"),
        **columns_of_type(
            "string",
            "logcl_appln_id_tx first_na middle_na last_na ssn_tx csa_csf_num payroll_office",
        ),
        **columns_of_type(
            "bigint", "is_prim_appl_cd is_cov_reqd_cd gender_cd itprwy_cd member_type"
        ),
        **columns_of_type("timestamp_ntz", "dob_dt effv_end_dt"),
    },
)

ENROLLMENTS = Table(
    "plan_enrt",
    {
        "plan_enrt_id": "bigint",
        "enrt_cd": "string",
        "plan_id": "bigint",
        "issuer_assigned_subscriber_id": "string",
        "effv_end_dt": "timestamp_ntz",
    },
)

SPANS = Table(
    "coverage_span",
    {
        **columns_of_type("bigint", "span_id person_mbrsh_id plan_enrt_id"),
        **columns_of_type("timestamp_ntz", "member_cov_start_dt member_cov_end_dt"),
        "member_enrt_status_cd": "bigint",
        "issuer_assigned_member_id": "string",
        "effv_end_dt": "timestamp_ntz",
    },
)

SYSTEM_OF_RECORD = (
    CODES,
    PLAN_CATALOG,
    MEMBERS,
    PROFILES,
    CONTACTS,
    LEGACY_MEMBERS,
    ENROLLMENTS,
    SPANS,
)

ADDRESS_WIDTHS = {
    "adr_str_1": 64,
    "adr_str_2": 64,
    "adr_str_3": 64,
    "city_na": 35,
    "state_cd": 10,
    "zip_code": 10,
    "ctry_cd": 10,
}

AUDIT_COLUMNS = {
    "created_by": "string",
    "created_dt": "timestamp_ntz",
    "updated_by": "string",
    "updated_dt": "timestamp_ntz",
}

# Jobs update rows that are still in progress. Partitioning by status avoids rewriting closed rows from past months.
MONTH_STATUS_PARTITION_COLUMNS = ("recon_month", "processing_status")

SNAPSHOT = Table(
    "recon_snapshot",
    {
        "seq_num": "bigint",
        "recon_month": "string",
        "appln_id": "bigint",
        **columns_of_type(
            "string", "logical_id subscr_id mbr_id first_na middle_na last_na"
        ),
        "birth_dt": "date",
        **columns_of_type(
            "string",
            "subscr_ssn_num claim_num member_type plan_cd matched_sw mapped_sw mul_match_sw comments",
        ),
        **columns_of_type("date", "crtd_dt cov_str_dt cov_end_dt"),
        "phone_num": "bigint",
        "email": "string",
        **dict.fromkeys(ADDRESS_WIDTHS, "string"),
        "is_primary": "string",
        "person_mbrsh_id": "bigint",
        **columns_of_type("string", "processing_status carrier_name mbr_ssn_num"),
        "batch_run_id": "bigint",
        "error_cd": "string",
        **AUDIT_COLUMNS,
        **columns_of_type("string", "payroll_office_number relationship_cd"),
        "extnd_cov_end_dt": "date",
        "sex_cd": "string",
        **{f"home_{name}": "string" for name in ADDRESS_WIDTHS},
    },
    partition_by=MONTH_STATUS_PARTITION_COLUMNS,
    sequence="seq_num",
)

# Lineage: the source enrollment and person of each snapshot row.
SNAPSHOT_ORIGINS = Table(
    "snapshot_origin", columns_of_type("bigint", "seq_num plan_enrt_id person_id")
)

# The declared widths of the snapshot's text columns, in characters.
SNAPSHOT_WIDTHS = {
    "recon_month": 6,
    "logical_id": 15,
    "subscr_id": 20,
    "mbr_id": 20,
    "first_na": 30,
    "middle_na": 30,
    "last_na": 30,
    "subscr_ssn_num": 9,
    "claim_num": 50,
    "member_type": 12,
    "matched_sw": 1,
    "mapped_sw": 1,
    "mul_match_sw": 1,
    "email": 1000,
    **ADDRESS_WIDTHS,
    "is_primary": 1,
    "processing_status": 1,
    "carrier_name": 4,
    "mbr_ssn_num": 9,
    "error_cd": 10,
    "created_by": 50,
    "updated_by": 50,
    "payroll_office_number": 8,
    "relationship_cd": 2,
    "sex_cd": 1,
    **{f"home_{name}": width for name, width in ADDRESS_WIDTHS.items()},
}

# The fields a carrier sends for each member coverage, in file order.
CARRIER_FIELDS = {
    **columns_of_type(
        "string",
        "subscr_id mbr_id logical_id mbr_rlshp_cd pat_cd first_na middle_na last_na",
    ),
    "birth_dt": "date",
    **columns_of_type(
        "string", "sex_cd mbr_ssn_num subscr_ssn_num annuitant_num pyrl_ofc_num"
    ),
    **dict.fromkeys(ADDRESS_WIDTHS, "string"),
    **columns_of_type("string", "phone_num email plan_cd"),
    **columns_of_type("date", "cov_start_dt cov_end_dt extnd_cov_end_dt"),
    "term_rsn_cd": "string",
}

FEED = Table(
    "carrier_feed",
    {
        "seq_num": "bigint",
        **columns_of_type("string", "recon_month carrier_name"),
        **CARRIER_FIELDS,
        "appln_id": "bigint",
        **columns_of_type("string", "person_mbrsh_id processing_status"),
        "snap_rec_seq_num": "bigint",
        **columns_of_type("string", "mul_match_sw comments source_file_name"),
        "file_process_dt": "date",
        **AUDIT_COLUMNS,
    },
    partition_by=MONTH_STATUS_PARTITION_COLUMNS,
    sequence="seq_num",
)

FILE_LINES = Table(
    "carrier_file_line",
    {
        "source_file_name": "string",
        "line_no": "bigint",
        **columns_of_type("string", "carrier_name recon_month"),
        "file_process_dt": "date",
        "line_text": "string",
    },
)

CHANGE_LOG = Table(
    "change_log",
    {
        "msg_seq": "bigint",
        **columns_of_type("string", "topic msg_key msg_value"),
        "arrived_at": "timestamp_ntz",
    },
)

MEMBER_KEY = "person_mbrsh_id"

# Composite key of a coverage in the snapshot: member, plan and start date.
COVERAGE_KEY = (MEMBER_KEY, "plan_cd", "cov_str_dt")

# The relationship code that carriers use for the subscriber.
SELF_RELATIONSHIP = "18"


class SnapshotStatus:
    """Snapshot status codes. A row stays pending, matched or not, until reported or superseded by a newer snapshot."""

    PENDING = "P"
    REPORTED = "I"
    OBSOLETE = "O"
    FAILED = "F"


class FeedStatus:
    """Feed status codes. Both matched and pending rows are reported. A retry can reset a row to pending."""

    PENDING = "P"
    REJECTED = "R"
    MATCHED = "MI"
    OUTSIDE_MONTH = "NM"
    REPORTED = "S"
    FAILED = "F"


class ReportStatus:
    """Report status codes. A row is pending until it is delivered to its carrier."""

    PENDING = "P"
    SENT = "S"
    FAILED = "F"
