"""Generate random, low-cardinality tables with frequent ties, duplicates, nulls and orphaned foreign keys.

All people, SSNs and addresses are synthetic. Malformed lines and messages are intentional.
"""

from __future__ import annotations

from datetime import date, datetime
from random import Random

from rollcall import model
from tests.support import make_change_message, messages

_CODES = {
    "YesNo": "YES YES NO UNKNOWN YES* NO*",
    "ApplicationStatus": "SMT DRAFT SMT*",
    "EnrollmentStatus": "ACT DEN_INI CNC SUSP PEND ACT*",
    "AccountStatus": "ACT SMT YES",
    "PhoneType": "HOME_PHONE CELL_PHONE HOME_PHONE*",
    "AddressType": "HOME_ADDRESS MAILING_ADDRESS MAILING_ADDRESS*",
    "MemberType": "EMPLOYEE ANNUITANT SEASONAL*",
    "Gender": "MALE FEMALE* UNSTATED",
    "Relationship": "SPOUSE CHILD* OTHER",
    "State": "AA BB*",
    "Country": "FAR NEAR* NOWHERE",
    "PayrollOfficeNumber": "OFFICE OFFICE*",
}
_EXTERNAL_CODES = {
    "MALE": "M",
    "FEMALE": "F",
    "SPOUSE": "01",
    "CHILD": "19",
    "FAR": "XF",
    "NEAR": "XN",
    "OFFICE": "007",
}

FIRST_NAMES = ["Ána", "ÁNA", "Ana", " Ana", "Bo", "Bo", "Bo ", "Bob", "Cy" * 16, " "]
LAST_NAMES = ["Öst", "öst", "Ost ", "Vale", "Vale", "Valeria", ""]
SSNS = [
    "900000001",
    "900000002",
    "900000003",
    "900000004",
    "000000000",
    "900000001 ",
    "",
    "   ",
]
CLAIMS = [None, None, "K1", "k1", "K2", "K3", ""]
PLANS = ["A1", "A1", "A1", "B2", "B2", "a1 ", ""]
CARRIERS = ["QORV", "QORV", "QORV", "qorv", "ZELM", "VYNX"]
BIRTH_DATES = [date(1960, 2, 29), date(1961, 3, 1), date(1961, 3, 2), date(2001, 1, 1)]
START_DATES = [
    date(2018, 1, 1),
    date(2026, 1, 1),
    date(2026, 1, 1),
    date(2026, 5, 1),
    date(2026, 5, 31),
    date(2026, 6, 1),
]
END_DATES = [
    None,
    None,
    *map(
        date.fromisoformat,
        "2019-04-30 2025-12-31 2026-04-30 2026-05-01 9999-12-31".split(),
    ),
]
TIMESTAMPS = [None, datetime(2025, 1, 1), datetime(2026, 3, 8, 2, 30, 0, 999_999)]
SPARSE_TIMESTAMPS = [None] * 5 + [datetime(2099, 1, 1)]
MONTHS = ["202605"] * 5 + ["202604", "202604", "202603"]
TEXTS = ["x", "X ", "", 'a "b", c|d\\', "y" * 70]
SWITCHES = [None] * 4 + ["N", "Y", ""]


def _to_timestamps(dates: list) -> list:
    return [
        day and datetime(day.year, day.month, day.day, hour)
        for day in dates
        for hour in (0, 0, 23)
    ]


def _rows(
    rng: Random, table, count: int, choices: dict, null_rate: float = 0.04
) -> list[dict]:
    key, *value_columns = table.columns
    defaults = {
        "string": TEXTS,
        "date": END_DATES,
        "timestamp_ntz": TIMESTAMPS,
        "bigint": [1, 2, 3],
    }

    def sample_value(name: str):
        return (
            None
            if rng.random() < null_rate
            else rng.choice(choices.get(name, defaults[table.columns[name]]))
        )

    return [
        {key: i, **{name: sample_value(name) for name in value_columns}}
        for i in rng.sample(range(count), count)
    ]


def _generate_system_of_record(rng: Random) -> dict:
    entries = [
        (code_type, code)
        for code_type, codes in _CODES.items()
        for code in codes.split()
    ]
    codes = [
        {
            "reference_data_id": code_id,
            "reference_type": code_type,
            "reference_code": code.rstrip("*"),
            "effective_end_date": datetime(2020, 1, 1) if code.endswith("*") else None,
            "external_code": _EXTERNAL_CODES.get(code.rstrip("*")),
        }
        for code_id, (code_type, code) in enumerate(entries)
    ]

    def get_ids(*code_types: str, repeat_first: int = 0) -> list[int]:
        code_ids = [
            code_id
            for code_id, (code_type, _) in enumerate(entries)
            if code_type in code_types
        ]
        return code_ids + code_ids[:1] * repeat_first + [999]

    yes_no = get_ids("YesNo", "AccountStatus", repeat_first=2)
    mostly_yes = get_ids("YesNo", repeat_first=15)
    choices = {
        "person_mbrsh_id": range(70),
        "person_id": range(45),
        "appln_id": range(15),
        "logcl_appln_id_tx": ["L1", "L2", "L3"],
        "appln_status_cd": get_ids(
            "ApplicationStatus", "AccountStatus", repeat_first=20
        ),
        "appln_rtrd_cd": [None] * 8 + [""],
        **dict.fromkeys(["is_cover_required_code", "is_cov_reqd_cd"], mostly_yes),
        **dict.fromkeys(
            ["effective_end_date", "detail_end_date", "effv_end_dt"], SPARSE_TIMESTAMPS
        ),
        **dict.fromkeys(
            [
                "is_primary_application_code",
                "is_prim_appl_cd",
                "itprwy_code",
                "itprwy_cd",
            ],
            yes_no,
        ),
        **dict.fromkeys(
            ["is_primary_code", "is_mailing_address_code", "same_as_mailing_code"],
            yes_no,
        ),
        "is_international_address_code": yes_no,
        **dict.fromkeys(["first_name", "first_na"], FIRST_NAMES),
        **dict.fromkeys(["last_name", "last_na"], LAST_NAMES),
        **dict.fromkeys(["birth_date", "dob_dt"], _to_timestamps(BIRTH_DATES)),
        **dict.fromkeys(
            ["gender_code", "gender_cd", "reln_cd"], get_ids("Gender", "Relationship")
        ),
        **dict.fromkeys(["organization_code", "payroll_office"], ["007", "7", "XF"]),
        **dict.fromkeys(
            ["state_code", "country_code"], get_ids("State", "Country", "Gender")
        ),
        "ssn_tx": SSNS,
        "csa_csf_num": CLAIMS,
        "member_type": get_ids("MemberType"),
        "type_code": get_ids("PhoneType", "AddressType", repeat_first=1),
        "phone_number": [
            "5550100",
            "005550101",
            "555-0102",
            "",
            "1" * 15,
            "1" * 16,
            "5550103\n",
            "٥٥٥",
        ],
        "enrt_cd": PLANS,
        "plan_id": [1, 1, 1, 2, 2, 3, 4],
        "plan_enrt_id": range(42),
        "member_cov_start_dt": _to_timestamps(START_DATES),
        "member_cov_end_dt": _to_timestamps(END_DATES),
        "member_enrt_status_cd": get_ids(
            "EnrollmentStatus", "AccountStatus", repeat_first=3
        ),
    }
    catalog = [("A1", 1, "QORV")] * 2 + [
        ("A1", 2, "OXBR"),
        ("B2", 1, "ZELM"),
        ("B2", 2, "QORV"),
        ("B2", 3, None),
    ]
    profiles = _rows(rng, model.PROFILES, 550, choices)
    contacts = _rows(rng, model.CONTACTS, 550, choices)
    profile_kinds = ["NAME", "NAME", "ATTR", "ATTR", "EMPLOYMENT", "ORG", "RELATION"]
    return {
        model.CODES: codes,
        model.PLAN_CATALOG: [
            {"enrt_cd": p, "plan_id": i, "issuer_id": 1, "carrier_name": c}
            for p, i, c in catalog
        ],
        model.MEMBERS: _rows(rng, model.MEMBERS, 60, choices),
        model.PROFILES: [
            {**row, "kind": rng.choice(profile_kinds)} for row in profiles
        ],
        model.CONTACTS: [
            {**row, "kind": rng.choice(["PHONE", "EMAIL", "ADDRESS", "ADDRESS"])}
            for row in contacts
        ],
        model.LEGACY_MEMBERS: _rows(rng, model.LEGACY_MEMBERS, 60, choices),
        model.ENROLLMENTS: _rows(rng, model.ENROLLMENTS, 40, choices),
        model.SPANS: _rows(rng, model.SPANS, 1200, choices),
    }


def generate_feed_and_snapshot(rng: Random, count: int) -> dict:
    common_choices = {
        "recon_month": MONTHS,
        "carrier_name": CARRIERS,
        "appln_id": range(4),
        "logical_id": ["L1", "L1", "L2", "l1", " "],
        "first_na": FIRST_NAMES,
        "last_na": LAST_NAMES,
        "birth_dt": BIRTH_DATES,
        "mbr_ssn_num": SSNS,
        "subscr_ssn_num": SSNS[:2] * 5 + SSNS,
        "plan_cd": PLANS,
        "cov_end_dt": END_DATES,
        **dict.fromkeys(["subscr_id", "mbr_id"], [f"U{i}" for i in range(30)]),
        **dict.fromkeys(["claim_num", "annuitant_num"], CLAIMS),
        **dict.fromkeys(["cov_str_dt", "cov_start_dt"], START_DATES),
        **dict.fromkeys(["matched_sw", "mul_match_sw"], SWITCHES),
    }
    snapshot_choices = {
        "processing_status": "PPPPPIOF",
        "batch_run_id": [1000, 1001, 1001],
        "person_mbrsh_id": range(12),
    }
    feed_choices = {
        "processing_status": ["P"] * 6 + ["S", "S", "S", "MI", "MI", "R", "NM", "F"],
        "person_mbrsh_id": [*map(str, range(12)), "003", "x4", " 5", "9" * 19],
        "snap_rec_seq_num": [None] * (count // 2) + list(range(count + 20)),
        "phone_num": ["1", " 2", "03"],
    }
    snapshot = _rows(rng, model.SNAPSHOT, count, common_choices | snapshot_choices)
    feed = _rows(rng, model.FEED, count, common_choices | feed_choices)
    # Make half of each table near-duplicates of a few coverages so that every matching stage finds matches.
    match_columns = "logical_id carrier_name first_na last_na birth_dt mbr_ssn_num claim_num plan_cd cov_str_dt cov_end_dt"
    templates = [dict(row) for row in snapshot[: count // 12]]
    for rows, aliases in (
        (snapshot, {}),
        (feed, {"claim_num": "annuitant_num", "cov_str_dt": "cov_start_dt"}),
    ):
        for row in rows[: count // 2]:
            template = rng.choice(templates)
            row.update(
                {
                    aliases.get(name, name): template[name]
                    for name in match_columns.split()
                    if rng.random() < 0.95
                }
            )
    return {model.SNAPSHOT: snapshot, model.FEED: feed}


def _generate_file_lines(rng: Random) -> list[dict]:
    invalid_dates = [
        "2026-02-29",
        "2026-5-01",
        "01/05/2026",
        " 2026-05-01",
        "2026-05-01T",
    ]
    dates = ["2026-02-28", "", "9999-12-31"] * 12 + invalid_dates
    choices = {
        "date": dates,
        "string": ["x", "", " y ", '"', "900000001"] * 3 + ["900-00-0001"],
    }
    lines = []
    for file_name in ("b.txt", "B.txt", "é.txt"):
        for line_no in range(1, 50):
            text = "|".join(
                rng.choice(choices[dtype]) for dtype in model.CARRIER_FIELDS.values()
            )
            line = {
                "source_file_name": file_name,
                "line_no": line_no,
                "line_text": rng.choice([text] * 12 + ["", " ", text + "|", text[:20]]),
                "carrier_name": rng.choice(["QORV", None]),
                "recon_month": rng.choice([*MONTHS, None]),
                "file_process_dt": rng.choice([None, *START_DATES]),
            }
            lines += [line] * rng.choice([1, 1, 2])
    return rng.sample(lines, len(lines))


def change_log(rng: Random, count: int) -> list[dict]:
    epoch_days = [None, -400, 20_454, 20_600]
    ids = range(1, 25)
    name_choices = {"first_name": FIRST_NAMES, "last_name": LAST_NAMES}
    choices_by_table = {
        "person": {
            **name_choices,
            "birth_date": epoch_days,
            "ssn": SSNS,
            "email": CLAIMS,
        },
        "application": {
            "logical_id": ["L1", "L2", None],
            "status": ["SMT", "DRAFT"],
            "revision": [1, 2, 2**40],
        },
        "plan_enrollment": {
            "appln_id": [*ids, None],
            "person_id": [*ids, None],
            "plan_cd": PLANS,
            "cov_start_dt": epoch_days,
            "cov_end_dt": epoch_days,
            "status": ["ACT", "ACT", "CNC", "PEND"],
        },
    }

    def make_image(table: str, row_id) -> dict:
        fields = {
            name: rng.choice(values) for name, values in choices_by_table[table].items()
        }
        return {"id": row_id, "first_name": "stray", **fields}

    payloads = []
    for _ in range(count):
        table, op = rng.choice(list(choices_by_table)), rng.choice(
            "rrccuuuuudd" * 4 + "tm"
        )
        row_id = rng.choice([*ids, *[1] * 12, None, "2", 2.5, 2**70, {"id": 2}])
        lsn = (
            rng.choice([*range(30), None, "7", 7.5]) if op != "t" else rng.randrange(24)
        )
        before = rng.choice(
            [None, {"id": row_id}, make_image(table, row_id), make_image(table, row_id)]
            * 4
            + [[row_id], 5]
        )
        after = None if op in "dt" else make_image(table, row_id)
        ts_ms = rng.choice(
            [None, "soon", -1, 1_772_937_000_000, 1_778_000_000_000, 1_778_003_599_999]
        )
        text = make_change_message(
            table,
            op,
            lsn,
            before,
            after,
            rng.choice(["public"] * 20 + ["Public"]),
            ts_ms,
        )
        malformed = [
            text[:-1],
            text[: rng.randrange(len(text))],
            text.replace("null", "nul"),
            text.replace('"', "'"),
        ]
        invalid_envelopes = [
            text + "}",
            f"[{text}]",
            f"{text},{text}",
            text + ',"x":1',
            text + "]}",
            "7",
            "null",
        ]
        payloads.append(
            rng.choice(
                [text] * 60 + [None, f" {text}\n", *malformed, *invalid_envelopes]
            )
        )
    payloads += rng.sample(payloads, count // 5)
    keys = [None, "k1", "k1", *(f"k{i}" for i in range(70))]
    return [
        {**row, "msg_key": rng.choice(keys)}
        for row in messages(*payloads, hours_apart=400 / len(payloads))
    ]


def generate_edge_case_tables(seed: int) -> dict:
    rng = Random(seed)
    return {
        **_generate_system_of_record(rng),
        **generate_feed_and_snapshot(rng, 600),
        model.FILE_LINES: _generate_file_lines(rng),
        model.CHANGE_LOG: change_log(rng, 700),
    }
