from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from rollcall.functions import dates, text
from rollcall.run import Month, Run
from tests.support import MAY


def string(value: str | None):
    return lit(value).cast("string")


@pytest.fixture
def check(spark):
    def assert_cases(build_expr, cases: dict) -> None:
        columns = [
            build_expr(*case) if isinstance(case, tuple) else build_expr(case)
            for case in cases
        ]
        assert (
            dict(zip(cases, spark.range(1).select(*columns).first(), strict=True))
            == cases
        )

    return assert_cases


def test_normalized_equals_trims_spaces_and_ignores_case(check):
    cases = {
        (None, ""): True,
        (" Ab ", "aB"): True,
        ("É", "é"): True,
        (None, "x"): False,
        ("é", "e"): False,
        ("a\t", "a"): False,
        ("a\N{NO-BREAK SPACE}", "a"): False,
    }
    check(
        lambda left, right: text.normalized_equals(string(left), string(right)), cases
    )


def test_digits_to_number_accepts_only_ascii_digits(check):
    cases = {
        "007": 7,
        "1234": None,
        "": None,
        " 7": None,
        "7\n": None,
        "-7": None,
        "٧": None,
        None: None,
    }
    check(lambda value: text.digits_to_number(string(value), 3), cases)


def test_composite_keys_do_not_collide_on_ambiguous_values(check):
    cases = {
        ("a", "b", "a", "b"): True,
        ("a1:", "b", "a", "1:b"): False,
        ("", "ab", "ab", ""): False,
    }
    cases["a", None, "a", None] = None
    check(
        lambda a, b, c, d: text.composite_key(string(a), string(b))
        == text.composite_key(string(c), string(d)),
        cases,
    )


def test_overlaps_month_compares_calendar_days(check):
    cases = {
        ("2026-05-31 23:59:59", None): True,
        ("2026-01-01", "2026-05-01"): True,
        ("2026-01-01", "2026-04-30 23:59:59"): False,
        ("2026-06-01", None): False,
        (None, None): None,
    }
    check(
        lambda *bounds: dates.overlaps_month(
            *(string(bound).cast("timestamp_ntz") for bound in bounds), MAY
        ),
        cases,
    )


def test_parse_iso_date_rejects_invalid_and_malformed_dates(check):
    invalid_dates = [
        "2026-02-29",
        "2026-5-01",
        "2026-05-01 ",
        "2026-05-01T00",
        "0000-01-01",
        "20260501",
    ]
    cases = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)}
    check(lambda value: dates.parse_iso_date(string(value)), cases)


def test_epoch_conversions_ignore_session_time_zone(check):
    timestamps = {
        1_772_937_000_000: datetime(2026, 3, 8, 2, 30),
        -1: datetime(1969, 12, 31, 23, 59, 59, 999_000),
    }
    check(
        lambda millis: dates.from_epoch_millis(lit(millis)), {**timestamps, 2**62: None}
    )
    check(
        lambda timestamp: dates.to_epoch_millis(dates.time_literal(timestamp)),
        {v: k for k, v in timestamps.items()},
    )


def test_run_period_defaults_to_month_before_as_of_then_start_time():
    run_kwargs = {"started_at": datetime(2026, 1, 15)}
    assert Run.of(
        1, recon_date=date(2024, 2, 9), as_of=date(2026, 3, 31), **run_kwargs
    ).month == Month("202402")
    assert Run.of(1, as_of=date(2026, 3, 31), **run_kwargs).recon_date == date(
        2026, 2, 28
    )
    assert Run.of(1, **run_kwargs).month == Month("202512")
    assert Run.of(1, month=MAY, **run_kwargs).recon_date == date(2026, 5, 1)


@pytest.mark.parametrize(
    "key", ["", "2026-05", "202613", "20265", "202605\n", None, 202605]
)
def test_rejects_malformed_months(key):
    with pytest.raises(ValueError):
        Month(key)


@pytest.mark.parametrize("batch_id", [None, "1001", -1, True])
def test_rejects_malformed_batch_ids(batch_id):
    with pytest.raises(ValueError):
        Run.of(batch_id, month=MAY)
