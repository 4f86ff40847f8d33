"""Tests for the ranker's shuffle volume. All people and SSNs are synthetic."""

from __future__ import annotations

from datetime import date

from rollcall.model import FEED, SNAPSHOT
from rollcall.plans.learning.classifier import Classifier
from rollcall.plans.learning.ranker import propose_links
from tests.shuffles import incompressible_text, measure_shuffle_bytes
from tests.support import MAY, index_by_key


def person(number: int) -> dict:
    identity = dict.fromkeys(
        ["mbr_ssn_num", "subscr_ssn_num", "first_na", "last_na"], str(number)
    )
    return {
        "seq_num": number,
        "recon_month": MAY.key,
        "carrier_name": "QORV",
        "birth_dt": date(1970, 1, 1),
        **identity,
    }


def test_rows_are_not_shuffled_for_redundant_blocking_keys(
    spark, folder_of, spread_out
):
    records = [
        *map(person, range(98)),
        person(98) | {"mbr_ssn_num": None},
        person(99) | {"mbr_ssn_num": "1"},
    ]
    tables = folder_of(
        {
            FEED: records,
            SNAPSHOT: [
                person(n) | {"email": incompressible_text(n, 40_000)}
                for n in range(100)
            ],
        }
    )
    model = Classifier(0.0, {"last_na": {"same": 1.0}, "email": {"same": 1.0}})
    links = {}

    def run_ranker() -> None:
        predictions_df = propose_links(
            model, tables.read(FEED), tables.read(SNAPSHOT), MAY
        )
        links.update(index_by_key(predictions_df, "feed_seq_num", "predicted_seq_num"))

    assert 0 < measure_shuffle_bytes(spark, run_ranker) < 2.5 * 100 * 40_000
    assert links == {n: n for n in range(100)}
