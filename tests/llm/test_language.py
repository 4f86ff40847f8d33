from __future__ import annotations

import numpy as np
import pytest

from rollcall.llm.language import LanguageFilters, fit_language_filters
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text


def identify_languages(spark, filters, rows) -> list:
    docs = documents(spark, rows).withColumn("found", filters.identify("text"))
    return docs.select("doc_id", "text", "found.*").collect()


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (n, generate_text(n, 200, language), language)
        for language in SYLLABLES
        for n in range(20)
    ]
    mixed_rows = [
        (n, generate_text(n, 200, "bb") + " " + generate_text(n, 10, "aa"), "bb")
        for n in range(20, 25)
    ]
    return fit_language_filters(documents(spark, rows + mixed_rows + EDGE_CASE_ROWS))


def test_identifies_unseen_texts_regardless_of_case_and_punctuation(spark, filters):
    languages = list(SYLLABLES) * 10
    rows = [
        (n, generate_text(1000 + n, 6, language).upper().replace(" ", "!! "))
        for n, language in enumerate(languages)
    ]
    actual = identify_languages(spark, filters, rows)
    assert all(
        row.language == languages[row.doc_id] and row.score > 0.8 and row.margin > 0.5
        for row in actual
    )


def test_only_texts_without_letters_are_undetermined(spark, filters):
    actual = identify_languages(spark, filters, [*EDGE_CASE_ROWS, (1, "漢字だけ")])
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    for row in actual:
        if any(map(str.isalpha, row.text or "")):
            assert row.language in SYLLABLES and 0 <= row.margin <= row.score <= 1
        else:
            assert (row.language, row.score) == ("und", 0)


def test_saturated_filter_false_positives_do_not_inflate_score(spark):
    random_hashes = np.random.default_rng(0).integers(0, 2**64, 8000, np.uint64)
    saturated_filters = LanguageFilters.of(
        {**{f"l{n}": random_hashes[:5] for n in range(9)}, "crowded": random_hashes},
        slots_per_gram=1,
    )
    assert saturated_filters.false_positive_rates[-1] > 0.8
    text = "".join(map(chr, np.random.default_rng(1).integers(0x4E00, 0x9F00, 5000)))
    assert identify_languages(spark, saturated_filters, [(1, text)])[0].score < 0.1


def test_supports_more_than_eight_languages(spark):
    rows = [(n, chr(0x4E00 + n) * 9, f"l{n}") for n in range(11)]
    actual = identify_languages(
        spark, fit_language_filters(documents(spark, rows)), rows
    )
    assert all(row.language == f"l{row.doc_id}" for row in actual)


def test_all_texts_are_undetermined_without_training_data(spark):
    empty_filters = fit_language_filters(documents(spark, []))
    assert {
        row.language for row in identify_languages(spark, empty_filters, EDGE_CASE_ROWS)
    } == {"und"}
    assert identify_languages(spark, empty_filters, []) == []
