from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import log, log10

import pytest

from rollcall.llm import suffix_tree
from rollcall.llm.suffix_tree import TreeConfig, fit_suffix_tree
from tests.llm.corpus import EDGE_CASE_ROWS, documents, id_order

SHAPE = TreeConfig(min_context_count=80)
START, END, UNKNOWN = "start", "end", "unknown"


def generate_markov_text(seed: int) -> str:
    """Generate synthetic text in which some words depend on the previous one to three words."""
    rng = random.Random(seed)
    phrases = [
        "a x p",
        "b x q",
        "c y z r",
        "d y z s",
        "NEW york",
        "e",
        "f",
        "g",
        f"rare{rng.randint(0, 150)}",
    ]
    return " ".join(rng.choices(phrases, k=rng.randint(1, 40)))


def context_token_pairs(text: str | None):
    tokens = [*[START] * SHAPE.max_depth, *(text or "").encode().lower().split(), END]
    return [
        (tuple(tokens[n - SHAPE.max_depth : n]), tokens[n])
        for n in range(SHAPE.max_depth, len(tokens))
    ]


class ReferenceTree:
    """Reference model that stores a full distribution per state and predicts from the longest matching suffix."""

    def __init__(self, texts) -> None:
        self.counts = defaultdict(Counter)
        for history, token in (
            pair for text in texts for pair in context_token_pairs(text)
        ):
            for start in range(len(history) + 1):
                self.counts[history[start:]][token] += 1
        unigrams = self.counts[()]
        total = self.counts[()].total()
        self.shares = {
            (): {
                token: (unigrams[token] + 1) / (total + len(unigrams) + 1)
                for token in [*unigrams, UNKNOWN]
            }
        }
        self.states = {()}
        for context, token_counts in sorted(
            self.counts.items(), key=lambda item: len(item[0])
        )[1:]:
            if (context_count := token_counts.total()) < SHAPE.min_context_count:
                continue
            parent_probs = self.shares[context[1:]]
            discounted_probs = {
                token: (n - SHAPE.discount) / context_count
                for token, n in token_counts.items()
                if n >= SHAPE.min_count
            }
            backoff_weight = (1 - sum(discounted_probs.values())) / sum(
                prob
                for token, prob in parent_probs.items()
                if token not in discounted_probs
            )
            probs = self.shares[context] = {
                token: discounted_probs.get(token, backoff_weight * prob)
                for token, prob in parent_probs.items()
            }
            kl_divergence = sum(
                prob * log(prob / parent_probs[token]) for token, prob in probs.items()
            )
            if kl_divergence >= max(
                SHAPE.min_divergence,
                len(discounted_probs) * log(context_count) / (2 * context_count),
            ):
                self.states.update(context[start:] for start in range(len(context)))

    def score(self, text) -> tuple:
        known_count, base_score, score = 0, 0.0, 0.0
        for history, token in context_token_pairs(text):
            token = token if token in self.counts[()] else UNKNOWN
            state = next(
                history[start:]
                for start in range(len(history) + 1)
                if history[start:] in self.states
            )
            known_count += token != UNKNOWN
            base_score += log10(self.shares[()][token])
            score += log10(self.shares[state][token])
        return len(context_token_pairs(text)), known_count, base_score, score


@pytest.fixture(scope="module")
def trees(spark):
    rows = [(n, generate_markov_text(n)) for n in range(400)] + EDGE_CASE_ROWS
    return fit_suffix_tree(documents(spark, rows), SHAPE), ReferenceTree(
        [row[1] for row in rows]
    )


def test_keeps_only_informative_contexts(trees):
    tree, reference = trees
    assert {(b"a", b"x"), (b"c", b"y", b"z"), (b"new",)} <= reference.states
    assert (b"e", b"new") not in reference.states
    assert tree.states == len(reference.states) - 1
    assert (tree.tokens, tree.distinct_tokens) == (
        reference.counts[()].total(),
        len(reference.counts[()]),
    )


@pytest.mark.parametrize("broadcast_terms", [0, 40, 10**6])
def test_scores_match_reference_for_any_broadcast_size(spark, trees, broadcast_terms):
    tree, reference = trees
    rows = [
        (n, generate_markov_text(n) + " unseen a x q") for n in range(1000, 1030)
    ] + EDGE_CASE_ROWS
    actual = tree.score(
        documents(spark, rows), broadcast_terms=broadcast_terms
    ).collect()
    expected = [(doc_id, *reference.score(text)) for doc_id, text, *_ in rows]
    actual, expected = (
        sorted(results, key=lambda row: (id_order(row[0]), row[3]))
        for results in (actual, expected)
    )
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


def test_saturated_filters_do_not_affect_scores(spark, trees):
    tree, reference = trees
    small_filter_tree = fit_suffix_tree(
        documents(
            spark, [(n, generate_markov_text(n)) for n in range(400)] + EDGE_CASE_ROWS
        ),
        SHAPE,
        filter_bytes=8,
    )
    actual = small_filter_tree.score(
        documents(spark, [(1, generate_markov_text(1000))]),
        broadcast_terms=40,
        filter_bytes=8,
    ).first()
    assert small_filter_tree.states == tree.states
    assert tuple(actual) == pytest.approx(
        (1, *reference.score(generate_markov_text(1000)))
    )


def test_learns_context_with_low_relative_frequency(spark):
    texts = ["ka ri"] * 20 + ["mo " * 1000] * 500
    tree = fit_suffix_tree(documents(spark, list(enumerate(texts))))
    actual = tree.score(documents(spark, [(1, "ka ri")])).first()
    assert actual.score == pytest.approx(log10(19.25 / 520) + 2 * log10(19.25 / 20))


def test_empty_tree_assigns_probability_one_to_every_text(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert tree.score(documents(spark, [(1, "ka ri")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert tree.score(documents(spark, [])).collect() == []


def test_scoring_looks_up_rows_in_batches_between_cleanups(spark, trees, monkeypatch):
    batches, original_stored = [], suffix_tree.stored
    monkeypatch.setattr(
        suffix_tree,
        "stored",
        lambda df: batches.append(original_stored(df)) or batches[-1],
    )
    assert (
        trees[0]
        .score(
            documents(spark, [(n, generate_markov_text(n)) for n in range(400)]),
            broadcast_terms=0,
        )
        .count()
        == 400
    )
    assert max(batch.count() for batch in batches) < 170


def track_row_counts(monkeypatch, target_class: type, method_name: str) -> list[int]:
    """Patch a method and return a list that accumulates the row count of each DataFrame it returns."""
    row_counts = []
    original = getattr(target_class, method_name)

    def record_row_count(*args, **kwargs):
        df = original(*args, **kwargs)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(target_class, method_name, record_row_count)
    return row_counts


def test_intermediate_row_count_is_independent_of_shuffle_partitions(
    spark, monkeypatch
):
    row_counts = track_row_counts(monkeypatch, type(spark.range(0)), "mapInArrow")
    totals = []
    for num_partitions in (2, 100):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        fit_suffix_tree(
            documents(session, [(n, generate_markov_text(n)) for n in range(100)]),
            TreeConfig(max_depth=1),
        )
        totals.append(sum(row_counts))
        row_counts.clear()
    assert totals[0] == totals[1] > 0


def test_frequent_ngram_totals_are_not_recomputed(spark, monkeypatch):
    totals, dataframe_class = [], type(spark.range(0))
    original = dataframe_class.mapInArrow

    def record_totals(*args):
        df = original(*args)
        if "bucket" in df.columns:
            totals.extend(
                df.filter("is_total AND depth > 1").select("depth", "context").collect()
            )
        return df

    monkeypatch.setattr(dataframe_class, "mapInArrow", record_totals)
    fit_suffix_tree(
        documents(spark, [(n, generate_markov_text(n)) for n in range(400)]), SHAPE
    )
    # At each depth, only the start-padding context still needs counting, because it is not a token n-gram.
    assert sorted(depth for depth, _ in set(totals)) == [2, 3]


def test_fit_matches_reference_on_null_empty_and_duplicate_short_texts(spark):
    rows = [
        (None, None),
        (1, ""),
        (1, "ka"),
        (2, "ka ri"),
        (3, "ri ka ri ka"),
    ] * SHAPE.min_context_count
    tree = fit_suffix_tree(documents(spark, rows), SHAPE)
    reference = ReferenceTree([text for _, text in rows])
    actual = sorted(row[1:] for row in tree.score(documents(spark, rows[:5])).collect())
    assert tree.states == len(reference.states) - 1
    assert actual == [
        pytest.approx(score)
        for score in sorted(reference.score(text) for _, text in rows[:5])
    ]


def test_term_lookup_does_not_emit_a_row_per_text_and_bucket(spark, trees, monkeypatch):
    docs = documents(spark, [(n, generate_markov_text(n)) for n in range(3000)])
    row_counts = track_row_counts(
        monkeypatch, type(docs.groupBy().cogroup(docs.groupBy())), "applyInArrow"
    )
    monkeypatch.setattr(suffix_tree, "_bucket_count", lambda *_: 16)
    assert trees[0].score(docs, broadcast_terms=0, passes=1).count() == 3000
    assert 0 < sum(row_counts) <= 3000 + 16 * 16


def test_tokens_map_one_to_one_to_words():
    # Synthetic words that differ by one byte or only in length, on both sides of the 8- and 16-byte boundaries.
    words = [
        b"a" * prefix_len + marker + b"a" * suffix_len
        for prefix_len in range(19)
        for suffix_len in (0, 9)
        for marker in (b"A", b"\0")
    ]
    texts = [
        b"",
        b" ".join(words),
        b". \t.\n\x0b\x0c\r\x08 \x0e",
        b" ",
        "É é\u00a0é".encode(),
        b"\n".join(words),
        b"",
    ]
    tokens, lengths = suffix_tree._tokenize(texts)
    expected = [token for text in texts for token in (*text.lower().split(), END)]
    assert lengths.tolist() == [len(text.split()) + 1 for text in texts]
    assert (
        len(set(zip(tokens.tolist(), expected, strict=True)))
        == len(set(expected))
        == len(set(tokens.tolist()))
    )
