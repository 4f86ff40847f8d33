"""A word-level language model based on a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each state is a context: a variable-length sequence of preceding tokens. A token is predicted by the longest state that
is a suffix of the preceding text. The root uses add-one smoothing over the whole vocabulary. Every other state assigns
discounted probabilities to its frequent next tokens, and distributes the remaining probability mass over all other
tokens in proportion to its parent, the context that is one token shorter.

A token's log probability is therefore the sum of its root log probability, the back-off weight of each state on the
path, and a correction for each of those states that has an entry for the token. The last two telescope to the longest
state's prediction. The states, their entries and the vocabulary all grow with the corpus, so they stay in DataFrames.
Only a bounded number of the most frequent terms, and Bloom filters of bounded size, are collected to the driver.

Counts and lookups take several times the space of the compressed text, so both run in multiple passes. Each pass frees
its shuffle files before the next begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from math import ceil, log10

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    length,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from rollcall.llm.key_filter import FILTER_BYTES, KeyBloomFilter
from rollcall.llm.steps import stored, stored_result
from rollcall.llm.texts import extend_hash, slice_by_bytes, encode_utf8
from rollcall.operators.joins import lookup, union_by_name

# Tokens and contexts are 64-bit hashes. Words never contain spaces, so none is mistaken for the start or end marker.
_END = np.uint64(xxhash.xxh64_intdigest(b" end"))
_START = np.uint64(xxhash.xxh64_intdigest(b" start"))
_ROOT = 0
_FIRST_BYTES = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

_COUNTING_SLICE_BYTES = 5 << 20
_TERM_BATCHES_PER_SLICE = 64
# One bucket is in memory at a time. These set the approximate text size it covers and its maximum number of terms.
_BUCKET_TEXT_BYTES = 16 << 20
_BUCKET_TERMS = 1 << 20
BROADCAST_TERMS = 1_000_000
COUNTING_PASSES = 2
SCORING_PASSES = 3

# ``other`` is the next token after the context, or the parent context in rows where ``is_total`` is true.
_COUNTS = "depth long, is_total boolean, context long, other long, count long"
_PACKED_COUNTS = "depth long, is_total boolean, bucket long, context binary, other binary, count binary"
_TERM_SUMS = "row long, n_tokens long, n_known long, root_sum double, state_sum double"
_PACKED_LOOKUPS = "bucket long, keys binary, rows binary"
_PACKED_TERMS = "bucket long, key binary, term binary, of_root binary"
_PACKED_SUMS = "bucket long, rows binary, rare_known binary, rare_root_sum binary, rare_state_sum binary"


@dataclass(frozen=True)
class TreeConfig:
    """Hyperparameters for fitting and pruning the tree.

    A context is a candidate if it is at most ``max_depth`` tokens long and occurs at least ``min_context_count`` times.
    It has an entry for each token that follows it at least ``min_count`` times, with ``discount`` subtracted from each
    count. It is retained if its KL divergence from its parent reaches both ``min_divergence`` nats and the Bayesian
    information criterion (BIC) penalty. The suffixes of a retained context are retained too.
    """

    max_depth: int = 3
    min_context_count: int = 20
    min_count: int = 3
    discount: float = 0.75
    min_divergence: float = 0.01


@dataclass(frozen=True)
class _CountingPass:
    """Pass ``number`` of ``total``. Each counts an equal hash range of the pairs, partitioned into ``buckets``."""

    number: int
    total: int
    buckets: int


@dataclass(frozen=True, eq=False)
class _NgramFilters:
    """Bloom filters for contexts and n-grams. Contexts are far fewer, so a separate filter saturates much later."""

    contexts: KeyBloomFilter
    runs: KeyBloomFilter


@dataclass(frozen=True, eq=False)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    ``terms`` maps each ``key`` to a ``term``. If the key is a token XOR a context, the term is log10(count + 1) at the
    root and the correction at other states. If the key is a context alone, the term is the log10 back-off weight; only
    these rows have a ``state_depth``. ``states`` is the number of states excluding the root.
    """

    tokens: int
    distinct_tokens: int
    depth: int
    states: int
    terms: DataFrame

    def score(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        broadcast_terms: int = BROADCAST_TERMS,
        filter_bytes: int = FILTER_BYTES,
        passes: int = SCORING_PASSES,
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known``, and log10 probabilities ``base_score`` and ``score``.

        ``base_score`` uses only the root and ``score`` uses the full tree. Null or empty text is scored as just the
        end token. Ids may be null or duplicated, and other columns are ignored. Up to ``broadcast_terms`` of the most
        frequent terms are broadcast, which removes the hot keys from the join on the remaining terms. Bloom filters of
        at most ``filter_bytes`` drop keys without a term before that join, which is split into ``passes`` passes. None
        of these three settings affects the result.
        """
        cutoff = self._count_above(broadcast_terms)
        common_terms = (
            self.terms.where(col("count") >= cutoff).select("key", "term").toArrow()
        )
        rare_terms = self.terms.where(col("count") < cutoff)
        is_state = col("state_depth").isNotNull()
        filters = _NgramFilters(
            *(
                KeyBloomFilter.of(rare_terms.where(cond), filter_bytes)
                for cond in (is_state, ~is_state)
            )
        )
        # A lookup miss returns index -1, which selects the zero appended to the terms.
        term_index = (
            pd.Index(common_terms["key"].to_numpy()),
            np.append(common_terms["term"].to_numpy(), 0),
            filters,
        )
        term_index_bc = docs.sparkSession.sparkContext.broadcast(term_index)
        texts = docs.select(
            col(id_col).alias("id"), encode_utf8(text_col).alias("text")
        )
        assigned_pass = pmod(xxhash64("id", length("text")), lit(passes))
        parts = (
            [texts.where(assigned_pass == pass_idx) for pass_idx in range(passes)]
            if cutoff > 1
            else [texts]
        )
        buckets = max(
            _bucket_count(texts, _total_text_bytes(texts) / len(parts)),
            ceil(self.terms.count() / _BUCKET_TERMS),
        )
        scores = [
            self._score_part(part, term_index_bc, rare_terms, buckets) for part in parts
        ]
        return union_by_name(scores).withColumnRenamed("id", id_col)

    def _score_part(
        self,
        texts: DataFrame,
        term_index_bc: Broadcast,
        rare_terms: DataFrame,
        buckets: int,
    ) -> DataFrame:
        """Score one pass. Common-term sums are shuffled with the rare-term lookups to avoid storing the lookups."""
        schema = f"id {dict(texts.dtypes)['id']}, {_TERM_SUMS}"
        # Key rows by content hash so that keys are stable across task retries. Duplicate rows share one sum.
        keyed_texts = texts.withColumn("row", xxhash64("id", "text"))
        requests = keyed_texts.mapInArrow(
            partial(_sum_terms, self.depth, term_index_bc, buckets),
            f"{schema}, {_PACKED_LOOKUPS}",
        )
        entries = rare_terms.select("key", "term", col("of_root").cast("long"))
        entries = entries.mapInArrow(partial(_pack_terms, buckets), _PACKED_TERMS)
        cogrouped = requests.groupBy("bucket").cogroup(entries.groupBy("bucket"))
        partial_sums = cogrouped.applyInArrow(
            lambda left, right: _lookup_terms(buckets, left, right),
            f"{schema}, {_PACKED_SUMS}",
        )
        sums = partial_sums.groupBy("bucket").applyInArrow(_add_rare_terms, schema)

        base_score = col("root_sum") - col("n_tokens") * log10(
            self.tokens + self.distinct_tokens + 1
        )
        scores = base_score.alias("base_score"), (base_score + col("state_sum")).alias(
            "score"
        )
        return stored(sums.select("id", "n_tokens", "n_known", *scores))

    def _count_above(self, max_terms: int) -> int:
        """Return the smallest power-of-two count threshold that at most ``max_terms`` terms reach."""
        histogram = self.terms.groupBy(length(F.bin("count"))).count().collect()
        for bit_length, n_terms in sorted(histogram, reverse=True):
            if (max_terms := max_terms - n_terms) < 0:
                return 1 << bit_length
        return 1


def fit_suffix_tree(
    docs: DataFrame,
    config: TreeConfig = TreeConfig(),
    text_col: str = "text",
    filter_bytes: int = FILTER_BYTES,
    passes: int = COUNTING_PASSES,
) -> SuffixTree:
    """Fit a suffix tree on all rows, tokenizing each text into ASCII-lowercased words plus one end token.

    Null text is treated as empty, and rows are not deduplicated. With no input rows, every token has probability 1.
    ``filter_bytes`` caps the size of the Bloom filters that drop unneeded counts before the shuffles, and each depth
    is counted in up to ``passes`` passes. Neither setting affects the result.
    """
    terms = _compute_terms(
        docs.select(encode_utf8(text_col).alias("text")), config, filter_bytes, passes
    )
    unigram_count = when(col("of_root"), col("count"))
    stats = terms.agg(
        F.sum(unigram_count),
        F.count(unigram_count),
        F.max("state_depth"),
        F.count("state_depth"),
    ).first()
    return SuffixTree(*(stat or 0 for stat in stats), terms)


@stored_result
def _compute_terms(
    texts: DataFrame, config: TreeConfig, filter_bytes: int, passes: int
) -> DataFrame:
    """Compute the tree's terms. Only the back-off weights, one per state, have a ``state_depth``."""
    is_root = col("depth") == 0
    count = col("count")
    next_tokens = _count_next_tokens(texts, config, filter_bytes, passes)
    n_tokens, vocab_size = (
        n or 0
        for n in next_tokens.where(is_root).agg(F.sum(count), F.count("*")).first()
    )
    root_prob = (col("parents_count") + 1) / (n_tokens + vocab_size + 1)
    parent_state_prob = (col("parents_count") - config.discount) / col("parents_seen")
    prob_cols = {
        "share": (count - config.discount) / col("seen"),
        "parents_share": when(col("depth") == 1, root_prob).otherwise(
            parent_state_prob
        ),
    }
    transitions = next_tokens.where(~is_root).withColumns(prob_cols)

    states = _prune_contexts(transitions, config)
    correction = F.log10(col("share") / col("parents_share")) - col("back_off")
    corrections = lookup(
        transitions, states.select("context", "back_off"), ["context"], "inner"
    )
    corrections = corrections.select(
        col("token").bitwiseXOR(col("context")), correction, count, is_root
    )
    vocabulary = next_tokens.where(is_root).select(
        "token", F.log10(count + 1), count, is_root
    )
    back_offs = states.select("context", "back_off", "seen", is_root, "depth")
    columns = ["key", "term", "count", "of_root"]
    return union_by_name(
        [
            vocabulary.union(corrections).toDF(*columns),
            back_offs.toDF(*columns, "state_depth"),
        ]
    )


@stored_result
def _count_next_tokens(
    texts: DataFrame, config: TreeConfig, filter_bytes: int, passes: int
) -> DataFrame:
    """Count each ``token`` after a ``context`` and, below the root, after its ``parent``, with both context totals.

    A token's counts join only to counts of the same token, so the joins are split into passes by token.
    """
    counts = _count_frequent_ngrams(texts, config, filter_bytes, passes)
    is_root = col("depth") == 0
    is_total = col("is_total")
    count = col("count")
    totals = counts.where(is_total).select(
        "context", col("other").alias("parent"), count.alias("seen")
    )
    parent_totals = totals.select("context", "seen").toDF("parent", "parents_seen")
    contexts = stored(lookup(totals, parent_totals, ["parent"], "inner"))
    next_tokens = counts.where(~is_total).select(
        "depth", "context", col("other").alias("token"), count
    )

    parts = [next_tokens.where(is_root)]
    for pass_idx in range(passes):
        pass_counts = next_tokens.where(
            (pmod("token", lit(passes)) == pass_idx) & (count >= config.min_count)
        )
        child_counts = lookup(
            pass_counts.where(~is_root),
            contexts.hint("shuffle_hash"),
            ["context"],
            "inner",
        )
        parent_counts = (
            pass_counts.where(col("depth") < config.max_depth)
            .drop("depth")
            .toDF("parent", "token", "parents_count")
        )
        parts.append(
            stored(lookup(child_counts, parent_counts, ["parent", "token"], "inner"))
        )
    return union_by_name(parts)


def _total_text_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, including one byte per end token."""
    return texts.agg(F.sum(length("text") + 1)).first()[0] or 0


def _bucket_count(texts: DataFrame, bytes_per_pass: float) -> int:
    """Choose just enough buckets to limit their size and use all cores, since each slice emits a row per bucket."""
    return max(
        ceil(bytes_per_pass / _BUCKET_TEXT_BYTES),
        2 * texts.sparkSession.sparkContext.defaultParallelism,
    )


def _count_frequent_ngrams(
    texts: DataFrame, config: TreeConfig, filter_bytes: int, passes: int
) -> DataFrame:
    """Return exact counts for the root, and for other contexts and next tokens that meet the configured minimums.

    An n-gram is never more frequent than its sub-n-grams. From depth 2 on, Bloom filters from the previous depth prune
    n-grams whose sub-n-grams are definitely too rare. The previous depth's n-gram counts also give the context totals.
    """
    spark = texts.sparkSession
    text_bytes = _total_text_bytes(texts)

    def count_at_depth(
        depth: int, filters_bc: Broadcast[_NgramFilters] | None, n_passes: int
    ) -> DataFrame:
        parts = []
        buckets = _bucket_count(texts, text_bytes / n_passes)
        for pass_idx in range(n_passes):
            count_fn = partial(
                _count_slices,
                depth,
                filters_bc,
                _CountingPass(pass_idx, n_passes, buckets),
            )
            by_bucket = texts.mapInArrow(count_fn, _PACKED_COUNTS).groupBy(
                "depth", "is_total", "bucket"
            )
            parts.append(
                stored(
                    by_bucket.applyInArrow(
                        lambda bucket: _sum_bucket(config, bucket), _COUNTS
                    )
                )
            )
        return union_by_name(parts)

    # Bigram counts take the most space, so the root is counted afterwards in a separate pass.
    bigram_counts = [count_at_depth(1, None, passes)] if config.max_depth else []
    levels = [union_by_name([*bigram_counts, count_at_depth(0, None, 1)])]
    count, n_tokens = col("count"), 0
    for depth in range(2, config.max_depth + 1):
        ngrams = (
            levels[-1]
            .where(~col("is_total"))
            .withColumn("key", col("other").bitwiseXOR(col("context")))
        )
        is_prev_depth = col("depth") == depth - 1
        conditions = is_prev_depth & (count >= config.min_context_count), is_prev_depth
        sums = (F.sum(when(cond, count)) for cond in (col("depth") == 0, conditions[0]))
        root_total, candidate_total, *sizes = ngrams.agg(
            *sums, *map(count_if, conditions)
        ).first()
        filters = (
            KeyBloomFilter.of(ngrams.where(cond), filter_bytes, size)
            for cond, size in zip(conditions, sizes, strict=True)
        )
        filters_bc = spark.sparkContext.broadcast(_NgramFilters(*filters))
        # Only tokens that follow a frequent n-gram are counted.
        n_tokens = n_tokens or root_total or 1
        n_pairs = candidate_total or 1
        totals = stored(_next_depth_contexts(levels[-1].where(is_prev_depth), config))
        levels.append(
            union_by_name(
                [
                    totals,
                    count_at_depth(
                        depth, filters_bc, ceil(passes * min(n_pairs / n_tokens, 1))
                    ),
                ]
            )
        )
        filters_bc.destroy()
    return union_by_name(levels)


def _next_depth_contexts(counts: DataFrame, config: TreeConfig) -> DataFrame:
    """Use one depth's ``counts`` to derive totals for the next depth's contexts that end in a word.

    Every word is followed by a token, so the count of a (context, word) pair equals the extended context's total.
    """
    is_frequent_word = (col("count") >= config.min_context_count) & (
        col("other") != int(_END.view(np.int64))
    )
    ngrams = counts.where(~col("is_total") & is_frequent_word)
    parents = counts.where("is_total").select("context", col("other").alias("parent"))
    return lookup(ngrams, parents, ["context"], "inner").mapInArrow(
        _extend_contexts, _COUNTS
    )


def _prune_contexts(transitions: DataFrame, config: TreeConfig) -> DataFrame:
    """Keep the contexts that pass the divergence test and their suffixes, each with its ``back_off`` weight."""
    prob = col("share")
    parent_prob = col("parents_share")
    context_count = col("seen")
    remaining_mass = 1 - F.sum(prob)
    back_off = remaining_mass / (1 - F.sum(parent_prob))
    divergence = F.sum(prob * log(prob / parent_prob)) + remaining_mass * log(back_off)
    bic_penalty = F.count("*") * log(context_count) / (2 * context_count)
    is_significant = divergence >= greatest(bic_penalty, lit(config.min_divergence))
    candidates = transitions.groupBy("context", "parent", "depth", "seen")
    candidates = stored(
        candidates.agg(
            F.log10(back_off).alias("back_off"), is_significant.alias("passes")
        )
    )
    significant = candidates.where("passes")
    retained = [
        significant.select("context"),
        significant.select(col("parent").alias("context")),
    ]
    for _ in range(config.max_depth - 2):
        retained.append(
            candidates.join(retained[-1].distinct(), "context", "semi").select(
                col("parent").alias("context")
            )
        )
    return stored(
        candidates.join(union_by_name(retained).distinct(), "context", "semi")
    )


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes for all texts, and the token count of each text."""
    # A dot is the placeholder for each end token. Trailing padding allows a 16-byte read from the start of any word.
    joined = b"".join([b" ", b" . ".join(texts), b" .", b" " * 16]).lower()
    byte_values = np.frombuffer(joined, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, stops = boundaries[::2], boundaries[1::2]
    tokens = _hash_words(joined, starts, stops)
    end_idx = np.searchsorted(
        stops, np.cumsum([len(text) + len(b" . ") for text in texts])
    )
    tokens[end_idx] = _END
    return tokens.view(np.int64), np.diff(end_idx, prepend=-1)


def _hash_words(text: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash words of up to 16 bytes in bulk, as two integers and a length, and longer words individually."""
    sizes = stops - starts
    uint64_view = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    head = uint64_view[starts] & _FIRST_BYTES[np.minimum(sizes, 8)]
    tail = uint64_view[starts + 8] & _FIRST_BYTES[np.clip(sizes - 8, 0, 8)]
    hashes = extend_hash(extend_hash(head, _START) + sizes.astype(np.uint64), tail)
    long_idx = np.flatnonzero(sizes > 16)
    long_words = (
        text[start:stop]
        for start, stop in zip(
            starts[long_idx].tolist(), stops[long_idx].tolist(), strict=True
        )
    )
    hashes[long_idx] = np.fromiter(
        map(xxhash.xxh64_intdigest, long_words), np.uint64, len(long_idx)
    )
    return hashes


def _iter_contexts(
    tokens: np.ndarray, lengths: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    """Yield every token's context hash for each length from 0 to ``depth``, left-padding texts with start markers.

    Each context is the previous token's shorter context, extended by that previous token.
    """
    text_starts = np.cumsum(lengths) - lengths
    context = np.full(len(tokens), _ROOT, np.uint64)
    yield context.view(np.int64)
    for _ in range(depth):
        start_contexts = extend_hash(context[text_starts], _START)
        context = np.roll(extend_hash(context, tokens.view(np.uint64)), 1)
        context[text_starts] = start_contexts
        yield context.view(np.int64)


def _extend_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert n-gram counts to context totals by appending each token to its context and that context's parent."""
    for batch in batches:
        context, parent, token = (
            batch[name].to_numpy().view(np.uint64)
            for name in ("context", "parent", "other")
        )
        extended, parent = (
            extend_hash(prefix, token).view(np.int64) for prefix in (context, parent)
        )
        metadata = {
            "depth": batch["depth"].to_numpy() + 1,
            "is_total": np.full(len(batch), True),
        }
        yield pa.record_batch(
            metadata | {"context": extended, "other": parent, "count": batch["count"]}
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for batch_slice in slice_by_bytes(batch["text"], _COUNTING_SLICE_BYTES):
            texts = batch["text"][batch_slice]
            tokenized = [
                _tokenize(texts[text_slice].to_pylist())
                for text_slice in slice_by_bytes(texts)
            ]
            yield batch[batch_slice], *map(np.concatenate, zip(*tokenized, strict=True))


def _count_pairs(
    contexts: np.ndarray, others: np.ndarray, counts: np.ndarray | None = None
) -> dict[str, np.ndarray]:
    """Count the occurrences of each distinct pair, or sum its ``counts`` if provided."""
    codes, keys = pd.factorize(contexts ^ others)
    context = np.empty_like(keys)
    context[codes] = contexts
    return {
        "context": context,
        "other": keys ^ context,
        "count": np.bincount(codes, counts).astype(np.int64),
    }


def _pack_by_bucket(
    hashes: np.ndarray, buckets: int, values: dict[str, np.ndarray]
) -> dict[str, pa.Array]:
    """Hash-partition 64-bit values and pack them into binary columns, with one row per non-empty ``bucket``."""
    bucket_ids = (hashes % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    sizes = np.bincount(bucket_ids)
    non_empty = np.flatnonzero(sizes)
    offsets = pa.py_buffer(
        (8 * np.append(0, np.cumsum(sizes[non_empty]))).astype(np.int32)
    )
    columns = {"bucket": pa.array(non_empty)}
    for name, column in values.items():
        columns[name] = pa.Array.from_buffers(
            pa.binary(), len(non_empty), [None, offsets, pa.py_buffer(column[order])]
        )
    return columns


def _unpack_columns(packed: pa.Table, *names: str) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(packed[name].drop_null().to_pylist()), np.int64)
        for name in names
    ]


def _pack_pair_counts(
    depth: int,
    is_total: bool,
    contexts: np.ndarray,
    others: np.ndarray,
    count_pass: _CountingPass,
) -> pa.RecordBatch:
    """Count this pass's pairs and pack them into one row per bucket. Bucketing by pair hash avoids hot-context skew."""
    selected_idx = np.flatnonzero(
        ((contexts ^ others) >> 48 & 0xFFFF) * count_pass.total >> 16
        == count_pass.number
    )
    pair_counts = _count_pairs(contexts[selected_idx], others[selected_idx])
    columns = _pack_by_bucket(
        pair_counts["context"] ^ pair_counts["other"], count_pass.buckets, pair_counts
    )
    n_rows = len(columns["bucket"])
    return pa.record_batch(
        {"depth": np.full(n_rows, depth), "is_total": np.full(n_rows, is_total)}
        | columns
    )


def _count_slices(
    depth: int,
    filters_bc: Broadcast[_NgramFilters] | None,
    count_pass: _CountingPass,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each slice's n-grams at ``depth``, pruning with the previous depth's Bloom filters if provided."""
    for _, tokens, lengths in _tokenize_batches(batches):
        contexts = list(_iter_contexts(tokens, lengths, depth))
        text_starts = np.cumsum(lengths) - lengths
        total_idx = ngram_idx = slice(None)
        if filters_bc is not None:
            # A token's context is the shorter n-gram ending just before it, or only start markers for a first token.
            ngrams = contexts[depth - 1] ^ tokens
            candidates = np.roll(filters_bc.value.contexts.may_have(ngrams), 1)
            candidates[text_starts] = True
            candidates = np.flatnonzero(candidates)
            total_idx = text_starts
            ngram_idx = candidates[filters_bc.value.runs.may_have(ngrams[candidates])]
        # Single-token context totals come from the root counts, and longer n-gram totals from the previous depth.
        if depth != 1:
            yield _pack_pair_counts(
                depth,
                True,
                contexts[depth][total_idx],
                contexts[max(depth - 1, 0)][total_idx],
                count_pass,
            )
        yield _pack_pair_counts(
            depth, False, contexts[depth][ngram_idx], tokens[ngram_idx], count_pass
        )


def _sum_bucket(config: TreeConfig, packed: pa.Table) -> pa.Table:
    depth = packed["depth"][0].as_py()
    is_total = packed["is_total"][0].as_py()
    pair_counts = _count_pairs(*_unpack_columns(packed, "context", "other", "count"))
    min_count = (
        1 if depth == 0 else config.min_context_count if is_total else config.min_count
    )
    counts = _filter_by_min_count(min_count, depth, is_total, pair_counts)
    if depth > 0 or is_total:
        return counts
    # Each word occurrence is the context of exactly one token, and start and end markers have equal counts.
    tokens = pair_counts["other"].view(np.uint64)
    root = pair_counts["context"]
    contexts = extend_hash(
        root.view(np.uint64), np.where(tokens == _END, _START, tokens)
    ).view(np.int64)
    totals = _filter_by_min_count(
        config.min_context_count,
        1,
        True,
        pair_counts | {"context": contexts, "other": root},
    )
    return pa.concat_tables([counts, totals])


def _filter_by_min_count(
    min_count: int, depth: int, is_total: bool, pair_counts: dict[str, np.ndarray]
) -> pa.Table:
    metadata = {
        "depth": np.full(len(pair_counts["count"]), depth),
        "is_total": np.full(len(pair_counts["count"]), is_total),
    }
    return pa.table(metadata | pair_counts).filter(pair_counts["count"] >= min_count)


def _sum_terms(
    depth: int,
    term_index_bc: Broadcast[tuple[pd.Index, np.ndarray, _NgramFilters]],
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield two kinds of rows: common-term sums per text, and rare-term lookup requests per bucket."""
    keys, terms, rare_filters = term_index_bc.value

    def probe_keys(
        lookup_keys: np.ndarray, bloom_filter: KeyBloomFilter
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's index in the common terms, and a mask of the misses that may be in ``bloom_filter``."""
        term_idx = keys.get_indexer(lookup_keys)
        maybe_rare = np.zeros(len(lookup_keys), bool)
        missing_idx = np.flatnonzero(term_idx < 0)
        maybe_rare[missing_idx] = bloom_filter.may_have(lookup_keys[missing_idx])
        return term_idx, maybe_rare

    for batch, tokens, lengths in _tokenize_batches(batches):
        text_idx = np.repeat(np.arange(len(lengths)), lengths)
        term_idx, maybe_rare = probe_keys(tokens, rare_filters.runs)
        root_sum = np.bincount(text_idx, terms[term_idx])
        state_sum = np.zeros(len(lengths))
        n_known = np.bincount(text_idx[term_idx >= 0], minlength=len(lengths))
        pending = [(text_idx[maybe_rare], tokens[maybe_rare])]
        active_idx = np.arange(len(tokens))
        for contexts in islice(_iter_contexts(tokens, lengths, depth), 1, None):
            # Only a context that may be a state can have an entry for the token, or be the suffix of a longer state.
            for is_state in (True, False):
                lookup_keys = (
                    contexts[active_idx]
                    if is_state
                    else contexts[active_idx] ^ tokens[active_idx]
                )
                term_idx, maybe_rare = probe_keys(
                    lookup_keys,
                    rare_filters.contexts if is_state else rare_filters.runs,
                )
                state_sum += np.bincount(
                    text_idx[active_idx], terms[term_idx], len(lengths)
                )
                pending.append(
                    (text_idx[active_idx[maybe_rare]], lookup_keys[maybe_rare])
                )
                if is_state:
                    active_idx = active_idx[(term_idx >= 0) | maybe_rare]
        lookup_text_idx, lookup_keys = map(np.concatenate, zip(*pending, strict=True))
        row_keys = batch["row"].to_numpy()
        sums = {
            "n_tokens": lengths,
            "n_known": n_known,
            "root_sum": root_sum,
            "state_sum": state_sum,
        }
        common_sums = pa.table(
            {"id": batch["id"], "row": row_keys, **sums, "bucket": row_keys % buckets}
        )
        lookups = pa.table(
            _pack_by_bucket(
                lookup_keys,
                buckets,
                {"keys": lookup_keys, "rows": row_keys[lookup_text_idx]},
            )
        )
        yield from pa.concat_tables(
            [common_sums, lookups], promote_options="default"
        ).combine_chunks().to_batches()


def _pack_terms(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition each slice of terms by key and pack it into one row per bucket."""
    while slice_batches := list(islice(batches, _TERM_BATCHES_PER_SLICE)):
        terms = pa.Table.from_batches(slice_batches)
        values = {name: terms[name].to_numpy() for name in terms.column_names}
        yield pa.record_batch(_pack_by_bucket(values["key"], buckets, values))


def _lookup_terms(buckets: int, sent: pa.Table, entries: pa.Table) -> pa.Table:
    """Sum each row's matching terms in ``entries`` and re-bucket by row key. Common-term sums pass through."""
    lookup_keys, row_keys = _unpack_columns(sent, "keys", "rows")
    term_keys, terms, is_root = _unpack_columns(entries, "key", "term", "of_root")
    term_idx = pd.Index(term_keys).get_indexer(lookup_keys)
    codes, row_keys = pd.factorize(row_keys[term_idx >= 0])
    term_idx = term_idx[term_idx >= 0]
    terms = terms.view(float)[term_idx]
    is_root = is_root[term_idx].astype(bool)
    sums = {
        "rows": row_keys,
        "rare_known": np.bincount(codes[is_root], minlength=len(row_keys)),
    }
    for name, mask in (("rare_root_sum", is_root), ("rare_state_sum", ~is_root)):
        sums[name] = np.bincount(codes, terms * mask, len(row_keys)).astype(float)
    common_sums = sent.drop_columns(["keys", "rows"]).filter(sent["row"].is_valid())
    packed = pa.table(_pack_by_bucket(row_keys, buckets, sums))
    return pa.concat_tables(
        [common_sums, packed], promote_options="default"
    ).combine_chunks()


def _add_rare_terms(found: pa.Table) -> pa.Table:
    """Add rare-term sums to a bucket's rows. Duplicate rows repeat their lookups, so divide by the number of copies."""
    packed_cols = ["rows", "rare_known", "rare_root_sum", "rare_state_sum"]
    row_keys, n_known, root_sum, state_sum = _unpack_columns(found, *packed_cols)
    common_sums = found.drop_columns(["bucket", *packed_cols]).filter(
        found["row"].is_valid()
    )
    codes, distinct_keys = pd.factorize(common_sums["row"].to_numpy())
    row_idx = pd.Index(distinct_keys).get_indexer(row_keys)
    n_copies = np.bincount(codes)
    sums = dict(zip(common_sums.column_names, common_sums.columns, strict=True))
    for name, rare_sums in (
        ("n_known", n_known),
        ("root_sum", root_sum.view(float)),
        ("state_sum", state_sum.view(float)),
    ):
        per_copy = np.bincount(row_idx, rare_sums, len(distinct_keys)) / n_copies
        sums[name] = common_sums[name].to_numpy() + per_copy[codes].astype(
            rare_sums.dtype
        )
    return pa.table(sums)
