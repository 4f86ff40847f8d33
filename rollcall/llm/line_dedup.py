"""Corpus-wide removal of exact and near-duplicate lines.

Exact duplicates are removed first. Each distinct line gets a MinHash signature of its character shingles, and lines
that match on an entire band share an LSH bucket. Lines in a bucket are linked if their exact Jaccard similarity meets
the threshold. Union-find builds the connected components, and only the earliest line of each component is kept.

To avoid all-pairs comparison within a bucket, each line is first compared with the bucket's leader, which resolves a
group of variants with one comparison per line. Only lines still in different components are then compared pairwise.

Shingle operations come from one of two interchangeable backends. With ``shingles``, the default, the job uses only
built-in Spark functions. ``shingles_numpy`` requires Python on the executors and is much faster.
"""

from __future__ import annotations

from dataclasses import dataclass
from types import ModuleType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rollcall.llm import shingles
from rollcall.llm.steps import stored, stored_result
from rollcall.llm.texts import WHITE_SPACE, document_key, deduplicate_by_document_key
from rollcall.llm.union_find import find_roots, min_per_component, union_components
from rollcall.operators.joins import lookup, salted_join, union_by_name
from rollcall.operators.screens import BloomFilterTable

# monotonically_increasing_id() fits in this many bits for up to eight million partitions.
_NUMBER_BITS = 56
_LAST_RANK = 1 << _NUMBER_BITS
# Buckets of roughly this size or more are skewed and spread across tasks. Detection samples 1 in _SAMPLE_STEP lines.
_CROWDED_LINES = 512
_SAMPLE_STEP = 64
# Broadcast only the largest buckets. Each remaining one has too small a share of the lines to cause a straggler task.
_CROWDED_BUCKETS = 20_000


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold and MinHash LSH settings for detecting near-duplicate lines."""

    shingle_chars: int = 10
    similarity: float = 0.8
    bands: int = 10
    band_rows: int = 4
    arithmetic: ModuleType = shingles

    @property
    def recall(self) -> float:
        """Probability that two lines at the similarity threshold share a bucket. Rises steeply above the threshold."""
        return 1 - (1 - self.similarity**self.band_rows) ** self.bands


def remove_repeated_lines(
    docs: DataFrame,
    matching: LineMatchConfig = LineMatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate lines, keeping the first occurrence by document id and then by position.

    Returns each ``document`` as a struct of all its columns with the deduplicated text, along with its original
    ``n_lines`` and the ``n_removed`` count. Lines are split on line feeds and compared without normalization. Blank
    lines are always kept, so null and empty texts are unchanged. Null ids sort first. Rows with the same id and text
    are treated as one document and returned once.
    """
    key = document_key(id_col, text_col)
    retained_lines = _kept_lines(
        docs.select(key.alias("document"), col(text_col).alias("text")), matching
    )
    df = deduplicate_by_document_key(docs, key).join(retained_lines, "document", "left")
    df = df.select("row", "kept", _split_lines(col("row")[text_col]).alias("lines"))
    blank_line_nos = array_compact(
        transform("lines", lambda line, line_no: when(_is_blank(line), line_no))
    )
    retained_line_nos = sort_array(concat(blank_line_nos, coalesce("kept", array())))
    df = df.select("row", "lines", retained_line_nos.alias("staying"))
    text = array_join(transform("staying", lambda line_no: col("lines")[line_no]), "\n")
    return df.select(
        col("row").withField(f"`{text_col}`", text).alias("document"),
        coalesce(array_size("lines"), lit(0)).alias("n_lines"),
        coalesce(array_size("lines") - array_size("staying"), lit(0)).alias(
            "n_removed"
        ),
    )


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(WHITE_SPACE)) == ""


@stored_result
def _kept_lines(texts: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the retained line numbers as ``kept`` for each ``document`` containing a line's first occurrence."""
    lines = _assign_lsh_buckets(_find_first_occurrences(texts), matching)
    followers = stored(_find_bucket_followers(lines))
    candidates = stored(_get_candidate_lines(followers, lines, texts))
    leader_edges = _similar(
        followers.select("node", "leader").toDF("left", "right"), candidates, matching
    )
    roots = find_roots(leader_edges)
    roots = union_components(
        roots,
        _similar(
            _find_unconnected_pairs(followers, roots, candidates, matching),
            candidates,
            matching,
        ),
    )
    positions = candidates.select("node", struct("document", "line_no").alias("place"))
    duplicates = (
        min_per_component(positions, roots, "place")
        .filter(col("place") != col("smallest"))
        .select("place.*")
    )
    return _collect_kept_line_numbers(lines, duplicates)


def _collect_kept_line_numbers(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect each ``line_no`` in ``lines`` but not in ``duplicates`` into a ``kept`` array per ``document``."""
    key_cols = lines.select("document.*").columns
    tagged_lines = union_by_name(
        df.select("document.*", "line_no", lit(df is lines).alias("ours"))
        for df in (lines, duplicates)
    )
    # collect_list is slow over many rows, so first pack each block of 64 line numbers into a bitmap. A document's lines
    # are scattered across the table, so aggregating before the shuffle would barely reduce the data.
    bit_expr = "shiftleft(1L, line_no & 63)"
    blocks = tagged_lines.repartition(*key_cols).groupBy(
        *key_cols, shiftright("line_no", 6)
    )
    blocks = blocks.agg(
        expr(
            f"bit_or(if(ours, {bit_expr}, 0L)) & ~bit_or(if(ours, 0L, {bit_expr}))"
        ).alias("bits"),
        sequence(F.min("line_no"), F.max("line_no")).alias("span"),
    )
    retained_line_nos = expr("filter(span, number -> getbit(bits, number & 63) = 1)")
    retained_by_doc = blocks.groupBy(*key_cols).agg(
        flatten(collect_list(retained_line_nos)).alias("kept")
    )
    return retained_by_doc.select(struct(*key_cols).alias("document"), "kept")


def _find_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return each distinct ``line``, its ``copies`` count, and its first occurrence's ``document`` and ``line_no``.

    The output is partitioned by its two digest columns, so grouping by them again requires no shuffle.
    """
    occurrences = texts.select(
        "document", posexplode(_split_lines("text")).alias("line_no", "line")
    )
    distinct_lines = (
        occurrences.filter(~_is_blank(col("line")))
        .groupBy(
            xxhash64("line").alias("digest"),
            xxhash64(lit(1), "line").alias("second_digest"),
        )
        .agg(
            F.min(struct("document", "line_no", "line")).alias("first"),
            count("*").alias("copies"),
        )
    )
    return distinct_lines.select("digest", "second_digest", "first.*", "copies")


def _collect_per_document(lines: DataFrame, value: str) -> DataFrame:
    return lines.groupBy("document").agg(
        collect_list(struct("line_no", value)).alias("wanted")
    )


def _extract_lines(texts: DataFrame, line_refs: DataFrame) -> DataFrame:
    """Explode each document's ``wanted`` array into one row per entry, adding the ``line`` text."""
    # The line references are much smaller than the texts, so use a shuffle hash join to avoid sorting the texts.
    joined = texts.join(line_refs.hint("shuffle_hash"), "document")
    # Wrap the split in a generator so it is evaluated once per document rather than once per requested line.
    joined = joined.select(
        "document", explode(array(_split_lines("text"))).alias("lines"), "wanted"
    )
    entries = transform(
        "wanted", lambda entry: entry.withField("line", col("lines")[entry["line_no"]])
    )
    return joined.select("document", inline(entries))


def _assign_lsh_buckets(
    distinct_lines: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return each distinct line's ``node`` id, first occurrence (``document``, ``line_no``) and LSH ``buckets``."""
    lsh_params = matching.shingle_chars, matching.bands, matching.band_rows
    bucketed = matching.arithmetic.band_buckets(
        distinct_lines, distinct_lines.drop("line").columns, *lsh_params
    )
    # Frequent lines get the lowest ids so they become bucket leaders, since other lines tend to be variants of them.
    node_id = monotonically_increasing_id() - shiftleft(
        floor(log2("copies")), _NUMBER_BITS
    )
    # Parquet reads and writes flat columns much faster than an array.
    band_cols = {f"band_{band}": col("buckets")[band] for band in range(matching.bands)}
    materialized = stored(
        bucketed.withColumns(band_cols).select(
            node_id.alias("node"), "document", "line_no", *band_cols
        )
    )
    return materialized.select(
        "node", "document", "line_no", array(*band_cols).alias("buckets")
    )


def _find_bucket_followers(lines: DataFrame) -> DataFrame:
    """Return the non-leader nodes of each ``bucket`` with their ``leader``, the bucket's lowest node id."""
    members = lines.select("node", explode("buckets").alias("bucket"))
    skewed_buckets = broadcast(stored(_find_skewed_buckets(members)))
    skewed = stored(members.join(skewed_buckets, "bucket", "semi"))
    skewed = skewed.join(
        broadcast(skewed.groupBy("bucket").agg(F.min("node").alias("leader"))), "bucket"
    )
    # Nearly all other buckets hold one line, so an aggregation would add a second shuffle without reducing the data.
    leader = F.min("node").over(Window.partitionBy("bucket"))
    non_skewed = members.join(skewed_buckets, "bucket", "anti").withColumn(
        "leader", leader
    )
    return non_skewed.unionByName(skewed).filter(col("node") != col("leader"))


def _find_skewed_buckets(members: DataFrame) -> DataFrame:
    """Detect skewed buckets from a sample. This affects how leaders are computed, never which node is chosen."""
    sample_counts = (
        members.filter(xxhash64("node") % _SAMPLE_STEP == 0).groupBy("bucket").count()
    )
    skewed_buckets = sample_counts.filter(col("count") * _SAMPLE_STEP >= _CROWDED_LINES)
    return (
        skewed_buckets.orderBy(desc("count")).limit(_CROWDED_BUCKETS).select("bucket")
    )


def _get_candidate_lines(
    followers: DataFrame, lines: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each ``node`` that shares a bucket, with its ``line`` text re-extracted from the source document."""
    nodes = stored(
        followers.select(explode(array("node", "leader")).alias("node")).distinct()
    )
    line_refs = stored(
        _collect_per_document(
            _prefilter_by_keys(lines, nodes).join(
                nodes.hint("shuffle_hash"), "node", "semi"
            ),
            "node",
        )
    )
    return _extract_lines(
        _prefilter_by_keys(texts, line_refs.select("document")), line_refs
    ).distinct()


def _prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``rows`` with a Bloom filter on ``keys`` to reduce the shuffle for the exact join that follows."""
    _, possible_matches = BloomFilterTable.of(keys).split(rows)
    return possible_matches


def _similar(
    pairs: DataFrame, candidates: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return the (``left``, ``right``) node pairs whose exact Jaccard similarity meets the threshold."""
    sides = ("left", "right")
    pairs = pairs.distinct()
    for side in sides:
        pairs = lookup(
            pairs,
            candidates.select("node", "line").toDF(side, f"{side}_line"),
            [side],
            "inner",
        )
    scored_pairs = stored(
        matching.arithmetic.similarities(pairs, sides, matching.shingle_chars)
    )
    return scored_pairs.filter(col("similarity") >= matching.similarity).select(*sides)


def _find_unconnected_pairs(
    followers: DataFrame,
    roots: DataFrame,
    candidates: DataFrame,
    matching: LineMatchConfig,
) -> DataFrame:
    """Return unconnected follower pairs within each bucket, pruned by their sketches' Jaccard upper bound.

    At least one node of each pair is outside the bucket's largest component, which avoids self-joining that component.
    """
    members = followers.join(roots, "node", "left").select(
        "bucket", "node", coalesce("root", "node").alias("root")
    )
    component_sizes = members.groupBy("bucket", "root").count()
    main_root = F.max(struct("count", "root"))["root"].alias("main")
    multi_component_buckets = (
        component_sizes.groupBy("bucket")
        .agg(main_root, count("*").alias("parts"))
        .filter("parts > 1")
        .drop("parts")
    )
    members = stored(lookup(members, multi_component_buckets, ["bucket"], "inner"))
    sketches = matching.arithmetic.sketches(
        candidates.join(members, "node", "semi"), "node", matching.shingle_chars
    )
    members = members.join(stored(sketches), "node").withColumn(
        "sketch", shingles.as_non_nullable("sketch")
    )

    def prepare_join_side(rows: DataFrame, side: str) -> DataFrame:
        # The largest component ranks last, and a pair is only generated with the lower rank on the left.
        rank = when(col("root") == col("main"), _LAST_RANK).otherwise(col("root"))
        return rows.select("bucket", "node", rank, "sketch").toDF(
            "bucket", side, f"{side}_rank", f"{side}_sketch"
        )

    join_condition = (col("left_rank") < col("right_rank")) & (
        shingles.jaccard_upper_bound("left_sketch", "right_sketch")
        >= matching.similarity
    )
    non_main_members = members.filter(col("root") != col("main"))
    pairs = salted_join(
        prepare_join_side(non_main_members, "left"),
        prepare_join_side(members, "right"),
        ["bucket"],
        join_condition,
    )
    return pairs.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
