from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    explode,
    lit,
    spark_partition_id,
    xxhash64,
)

from rollcall.llm import line_dedup, shingles, shingles_numpy, steps
from rollcall.llm.line_dedup import LineMatchConfig, remove_repeated_lines
from rollcall.llm.texts import document_key
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    connected_components,
    documents,
    get_executed_plan,
    id_order,
    generate_text,
)
from tests.shuffles import incompressible_text, measure_shuffle_bytes

SIZE = LineMatchConfig().shingle_chars

parametrize_backends = pytest.mark.parametrize(
    "arithmetic", [shingles, shingles_numpy], ids=["spark", "numpy"]
)


def shingle_set(line: str) -> set[str]:
    return {line[start : start + SIZE] for start in range(max(1, len(line) - SIZE + 1))}


def similarity(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def corrupt_line(line: str, num_edits: int, seed: int) -> str:
    """Return the line with ``num_edits`` randomly chosen characters replaced."""
    chars, rng = list(line), random.Random(seed)
    for position in rng.sample(range(len(chars)), num_edits):
        chars[position] = rng.choice("XYZ😀é")
    return "".join(chars)


def brute_force_dedup(rows) -> Counter:
    docs = sorted({row[:2] for row in rows}, key=lambda row: id_order(row[0]))
    lines = list(
        dict.fromkeys(
            line
            for _, text in docs
            for line in (text or "").split("\n")
            if line.encode().strip()
        )
    )
    shingle_sets = [shingle_set(line) for line in lines]
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    unseen_representatives = {
        lines[min(component)]
        for component in connected_components(range(len(lines)), edges).values()
    }

    def should_keep(line: str) -> bool:
        is_first = line in unseen_representatives
        unseen_representatives.discard(line)
        return is_first or not line.encode().strip()

    return Counter(
        (doc_id, text and "\n".join(filter(should_keep, text.split("\n"))))
        for doc_id, text in docs
    )


@parametrize_backends
def test_keeps_one_line_per_component_and_only_numpy_backend_uses_python(
    spark, monkeypatch, arithmetic
):
    base = generate_text(1, 60)
    chain = [generate_text(2, 60)]
    for step in range(6):
        chain.append(corrupt_line(chain[-1], 2, step))
    # Variants at a range of edit distances from a frequent line. Some are similar to each other but not to that line.
    variants = [corrupt_line(base, 1 + n % 8, n) for n in range(60)]
    variants += [corrupt_line(variant, 1, n) for n, variant in enumerate(variants)]
    rows = [
        (n, f"{generate_text(100 + n, 12)}\n\n{variant}\n{base}\nab\n")
        for n, variant in enumerate(variants)
    ]
    rows += [(300 - n, line) for n, line in enumerate(chain)]
    rows += [(400, "twice\n \ntwice\nTwice\n \nab😀"), *EDGE_CASE_ROWS]

    plans = []
    original_materialize = steps.materialize
    monkeypatch.setattr(
        steps,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or original_materialize(df),
    )
    docs = documents(spark, rows)
    deduped_df = remove_repeated_lines(docs, LineMatchConfig(arithmetic=arithmetic))
    actual = deduped_df.collect()

    assert Counter(
        (row.document.doc_id, row.document.text) for row in actual
    ) == brute_force_dedup(rows)
    assert list(actual[0].document.asDict()) == docs.columns
    assert [row[1:] for row in actual if row.document.doc_id == 400] == [(6, 1)]
    assert [row[1:] for row in actual if row.document.doc_id == 9001] == [(0, 0)]
    runs_python = any(
        "Python" in plan or "InArrow" in plan
        for plan in [*plans, get_executed_plan(deduped_df)]
    )
    assert runs_python == (arithmetic is shingles_numpy)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_similar = line_dedup._similar
    monkeypatch.setattr(
        line_dedup,
        "_similar",
        lambda pairs, *args: pair_counts.append(pairs.distinct().count())
        or original_similar(pairs, *args),
    )
    rows = [(n, f"{generate_text(1, 40)} {n}") for n in range(1000)]
    unchanged_df = remove_repeated_lines(documents(spark, rows)).filter("n_removed = 0")
    assert [row.document.doc_id for row in unchanged_df.collect()] == [0]
    assert sum(pair_counts) < 5 * len(rows)


def test_line_removal_shuffles_texts_once(spark, tmp_path, monkeypatch):
    def keep_first_lines(texts_df, config):
        return steps.stored(
            texts_df.select("document", array(lit(0)).alias("kept"))
        ).hint("merge")

    monkeypatch.setattr(line_dedup, "_kept_lines", keep_first_lines)
    documents(spark, [(n, generate_text(n, 5)) for n in range(9)]).write.parquet(
        f"{tmp_path}/documents"
    )
    deduped_df = remove_repeated_lines(spark.read.parquet(f"{tmp_path}/documents"))
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 2
    )


def test_small_bucket_members_are_shuffled_once(spark, spread_out):
    buckets = array(*(xxhash64(lit(band), col("id") % 19_990) for band in range(10)))
    lines_df = spark.range(20_000).select(
        col("id").alias("node"), buckets.alias("buckets")
    )
    members_df = lines_df.select("node", explode("buckets").alias("bucket"))
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: steps.stored(members_df.repartition("bucket"))
    )

    actual = []
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: actual.extend(
                line_dedup._find_bucket_followers(lines_df).collect()
            ),
        )
        < 1.2 * baseline_bytes
    )
    assert Counter((row.node, row.leader) for row in actual) == {
        (19_990 + n, n): 10 for n in range(10)
    }


@pytest.mark.parametrize("broadcast_buckets", [1, 100])
def test_every_bucket_gets_a_leader_and_skewed_bucket_spans_partitions(
    spark, spread_out, monkeypatch, broadcast_buckets
):
    monkeypatch.setattr(line_dedup, "_CROWDED_BUCKETS", broadcast_buckets)
    bucket_counts = (1, 4, 100, 8000)
    nodes = range(8000)
    rows = [(node, [count + node % count for count in bucket_counts]) for node in nodes]
    lines_df = spark.createDataFrame(
        rows, "node long, buckets array<long>"
    ).repartition(8)
    actual = (
        line_dedup._find_bucket_followers(lines_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )

    expected = [
        (count + node % count, node, node % count)
        for count in bucket_counts
        for node in nodes[count:]
    ]
    assert sorted((row.bucket, row.node, row.leader) for row in actual) == sorted(
        expected
    )
    assert len({row.task for row in actual if row.bucket == 1}) > 1


def test_band_buckets_match_reference_minhash(spark):
    lines = [
        (size, generate_text(size, 200)[:size])
        for size in (1, 9, 10, 11, 40, 41, 42, 73, 74, 700)
    ]
    shingle_rows = [
        (size, shingle.encode("utf-16-le"))
        for size, line in lines
        for shingle in shingle_set(line)
    ]
    masks = random.Random(0).sample(range(-(2**31), 2**31), 40)
    min_hashes = [F.min(F.hash("shingle").bitwiseXOR(mask)) for mask in masks]
    buckets = array(*(xxhash64(lit(band), *min_hashes[band::10]) for band in range(10)))
    expected_df = (
        spark.createDataFrame(shingle_rows, "size long, shingle binary")
        .groupBy("size")
        .agg(buckets)
    )
    actual_df = shingles.band_buckets(
        spark.createDataFrame(lines, "size long, line string"), ["size"], SIZE, 10, 4
    )
    assert dict(actual_df.collect()) == dict(expected_df.collect())


def test_only_texts_with_candidate_lines_are_shuffled(spark, spread_out):
    rows = [(n, f"line {n}\n{incompressible_text(n, 5000)}") for n in range(200)]
    texts_df = steps.stored(
        documents(spark, rows).select(
            document_key("doc_id", "text").alias("document"), "text"
        )
    )
    lines_df = texts_df.select(
        col("document.id").alias("node"), "document", lit(0).alias("line_no")
    )
    followers_df = spark.createDataFrame([(7, 3)], "node long, leader long")

    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual.extend(
            line_dedup._get_candidate_lines(followers_df, lines_df, texts_df).collect()
        ),
    )
    assert sorted((row.node, row.line) for row in actual) == [
        (3, "line 3"),
        (7, "line 7"),
    ]
    assert shuffle_bytes < 0.1 * sum(len(text) for _, text in rows)


def test_similarity_is_exact_for_any_length_and_charset_without_higher_order_functions(
    spark,
):
    texts = [
        incompressible_text(0, 200),
        "ab" * 100,
        *(char.join(incompressible_text(1, 100)) for char in "é😀"),
    ]
    lines = [
        text[:size]
        for text in texts
        for size in (1, 9, 10, 11, 56, 57, 58, 105, 106, 199)
    ]
    lines.append(f"{texts[0]}😀")
    pairs = [(n, left, right) for n, (left, right) in enumerate(combinations(lines, 2))]
    pairs_df = spark.createDataFrame(
        pairs, "pair long, left_line string, right_line string"
    )
    similarities_df = shingles.similarities(pairs_df, ["pair"], SIZE)

    expected = {
        n: similarity(shingle_set(left), shingle_set(right)) for n, left, right in pairs
    }
    assert dict(similarities_df.collect()) == expected
    assert "lambdafunction" not in get_executed_plan(similarities_df)


def test_deduplicates_lines_within_a_long_document(spark):
    lines = [incompressible_text(n, 200) for n in range(200)]
    for n in (1, 62, 64, 127, 199):
        lines[n] = f"{lines[0]}{n}"
    lines[130] = lines[63]
    rows = [(1, "\n".join(lines))]
    (actual,) = remove_repeated_lines(documents(spark, rows)).collect()
    assert Counter([(1, actual.document.text)]) == brute_force_dedup(rows)
    assert actual[1:] == (200, 6)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


@parametrize_backends
def test_exact_similarity_upper_bound_and_lsh_recall_near_threshold(spark, arithmetic):
    originals = [generate_text(n, 1 + n % 90, "bb") for n in range(900)]
    pairs = [
        (n, line, corrupt_line(line, 1 + len(line) // 110, n))
        for n, line in enumerate(originals)
    ]
    expected = {
        n: similarity(shingle_set(left), shingle_set(right)) for n, left, right in pairs
    }
    pairs_df = spark.createDataFrame(
        pairs, "pair long, left_line string, right_line string"
    )
    joined_df = arithmetic.similarities(pairs_df, ["pair"], SIZE)
    for side in ("left", "right"):
        lines_df = pairs_df.select("pair", col(f"{side}_line").alias("line"))
        joined_df = joined_df.join(
            arithmetic.sketches(lines_df, "pair", SIZE).toDF("pair", f"{side}_sketch"),
            "pair",
        )
        joined_df = joined_df.join(
            arithmetic.band_buckets(lines_df, ["pair"], SIZE, 10, 4).toDF("pair", side),
            "pair",
        )
    upper_bound = shingles.jaccard_upper_bound("left_sketch", "right_sketch")
    actual = joined_df.withColumns(
        {"bound": upper_bound, "met": arrays_overlap("left", "right")}
    ).collect()

    assert {row.pair: row.similarity for row in actual} == pytest.approx(expected)
    assert all(row.similarity <= row.bound <= row.similarity + 0.1 for row in actual)
    borderline_hits = [row.met for row in actual if 0.8 <= row.similarity < 0.85]
    assert (
        len(borderline_hits) > 300
        and sum(borderline_hits) / len(borderline_hits) >= 0.98
    )
    assert LineMatchConfig().recall > 0.99


@parametrize_backends
def test_sketches_prune_dissimilar_lines_with_more_shingles_than_bits(
    spark, arithmetic
):
    originals = [generate_text(n, 2000)[:3000] for n in range(10)]
    pairs = [(n, line, corrupt_line(line, 70, n)) for n, line in enumerate(originals)]
    pairs_df = spark.createDataFrame(pairs, "pair long, ours string, theirs string")
    left_df, right_df = (
        arithmetic.sketches(
            pairs_df.select("pair", col(side).alias("line")), "pair", SIZE
        ).toDF("pair", side)
        for side in ("ours", "theirs")
    )
    bounds = dict(
        left_df.join(right_df, "pair")
        .select("pair", shingles.jaccard_upper_bound("ours", "theirs"))
        .collect()
    )
    assert all(
        similarity(shingle_set(left), shingle_set(right)) <= bounds[n] < 0.8
        for n, left, right in pairs
    )
