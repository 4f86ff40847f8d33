"""Source mixing to target weights using weighted fair queueing.

Each source is a queue of shuffled documents that restarts if the source is oversampled. A document's virtual finish
time is its source's cumulative word count, including that document, divided by the source's target. Sorting all
queues by finish time interleaves the sources proportionally throughout the mix, which ends when the word budget is
exhausted. Cumulative sums and sorts are range-partitioned, so sources can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from rollcall.llm.steps import stored
from rollcall.llm.texts import document_key, deduplicate_by_document_key, word_count
from rollcall.operators.joins import lookup
from rollcall.operators.ordering import SUM, aggregate_preceding, add_global_row_number
from rollcall.sources.tables import Table

# Weights keyed by source name, or a sequence assigned round-robin to the sources in code point order.
Weights = Mapping[str | None, float] | Sequence[float]
_NAMED_WEIGHTS = Table("weights", {"source": "string", "weight": "double"})


@dataclass(frozen=True, eq=False)
class MixPlan:
    """A source mixing plan. ``queues`` has one row per input row, and ``schedule`` one per occurrence in the mix."""

    docs: DataFrame
    key: Column
    id_col: str
    queues: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's id, ``size``, ``source_size``, source ``target`` and number of words ``taken``.

        Also includes its ``source``, its number of ``copies`` in the mix, and the earliest copy's ``first_offset``.
        """
        usage_stats = self.schedule.groupBy("entry").agg(
            count("*").alias("copies"), F.min("offset").alias("first_offset")
        )
        joined = self.queues.join(usage_stats, "entry", "left").fillna(0, ["copies"])
        sampled_words = (col("copies") * col("size")).alias("taken")
        doc_id = col("document.id").alias(self.id_col)
        return joined.select(
            doc_id,
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "copies",
            "first_offset",
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents with all their columns in mix order, one row per occurrence."""
        return (
            self.schedule.join(
                deduplicate_by_document_key(self.docs, self.key), "document"
            )
            .orderBy("offset")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of ``budget_ratio`` times the word count of ``docs``, allocated to the sources by weight.

    Each target is capped at ``max_repeats`` times the source's size, and the excess goes to the other sources.
    Documents are never split, so each source ends up less than one document from its target. The mix is deterministic
    for a given seed.

    Null is a separate source that sorts last, and sources without a weight are not sampled. Null texts and texts with
    no words have size 0 and are never sampled. Ids may be null or duplicated; each row is queued independently.
    """
    key = document_key(id_col, text_col, source_col)
    doc_sizes = stored(
        docs.select(key, col(source_col), word_count(text_col)).toDF(
            "document", "source", "size"
        )
    )
    sources = stored(
        _with_weights(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
        )
    )
    budget = budget_ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = sources.withColumn("target", _target(sources, budget, max_repeats))

    size, source_offset = col("size"), col("sent")
    shuffled = aggregate_preceding(
        doc_sizes,
        ["source"],
        [xxhash64(lit(seed), "document"), "document"],
        size,
        SUM,
        "before",
    )
    queues = lookup(
        shuffled.fillna(0, ["before"]), targets, ["source"], nulls_equal=True
    )
    queues = stored(queues.withColumn("entry", monotonically_increasing_id()))

    epoch_offsets = array(
        *(col("before") + col("source_size") * epoch for epoch in range(max_repeats))
    )
    candidates = queues.withColumn("sent", explode(epoch_offsets)).filter(
        (size > 0) & (source_offset < col("target"))
    )
    candidates = candidates.select(
        "entry",
        "document",
        "source",
        "size",
        ((source_offset + size) / col("target")).alias("finish"),
    )
    schedule = aggregate_preceding(
        candidates, [], ["finish", "source"], size, SUM, "offset"
    ).fillna(0, ["offset"])
    return MixPlan(
        docs, key, id_col, queues, schedule.filter(col("offset") + size <= budget)
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = _NAMED_WEIGHTS.literal(sources.sparkSession, list(weights.items()))
        return lookup(sources, weights_df, ["source"], nulls_equal=True).fillna(
            0, ["weight"]
        )
    numbered = add_global_row_number(
        sources, [asc_nulls_last("source")], "weight", start=0
    )
    return numbered.withColumn(
        "weight",
        lit([float(weight) for weight in weights])[col("weight") % len(weights)],
    )


def _target(sources: DataFrame, budget: float, max_repeats: int) -> Column:
    """Compute source targets by water-filling: raise words per unit weight until the capped targets fill the budget."""
    weight = col("weight")
    cap = col("source_size").cast("double") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return least(weight * words_per_weight, cap)
        words_per_weight = next_words_per_weight
