"""Logistic regression over low-cardinality categorical features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    create_map,
    exp,
    lit,
    sort_array,
    try_element_at,
)

from rollcall.operators.joins import union_by_name
from rollcall.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class Classifier:
    """A fitted logistic regression model with an ``intercept`` and a log-odds weight per feature value."""

    intercept: float
    weights: Mapping[str, Mapping[str, float]]

    def probability(self) -> Column:
        """Return the predicted probability from the feature columns. Null and unseen values have zero weight."""
        log_odds = lit(self.intercept)
        for name, weights in self.weights.items():
            weight_map = create_map(
                *(lit(item) for entry in weights.items() for item in entry)
            )
            log_odds += coalesce(
                try_element_at(weight_map, col(name).cast("string")), lit(0.0)
            )
        return 1 / (1 + exp(-log_odds))


@scratch_scope()
def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: str
) -> Classifier:
    """Fit a logistic regression that predicts the boolean ``label`` from boolean or string ``features``.

    Examples are first aggregated into counts per combination of values, so the optimizer's input size depends on
    feature cardinality rather than data volume. The counts are sorted so that reruns produce the same model. One
    example per class with all-null features is added to keep the fit well defined when training data is scarce.
    """
    string_features = [col(name).cast("string") for name in features]
    counts = (
        examples.select(*string_features, col(label).cast("bigint").alias("label"))
        .groupBy(*features, "label")
        .count()
    )
    prior = examples.sparkSession.range(2).select(
        col("id").alias("label"), lit(1).alias("count")
    )
    counts = materialize(
        union_by_name([counts, prior])
        .repartition(1)
        .sortWithinPartitions(*counts.columns)
    )
    distinct_values = counts.agg(
        *(sort_array(collect_set(name)).alias(name) for name in features)
    ).first()
    levels = [(name, value) for name in features for value in distinct_values[name]]
    if not levels:
        return Classifier(0.0, {})

    one_hot = array_to_vector(
        array(*(col(name).eqNullSafe(value).cast("double") for name, value in levels))
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=50, tol=1e-5
    )
    model = regression.fit(counts.select("label", "count", one_hot.alias("features")))
    weights: dict[str, dict[str, float]] = {}
    for (name, value), weight in zip(
        levels, model.coefficients.toArray().tolist(), strict=True
    ):
        weights.setdefault(name, {})[value] = weight
    return Classifier(model.intercept, weights)
