"""Materialize a long job's intermediate results in the shared checkpoint directory to limit the cost of executor loss."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from rollcall.scratch import materialize, scratch_scope
from rollcall.session import apply_runtime_settings

P = ParamSpec("P")

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_text_session(spark: SparkSession) -> SparkSession:
    """Apply the library's runtime settings and limit the Arrow batch size, unless already configured on the cluster."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")
    return apply_runtime_settings(spark)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and immediately clean up the upstream shuffle files, which are never read again."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_FREE_SHUFFLE_FILES)
    conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_FREE_SHUFFLE_FILES, previous_value)


def stored_result(func: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and clean up its intermediate tables."""

    @wraps(func)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(stored, func(*args, **kwargs))

    return wrapper
