"""Test helpers for measuring shuffle write size."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import shake_128

from pyspark.sql import SparkSession


def incompressible_text(seed: object, size: int) -> str:
    """Generate pseudorandom text that resists shuffle compression."""
    return shake_128(str(seed).encode()).hexdigest(size // 2)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    def get_total_shuffle_write() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    action()
    return get_total_shuffle_write() - bytes_before
