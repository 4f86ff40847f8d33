"""Intermediate results, materialized in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import run_concurrently
from rollcall.sources.files import PARQUET_OPTIONS, FileSystem, TemporaryFolder

_scoped_temp_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/rollcall"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory for persistent output."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to shared storage and read them back with ``spark``, which defaults to their own session.

    This truncates the lineage like a checkpoint. The Parquet copy also gives downstream plans accurate size statistics,
    column pruning and predicate pushdown. Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    spark = spark or rows.sparkSession
    parent = f"{get_checkpoint_dir(spark)}/intermediate"
    folder = FileSystem(spark, parent).temporary_folder(parent)
    if (temp_folders := _scoped_temp_folders.get()) is not None:
        temp_folders.append(folder)
    rows.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(
        f"{folder.path}/rows"
    )
    return spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the folders that ``materialize`` created inside the block. Also works as a decorator."""
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.discard()
