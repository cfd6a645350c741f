"""Scratch storage for intermediate results that must survive executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local_mode, temporary_settings
from tallyhouse.storage.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Without this, adaptive query execution cannot split or coalesce the partitions of a cached plan.
_ADAPTIVE_CACHE = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tallyhouse-")
    if not checkpoint_dir or urlparse(root).path not in checkpoint_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in scratch storage.

    This is more expensive to write than ``checkpoint``, but worthwhile when readers benefit from
    column pruning, predicate pushdown or accurate size statistics for join planning.
    """
    return materialize(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def staged_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Stage ``rows`` for the actions in a ``with`` block, then delete the staging directory."""
    staging_dir = new_scratch_path(rows.sparkSession, label)
    staged_df = materialize(rows, staging_dir)
    try:
        yield staged_df
    finally:
        SharedPath(rows.sparkSession, staging_dir).remove()


def materialize(rows: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``rows`` as a Parquet table, overwriting if ``replace`` is set, and read it back."""
    if replace:
        SharedPath(rows.sparkSession, path).check_replaceable()
    rows.write.parquet(path, "overwrite" if replace else "error")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    with temporary_settings(rows.sparkSession, _ADAPTIVE_CACHE):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
