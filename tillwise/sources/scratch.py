"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A result that is read several times is written once as Parquet. Unlike a cache, this survives
executor loss, allows column pruning on later reads and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.filesystem import get_fs_and_path

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = f"{_shared_root(spark).rstrip('/')}/tillwise-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return folder


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, by default in the same session."""
    spark = spark or rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark)
    with short_lived_scratch(spark):
        df = compute()
        df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    A long-running stream would otherwise accumulate the intermediate tables of every batch.
    """
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            fs, hadoop_path = get_fs_and_path(spark, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    # In local mode every task can access a temporary folder. It is deleted on application exit.
    root = Path(tempfile.mkdtemp(prefix="tillwise-")).as_uri()
    fs, hadoop_path = get_fs_and_path(spark, root)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()
