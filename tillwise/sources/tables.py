"""Read the input tables of a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillwise.schemas import SCHEMAS
from tillwise.session import get_shuffle_partitions

# Target on-disk bytes per task: the smaller applies until there is one task per core, then the
# larger. The same rows take tens of times more space in an in-memory hash table.
SMALL_TASK_BYTES = 1 << 20
LARGE_TASK_BYTES = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the given order."""
    return [read_table(spark, folder, name) for name in names]


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size from plan statistics, ignoring sources of unknown size."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < 2**63 - 1)


def estimate_num_partitions(*tables: DataFrame) -> int:
    """Return a partition count that scales with input size, so each partition fits in memory."""
    spark = tables[0].sparkSession
    sizes = [estimate_input_bytes(table) for table in tables]
    parallelism = min(
        math.ceil(sum(sizes) / SMALL_TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    min_partitions = parallelism if all(sizes) else get_shuffle_partitions(spark)
    return max(min_partitions, math.ceil(sum(sizes) / LARGE_TASK_BYTES))


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that processes every new file regardless of its age.

    By default, Spark skips files that are more than a week older than the latest file.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one table as a stream that processes each of its files once."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    # A glob pattern can match a single file, whereas a literal path would have to be a folder.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted parameters, without a Spark job."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
