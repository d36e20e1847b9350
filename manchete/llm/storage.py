"""Tables an operator writes between its steps, and the session settings its tasks rely on."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import dataset, fs
from pyspark.sql import DataFrame, SparkSession

from manchete.session import new_work_dir

#: Rows handed to a Python task at once; with long documents a larger batch would not fit its memory.
ROWS_PER_BATCH = 512


def prepare(spark: SparkSession, rows: int = ROWS_PER_BATCH) -> SparkSession:
    """Keep the batches sent to Python tasks small, however long the documents are."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    return spark


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    The written table cuts the lineage: later steps reread files that every executor
    reaches instead of repeating the work when an executor is lost.
    """
    folder = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def store_for_tasks(df: DataFrame, label: str) -> str:
    """Write a table that every task reads on its own, and return its folder."""
    folder = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return folder


def read_in_task(folder: str, rows: int) -> Iterator[pa.Table]:
    """The table stored in ``folder``, about so many rows at a time; a task holds no more of it."""
    source, root = fs.FileSystem.from_uri(folder)
    held: list[pa.RecordBatch] = []
    for batch in dataset.dataset(root, filesystem=source, format="parquet").to_batches(batch_size=rows):
        held += [batch] if batch.num_rows else []
        if sum(x.num_rows for x in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which users size for their data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
