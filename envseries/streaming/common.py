"""Helpers shared by the streaming jobs: reading landed files, running to the end, write-once epoch outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def landed_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet rows that land in the folder ``path``, as a stream; ``path`` may also be a single file.

    Spark splits large files over tasks, so one file's rows are shared out like those of many.
    Steps over a batch each read its files: a copy in memory would be many times their size,
    and as large in one task as its part of a file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jvm = _fs(spark, path)
    if fs.getFileStatus(jvm.org.apache.hadoop.fs.Path(path)).isFile():
        path, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name).option("recursiveFileLookup", "true")
    return reader.parquet(path)


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_epochs(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed output folder of each epoch under ``root`` (one per epoch)."""
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(base):
        return {}
    found: dict[int, str] = {}
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if not name.startswith("e") or "-" not in name:
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            continue
        epoch = int(name[1:name.index("-")])
        path = st.getPath().toString()
        if epoch not in found or path < found[epoch]:
            found[epoch] = path
    return found


def write_epoch_once(df: DataFrame, root: str, epoch: int) -> str:
    """Write ``df`` as the output of ``epoch`` unless a committed output already exists.

    A replayed epoch (after a restart) reuses the first committed output, and
    an attempt that died before committing is ignored, so nothing is deleted.
    """
    spark = df.sparkSession
    done = committed_epochs(spark, root)
    if epoch in done:
        return done[epoch]
    path = f"{root.rstrip('/')}/e{epoch:012d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_epochs(spark: SparkSession, root: str, schema, below: int | None = None) -> DataFrame:
    """Union of the committed epoch outputs, optionally only those of epochs before ``below``."""
    paths = [p for e, p in sorted(committed_epochs(spark, root).items()) if below is None or e < below]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
