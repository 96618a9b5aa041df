"""Merge a batch into a stored table on a key, on plain partitioned Parquet.

A merge is ``target`` minus the rows whose key is in the batch, plus the
batch.  Only the partitions that hold batch keys are read, and their new files
go to a folder of the merge.  The last step writes the list of every
partition's current folder; readers take the newest complete list.  So a merge
that stops at any point leaves the table as it was, readers see all of a merge
or nothing, and earlier files stay for those who still read them.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envseries.operators.latest import top_per_key
from envseries.session import stored


#: The folder value that Spark gives rows without a partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: What a task writes, and the number of tasks that Spark's driver still handles well.
TASK_BYTES, MOST_TASKS = 128 << 20, 100_000
#: Folders of merges; Parquet readers of the table's own folder pass over them.
MERGE, FILES = "_merge-", "_files"


class DuplicateKeyError(ValueError):
    """The batch holds a key more than once and no order says which row wins."""


def one_per_key(batch: DataFrame, keys: Sequence[str], order: Sequence[Column] | None) -> DataFrame:
    """Reduce the batch to one row per key by ``order``, or fail on a repeated key.

    A row with a NULL key part has no key: with ``order`` all different ones stay.
    """
    keys = list(keys)
    if order is None:
        dup = batch.groupBy(*keys).count().filter("count > 1").limit(1).count()
        if dup:
            raise DuplicateKeyError(f"batch repeats a key of {keys}")
        return batch
    full = top_per_key(batch.filter(~null_in(keys)), keys, order, columns=batch.columns).select(*batch.columns)
    return full.unionByName(batch.filter(null_in(keys)).distinct())


def null_in(keys: Sequence[str]) -> Column:
    """Whether any part of a row's key is NULL."""
    return functools.reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def merge_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str], null_keys: bool = True) -> DataFrame:
    """Stored rows whose key is not in the batch, then the batch rows.

    Every stored copy of a batch key is replaced.  A row with a NULL key part
    matches no key: stored ones stay with their repeats, and one of the batch
    is added unless the table holds an exact copy, so merging the same batch
    again changes nothing.  Columns follow ``target``.  With ``null_keys``
    false the batch is known to hold no such row, and the target is joined once.
    """
    keys, cols = list(keys), list(target.columns)
    batch = batch.select(*cols)
    kept = target.join(batch.select(*keys).dropna().distinct(), keys, "left_anti").select(*cols)
    if not null_keys:
        return kept.unionByName(batch)
    loose = null_in(keys)
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"_b.{c}").eqNullSafe(F.col(f"_t.{c}"))
    new = batch.filter(loose).distinct().alias("_b").join(target.filter(loose).alias("_t"), same, "left_anti")
    return kept.unionByName(batch.filter(~loose)).unionByName(new.select(*cols))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def write_layout(df: DataFrame, path: str, partition_col: str, cluster: Sequence[str], mode: str,
                 dynamic: bool = False) -> None:
    """Write partitioned by ``partition_col`` with files ordered by ``cluster``.

    Range partitioning on (partition, cluster...) splits a large partition over
    several tasks by sampled boundaries.  There is a task for each ``TASK_BYTES``
    that Spark expects of ``df``, and at least the session's number of shuffle
    partitions, so that many small partitions are written side by side.  Spark
    expects far too much of joined rows, so those should be ``stored`` before.
    """
    order = [partition_col, *cluster]
    expected = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(MOST_TASKS, -(-expected // TASK_BYTES)))
    writer = (
        df.repartitionByRange(tasks, *order)
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .partitionBy(partition_col)
    )
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def child_dirs(spark: SparkSession, path: str) -> set[str]:
    """Names of the folders directly under ``path``, from one listing."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return set()
    return {st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()}


def partition_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder that holds each partition's current files, by the partition's name."""
    root = path.rstrip("/")
    children = child_dirs(spark, root)
    for merge in sorted((c for c in children if c.startswith(MERGE)), reverse=True):
        if path_exists(spark, f"{root}/{merge}/{FILES}/_SUCCESS"):
            listed = spark.read.schema("name string, folder string").json(f"{root}/{merge}/{FILES}").collect()
            return {r["name"]: f"{root}/{r['folder']}" for r in listed}
    return {c: f"{root}/{c}" for c in children if "=" in c}


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame whose size Spark knows, so that a write sized by what it expects stays small."""
    return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))


def read_folders(spark: SparkSession, folders: Iterable[str], schema) -> DataFrame:
    """The rows of some partitions, without a partition column; ``schema`` None takes that of the files."""
    folders = sorted(folders)
    if not folders:
        return no_rows(spark, schema)
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(*folders)


def partition_names(partition_col: str, values: Iterable) -> list[str]:
    """The names of the partitions that hold these values."""
    return [f"{partition_col}={NULL_PARTITION if v is None else v}" for v in values]


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, partition_col: str, partition_expr: Column,
                       cluster: Sequence[str]) -> None:
    """Make ``rows`` the whole content of the partitions they belong to, in one step; other partitions stay."""
    root, current = path.rstrip("/"), partition_folders(spark, path)
    numbers = [int(c.split("-")[1]) for c in child_dirs(spark, root) if c.startswith(MERGE)]
    merge = f"{MERGE}{max(numbers, default=0) + 1:06d}-{uuid.uuid4().hex[:8]}"
    write_layout(rows.withColumn(partition_col, partition_expr), f"{root}/{merge}", partition_col, cluster, "errorifexists")
    files = {n: f[len(root) + 1:] for n, f in current.items()} | {n: f"{merge}/{n}" for n in child_dirs(spark, f"{root}/{merge}")}
    spark.createDataFrame(sorted(files.items()), "name string, folder string").coalesce(1).write.json(f"{root}/{merge}/{FILES}")


def upsert_table(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                 partition_col: str, partition_expr: Column, cluster: Sequence[str],
                 columns: Sequence[str]) -> int:
    """Merge ``batch`` into the partitioned table at ``path``; return the partitions rewritten.

    ``partition_expr`` derives the partition value from a row, in a column of
    its own; a key always maps to one partition, so rows never move between
    partitions.  An empty batch touches nothing.  The batch is computed once
    and saved before the merge.  One merge at a time may run on a table.
    """
    keys, columns = list(keys), list(columns)
    staged_batch = stored(batch.select(*columns).withColumn(partition_col, partition_expr), "batch")
    touched = staged_batch.groupBy(partition_col).agg(F.bool_or(null_in(keys)).alias("null_keys")).collect()
    if not touched:
        return 0
    current, batch_rows = partition_folders(spark, path), staged_batch.select(*columns)
    names = partition_names(partition_col, [r[0] for r in touched])
    target = read_folders(spark, [current[n] for n in names if n in current], batch_rows.schema)
    merged = merge_rows(target, batch_rows, keys, null_keys=any(r["null_keys"] for r in touched))
    replace_partitions(spark, path, merged, partition_col, partition_expr, cluster)
    return len(touched)
