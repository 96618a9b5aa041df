"""Stored tables on partitioned Parquet: creation, layout, schema evolution, staging.

A stored table is a folder of numbered versions.  A version holds Parquet files
partitioned by a date column derived from the merge key, with rows ordered by
the cluster columns inside each file, and a small ``_layout`` folder (ignored
by Parquet readers, as its name starts with ``_``) that records the partition
and cluster columns.  The layout is written last, so the newest version that has
one is the table; a version whose writer was stopped never counts.  Merges
keep their files and the list of current partitions inside the current version
(``operators.upsert``).  One job at a time may write a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envseries.functions.calendar import parse_iso_utc, utc_date
from envseries.operators.upsert import child_dirs, partition_folders, path_exists, read_folders, write_layout

_LAYOUT = "_layout"
_VERSION = "version-"
_BATCH = "batch-"


def partition_expr(date_col: str, grain: str) -> Column:
    """Partition value of a row: its date (``day``) or first day of its month (``month``)."""
    if grain == "day":
        return F.col(date_col)
    if grain == "month":
        return F.trunc(F.col(date_col), "month")
    raise ValueError(f"unknown partition grain {grain!r}")


def partition_column(date_col: str, grain: str) -> str:
    """Name of the partition column derived from ``date_col`` at ``grain``."""
    return f"{date_col}_{grain}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the table's newest complete version; none if the table was never fully written."""
    for name in sorted(child_dirs(spark, path), reverse=True):
        folder = f"{path.rstrip('/')}/{name}"
        if name.startswith(_VERSION) and path_exists(spark, f"{folder}/{_LAYOUT}/_SUCCESS"):
            return folder
    return None


def read_layout(spark: SparkSession, version: str) -> dict | None:
    """Partition and cluster columns of one version of a table."""
    marker = f"{version}/{_LAYOUT}"
    if not path_exists(spark, f"{marker}/_SUCCESS"):
        return None
    row = spark.read.json(marker).first()
    return None if row is None else {"partition": row["partition"], "cluster": list(row["cluster"])}


def _write_marker(spark: SparkSession, path: str, partition_col: str, cluster: Sequence[str]) -> None:
    schema = T.StructType([T.StructField("partition", T.StringType()),
                           T.StructField("cluster", T.ArrayType(T.StringType()))])
    spark.createDataFrame([(partition_col, list(cluster))], schema).coalesce(1).write.mode("errorifexists").json(
        f"{path.rstrip('/')}/{_LAYOUT}")


def write_partitioned(df: DataFrame, path: str, partition_col: str, partition_value: Column,
                      cluster: Sequence[str]) -> str:
    """Create the table at ``path`` partitioned by ``partition_col`` and ordered by ``cluster``.

    ``partition_value`` derives each row's partition from its columns.  ``df``
    gives the first rows of a table that does not exist yet.  An existing table
    keeps its own rows: with this layout it is reused as it is, with another
    one its rows are written to a new version.  Returns the version to use.
    """
    spark = df.sparkSession
    cluster = list(cluster)
    current = current_version(spark, path)
    if current:
        if read_layout(spark, current) == {"partition": partition_col, "cluster": cluster}:
            return current
        df = read_partitioned(spark, current, df.schema)
    numbers = [int(n.split("-")[1]) for n in child_dirs(spark, path) if n.startswith(_VERSION)]
    version = f"{path.rstrip('/')}/{_VERSION}{max(numbers, default=0) + 1:06d}-{uuid.uuid4().hex[:8]}"
    write_layout(df.withColumn(partition_col, partition_value), version, partition_col, cluster, "errorifexists")
    _write_marker(spark, version, partition_col, cluster)
    return version


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored rows of a partitioned table, without its partition column; none if it is still empty."""
    return read_folders(spark, partition_folders(spark, path).values(), schema)


def schema_differences(existing: T.StructType, expected: T.StructType) -> list[tuple[str, str]]:
    """Compare two schemas field by field.

    Returns ``(name, status)`` pairs: ``missing`` for an expected field the
    table lacks, ``extra`` for a table field not expected (kept), and
    ``conflict`` for a shared field whose type or required mode differs.
    """
    have = {f.name: f for f in existing.fields}
    want = {f.name: f for f in expected.fields}
    out = []
    for name, f in want.items():
        if name not in have:
            out.append((name, "missing"))
        elif have[name].dataType != f.dataType or (have[name].nullable and not f.nullable):
            out.append((name, "conflict"))
    out += [(name, "extra") for name in have if name not in want]
    return out


class SchemaConflictError(ValueError):
    """A shared column differs in type or mode."""


def evolve_schema(df: DataFrame, expected: T.StructType, check_mode: bool = False) -> DataFrame:
    """Add the expected columns the table lacks (as NULL), keep extra ones, fail on a conflict.

    Parquet does not record required columns, so modes are compared only with
    ``check_mode``.
    """
    diffs = schema_differences(df.schema, expected)
    conflicts = [n for n, s in diffs if s == "conflict" and (check_mode or _type_conflict(df.schema, expected, n))]
    if conflicts:
        raise SchemaConflictError(f"columns differ in type or mode: {conflicts}")
    missing = {f.name: f.dataType for f in expected.fields if f.name in {n for n, s in diffs if s == "missing"}}
    return df.select("*", *[F.lit(None).cast(t).alias(n) for n, t in missing.items()])


def _type_conflict(existing: T.StructType, expected: T.StructType, name: str) -> bool:
    return existing[name].dataType != expected[name].dataType


def stage_ndjson(df: DataFrame, staging_root: str) -> str:
    """Write a load batch as UTF-8 newline-delimited JSON with NULL fields kept.

    Each call writes a new numbered folder under ``staging_root`` and returns it.  The newest complete
    one is the staged batch (``current_batch``), so it replaces earlier ones and nothing is deleted.
    """
    root = staging_root.rstrip("/")
    numbers = [int(c.split("-")[1]) for c in child_dirs(df.sparkSession, root) if c.startswith(_BATCH)]
    version = f"{root}/{_BATCH}{max(numbers, default=0) + 1:06d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(version)
    return version


def current_batch(spark: SparkSession, staging_root: str) -> str | None:
    """The folder of the newest batch that was staged to the end; none if there is none."""
    root = staging_root.rstrip("/")
    batches = sorted((c for c in child_dirs(spark, root) if c.startswith(_BATCH)), reverse=True)
    return next((f"{root}/{c}" for c in batches if path_exists(spark, f"{root}/{c}/_SUCCESS")), None)


def read_staged(spark: SparkSession, version: str, expected: T.StructType) -> DataFrame:
    """Read a staged batch back with an inferred schema, columns in the written order.

    An empty batch has no fields to infer, so it gets the expected types.
    """
    inferred = spark.read.option("encoding", "UTF-8").json(version)
    if not inferred.columns:
        return spark.createDataFrame([], expected)
    return inferred.select(*expected.names)


def pm25_cast_rename(staging: DataFrame) -> DataFrame:
    """PascalCase staging columns to stored names and types; rows without a readable time are dropped."""
    return staging.select(
        F.col("SensorId").cast("long").alias("sensor_id"),
        F.col("LocationId").cast("long").alias("location_id"),
        F.col("LocationName").cast("string").alias("location_name"),
        F.col("Lat").cast("double").alias("latitude"),
        F.col("Lon").cast("double").alias("longitude"),
        F.col("Value").cast("double").alias("value"),
        F.col("Unit").cast("string").alias("unit"),
        parse_iso_utc(F.col("DateTimeUTC").cast("string")).alias("datetime_utc"),
    ).filter(F.col("datetime_utc").isNotNull())


def staged_utc_dates(staging: DataFrame) -> DataFrame:
    """Each distinct non-NULL staged time text with its timestamp and UTC date."""
    t = staging.select("DateTimeUTC").filter(F.col("DateTimeUTC").isNotNull()).distinct()
    return t.withColumn("ts", parse_iso_utc("DateTimeUTC")).withColumn("utc_date", utc_date("ts"))


def to_staging_layout(rows: DataFrame, session_zone: str) -> DataFrame:
    """Stored-layout PM2.5 rows as PascalCase staging records, times as ISO text in UTC."""
    text = F.concat(
        F.date_format(F.to_utc_timestamp("datetime_utc", session_zone), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))
    return rows.select(
        F.col("sensor_id").alias("SensorId"), F.col("location_id").alias("LocationId"),
        F.col("location_name").alias("LocationName"), F.col("latitude").alias("Lat"),
        F.col("longitude").alias("Lon"), F.col("value").alias("Value"), F.col("unit").alias("Unit"),
        text.alias("DateTimeUTC"))
