"""Session helpers: where jobs may write, and how tables are found."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only when that setting is
    absent (a local session) is a fresh temporary folder taken and set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="envseries-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path under the work root that no earlier run used."""
    return posixpath.join(work_root(spark), f"{name}-{uuid.uuid4().hex}")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored or landed table from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def use_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC, as every feed states its times in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so later steps start from files."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps start from the files, whoever ran the tasks, and Spark knows the table's true size
    when it picks a join or the number of tasks for a write.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows are shared out so that a task gets about so many bytes of their files, which hold a row in a few bytes.
SHARE_BYTES, MOST_SHARES = 8 << 20, 100_000
#: Spark gives tables of unknown size a greater one.
UNKNOWN_BYTES = 1 << 50


def shares(table: DataFrame) -> int:
    """The number of tasks among which to share the rows of a stored table, so that memory for a task doesn't grow with it."""
    size, least = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())), int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return least if size > UNKNOWN_BYTES else max(least, min(MOST_SHARES, -(-size // SHARE_BYTES)))
