"""Durable outputs: labelled result tables, outcome routing, day-partitioned ingest.

Results are written as Parquet folders.  Reruns replace what they wrote:
whole folders for results, only the touched days for the partitioned
clickstream table (dynamic partition overwrite), so a rerun never
duplicates rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import utc_day


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a local session names none, the warehouse folder hosts one and
    Spark's checkpoint folder is set to it.  On a cluster it must be set."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder: the SparkContext's, or
    the shared checkpoint folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str = "steps") -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor repeats no earlier
    work.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_results(result: DataFrame, path: str, label: str | None = None) -> None:
    """Write a result as Parquet, with a ``label`` column when given; a rerun
    replaces the folder's content."""
    out = result if label is None else result.withColumn("label", F.lit(label))
    out.write.mode("overwrite").parquet(path)


def split_outcomes(result: DataFrame, path: str, column: str = "outcome") -> None:
    """Route a result to one sub-folder per value of ``column`` in a single
    pass over the input (a partitioned write)."""
    result.write.mode("overwrite").partitionBy(column).parquet(path)


def read_split(spark: SparkSession, path: str, schema: T.StructType, column: str = "outcome") -> DataFrame:
    """Read routed outputs back, the routing value taken from the folder names."""
    full = T.StructType([f for f in schema.fields if f.name != column] + [T.StructField(column, T.StringType())])
    return spark.read.schema(full).option("basePath", path).parquet(path)


def with_utc_day(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumn("day", utc_day(ts))


def ingest_partitioned_by_day(df: DataFrame, path: str) -> None:
    """Write every row to a Parquet table partitioned by the UTC day of
    ``ts``; a rerun overwrites exactly the days it contains.

    Input splits cover contiguous stretches of the log, so each task writes
    to the few days it holds; a busy day is written by many tasks in
    parallel rather than funnelled through one."""
    (
        with_utc_day(df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_day_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a day-partitioned table with its declared schema plus ``day``."""
    full = T.StructType(list(schema.fields) + [T.StructField("day", T.DateType())])
    return spark.read.schema(full).option("basePath", path).parquet(path)
