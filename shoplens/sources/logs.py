"""Typed readers for the six e-commerce logs.

Every log has a fixed, positional schema with an epoch column.  A reader
applies the declared schema, fails when a column cannot be read as its
declared type, and replaces the raw epoch with an event-time column ``ts``
(``TimestampType``, an instant, so results do not depend on the session
time zone).

Two physical layouts are supported for each log:

* Parquet tables (one file or a folder of files), the usual landing format;
* comma-separated text with no header and no quoting, the format the
  producers write.

Both batch (``spark.read``) and streaming (``spark.readStream``) forms exist.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import with_event_time


@dataclass(frozen=True)
class LogSpec:
    """Declared layout of one log: its columns in file order and its epoch unit."""

    name: str
    schema: T.StructType
    epoch_col: str
    epoch_unit: str  # "s" or "ms"

    @property
    def value_cols(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name != self.epoch_col]

    def event_time(self) -> Column:
        """The event-time expression for this log's epoch column."""
        raw = F.col(self.epoch_col)
        return F.timestamp_millis(raw) if self.epoch_unit == "ms" else F.timestamp_seconds(raw)


_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
          "TIMESTAMP": T.TimestampType(), "DATE": T.DateType(), "BOOLEAN": T.BooleanType()}


def schema_of(columns: str) -> T.StructType:
    """A schema from "name TYPE, ..." text with the simple types used here."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()], True))
    return T.StructType(fields)


BEHAVIOR_LOG = LogSpec(
    "user_behavior",
    schema_of("user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, epoch_s BIGINT"),
    "epoch_s",
    "s",
)
MARKETING_LOG = LogSpec(
    "marketing_events",
    schema_of("user_id STRING, behavior STRING, channel STRING, epoch_ms BIGINT"),
    "epoch_ms",
    "ms",
)
AD_CLICK_LOG = LogSpec(
    "ad_clicks",
    schema_of("user_id BIGINT, ad_id BIGINT, province STRING, city STRING, epoch_s BIGINT"),
    "epoch_s",
    "s",
)
LOGIN_LOG = LogSpec(
    "login_events",
    schema_of("user_id BIGINT, ip STRING, event_type STRING, epoch_s BIGINT"),
    "epoch_s",
    "s",
)
ORDER_LOG = LogSpec(
    "order_events",
    schema_of("order_id BIGINT, event_type STRING, tx_id STRING, epoch_s BIGINT"),
    "epoch_s",
    "s",
)
RECEIPT_LOG = LogSpec(
    "receipts",
    schema_of("tx_id STRING, pay_channel STRING, epoch_s BIGINT"),
    "epoch_s",
    "s",
)

ALL_LOGS = (BEHAVIOR_LOG, MARKETING_LOG, AD_CLICK_LOG, LOGIN_LOG, ORDER_LOG, RECEIPT_LOG)

# Physical types a declared column may be read from without loss.
_READABLE_AS = {
    T.LongType(): (T.LongType(), T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.StringType(): (T.StringType(),),
}


class SchemaMismatch(ValueError):
    """The input's columns cannot be read as the declared types."""


def check_parquet_schema(spark: SparkSession, spec: LogSpec, path: str) -> None:
    """Fail early when a Parquet input lacks a declared column or stores it as
    a type that cannot be read as the declared one.  Reads footers only."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in spec.schema.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{spec.name}: column {field.name!r} is missing from {path}")
        if found[field.name] not in _READABLE_AS.get(field.dataType, (field.dataType,)):
            raise SchemaMismatch(
                f"{spec.name}: column {field.name!r} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def typed(spec: LogSpec, raw: DataFrame) -> DataFrame:
    """Project a raw log (declared columns) to its typed form with ``ts``."""
    return with_event_time(raw, spec.epoch_col, spec.epoch_unit).select(*spec.value_cols, "ts")


def read_log(spark: SparkSession, spec: LogSpec, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch scan of one log with its declared schema and event time."""
    if fmt == "parquet":
        check_parquet_schema(spark, spec, path)
        raw = spark.read.schema(spec.schema).parquet(path)
    elif fmt == "csv":
        raw = (
            spark.read.schema(spec.schema)
            .option("header", False)
            .option("quote", "")
            .option("mode", "FAILFAST")
            .csv(path)
        )
        # Spark parses only the columns a query uses; using them all here makes a bad value fail every query
        raw = raw.where(F.hash(*spec.schema.names) >= F.lit(-(2**31)))
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return typed(spec, raw)


def read_log_stream(
    spark: SparkSession,
    spec: LogSpec,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming scan of a folder that receives files of one log."""
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        raw = reader.parquet(path)
    elif fmt == "csv":
        raw = reader.option("header", False).option("quote", "").option("mode", "FAILFAST").csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return typed(spec, raw)


def table_path(data_dir: str, spec: LogSpec) -> str:
    """Location of a log's Parquet file inside a data folder."""
    return f"{data_dir.rstrip('/')}/{spec.name}.parquet"


def from_folder(read: Callable[..., DataFrame], spark: SparkSession, data_dir: str, spec: LogSpec) -> DataFrame:
    """A log of a data folder by its reader, from ``<name>.parquet`` or, where there is none, ``<name>.csv``."""
    try:
        return read(spark, table_path(data_dir, spec))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read(spark, f"{data_dir.rstrip('/')}/{spec.name}.csv", "csv")


def read_behavior_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Clickstream: user_id, item_id, category_id, behavior, ts."""
    return read_log(spark, BEHAVIOR_LOG, path, fmt)


def read_marketing_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """App marketing log: user_id, behavior, channel, ts (milliseconds kept)."""
    return read_log(spark, MARKETING_LOG, path, fmt)


def read_ad_click_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Ad click log: user_id, ad_id, province, city, ts."""
    return read_log(spark, AD_CLICK_LOG, path, fmt)


def read_login_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Sign-in log: user_id, ip, event_type, ts."""
    return read_log(spark, LOGIN_LOG, path, fmt)


def read_order_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Order log: order_id, event_type, tx_id (empty text becomes NULL), ts."""
    df = read_log(spark, ORDER_LOG, path, fmt)
    return df.withColumn("tx_id", F.when(F.col("tx_id") != "", F.col("tx_id")))


def read_receipt_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Payment provider receipts: tx_id, pay_channel, ts."""
    return read_log(spark, RECEIPT_LOG, path, fmt)
