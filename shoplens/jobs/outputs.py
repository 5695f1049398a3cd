"""Jobs that persist results: labelled warnings and the day-partitioned clickstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import ads, cleaning
from ..sources import sinks
from ..sources.logs import schema_of
from .ads import CLICK_CAP_WARNINGS_SQL, WARNINGS_LABEL, ad_click_log
from .traffic import behavior_log

WARNING_SCHEMA = schema_of(
    "user_id bigint, day date, ad_id bigint, ts timestamp, msg string, label string"
)
BEHAVIOR_TABLE_SCHEMA = schema_of(
    "user_id bigint, item_id bigint, category_id int, behavior string, ts timestamp"
)


def write_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write click-cap warnings labelled 'black list' to a folder (replacing
    any earlier content) and return the folder read back."""
    path = out_dir or sinks.fresh_dir(spark, "write_results")
    warnings = ads.click_cap_warnings(ad_click_log(spark, data_dir))
    sinks.write_results(warnings, path, WARNINGS_LABEL)
    return spark.read.schema(WARNING_SCHEMA).parquet(path)


def behavior_log_ingest(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the clickstream into a Parquet table partitioned by UTC day and
    return the table read back; rerunning replaces the days it touches."""
    path = table_dir or sinks.fresh_dir(spark, "behavior_by_day")
    sinks.ingest_partitioned_by_day(behavior_log(spark, data_dir), path)
    return sinks.read_day_table(spark, path, BEHAVIOR_TABLE_SCHEMA)


def clean_behavior_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clickstream cleaned (``clean``) and its unusable rows
    (``quarantine``) as two tables of a folder and return the clean one."""
    path = out_dir or sinks.fresh_dir(spark, "clean_behavior_log")
    clean, unusable = cleaning.clean_behavior_log(behavior_log(spark, data_dir))
    sinks.write_results(unusable, f"{path}/quarantine")
    sinks.write_results(clean, f"{path}/clean")
    return spark.read.schema(BEHAVIOR_TABLE_SCHEMA).parquet(f"{path}/clean")


CLEAN_BEHAVIOR_LOG_SQL = """
WITH known AS (SELECT item_id, min(category_id) AS category_id FROM user_behavior GROUP BY item_id)
SELECT DISTINCT u.user_id, u.item_id, coalesce(u.category_id, k.category_id) AS category_id,
       lower(trim(u.behavior, ' ')) AS behavior, make_timestamp(u.epoch_s * 1000000) AS ts
FROM user_behavior u LEFT JOIN known k ON u.item_id = k.item_id
WHERE lower(trim(u.behavior, ' ')) IN ('pv', 'cart', 'fav', 'buy')"""

BEHAVIOR_LOG_INGEST_SQL = """
SELECT user_id, item_id, category_id, behavior, make_timestamp(epoch_s * 1000000) AS ts,
       CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day
FROM user_behavior"""

WRITE_RESULTS_SQL = f"SELECT *, 'black list' AS label FROM ({CLICK_CAP_WARNINGS_SQL})"
