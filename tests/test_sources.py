"""Readers apply the declared schema and fail on values that do not fit."""

import os

import pytest

from shoplens.sources import logs


def test_csv_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "logins.csv")
    with open(path, "w") as fh:  # made-up sign-in rows
        fh.write("4217,192.0.2.7,fail,1748736100\n4217,192.0.2.7,success,1748736103\n")
    rows = logs.read_login_log(spark, path, fmt="csv").collect()
    assert [(r.user_id, r.event_type, int(r.ts.timestamp())) for r in rows] == [
        (4217, "fail", 1748736100),
        (4217, "success", 1748736103),
    ]


def test_csv_non_numeric_id_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w") as fh:  # a made-up row with a deliberately non-numeric id
        fh.write("abc,192.0.2.7,fail,1748736100\n")
    with pytest.raises(Exception):
        logs.read_login_log(spark, path, fmt="csv").collect()


def test_parquet_with_wrong_type_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "wrong.parquet")
    spark.createDataFrame([("x", "ip", "fail", 1)], "user_id string, ip string, event_type string, epoch_s long").write.parquet(path)
    with pytest.raises(logs.SchemaMismatch):
        logs.read_login_log(spark, path)


def test_parquet_missing_column_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "short.parquet")
    spark.createDataFrame([(1, "ip", 1)], "user_id long, ip string, epoch_s long").write.parquet(path)
    with pytest.raises(logs.SchemaMismatch):
        logs.read_login_log(spark, path)


def test_marketing_keeps_milliseconds(spark, scratch_dir):
    path = os.path.join(scratch_dir, "m.parquet")
    spark.createDataFrame([("d", "CLICK", "chirp", 1748736011662)], logs.MARKETING_LOG.schema).write.parquet(path)
    assert logs.read_marketing_log(spark, path).first().ts.microsecond == 662000


def test_event_time_units(spark):
    from shoplens.functions.time import with_event_time

    df = spark.createDataFrame([(1748736011, 1748736011662)], "s long, ms long")
    row = with_event_time(with_event_time(df, "s", "s", "a"), "ms", "ms", "b").first()
    assert int(row.a.timestamp()) == 1748736011 and row.b.microsecond == 662000
