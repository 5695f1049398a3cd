"""The cleaned clickstream and what is set aside."""

from collections import Counter

from shoplens.jobs import outputs, traffic
from shoplens.plans import cleaning

from data_folders import data_dir

SCHEMA = "user_id long, item_id long, category_id int, behavior string, ts timestamp"


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_spellings_repeats_and_categories(spark):
    data = [(1, 7, None, "PV", None), (1, 7, 5, "pv ", None), (1, 7, 4, "view", None), (1, 7, 4, "view", None)]
    data += [(1, 8, None, " Buy", None), (1, 8, None, None, None), (1, 9, 2, "\tpv", None)]
    clean, unusable = cleaning.clean_behavior_log(spark.createDataFrame(data, SCHEMA))
    assert rows(clean) == Counter([(1, 7, 4, "pv", None), (1, 7, 5, "pv", None), (1, 8, None, "buy", None)])
    assert rows(unusable) == Counter([data[2], data[3], data[5], data[6]])


def test_cleaning_again_changes_nothing_and_no_row_is_lost(spark, scratch_dir):
    folder = data_dir("sf0.001")
    clean = outputs.clean_behavior_log(spark, folder, scratch_dir)
    again, unusable = cleaning.clean_behavior_log(clean)
    assert rows(again) == rows(clean) and unusable.count() == 0
    aside = rows(spark.read.parquet(f"{scratch_dir}/quarantine"))
    raw = traffic.behavior_log(spark, folder)
    assert aside == Counter({r: n for r, n in rows(raw).items() if (r[3] or "").strip(" ").lower() not in cleaning.BEHAVIORS})
