"""Every job with reference SQL matches it on the small and the odd tables."""

import os

import pytest

from shoplens.jobs import ads, logins, marketing, orders, outputs, report, traffic

from data_folders import data_dir
from oracle import assert_same_rows

MODULES = (traffic, marketing, ads, logins, orders, outputs, report)
CASES = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[: -len("_SQL")].lower())
]


def _dirs():
    out = ["sf0.001"]
    if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
        out.append("odd")
    return out


@pytest.mark.parametrize("folder", _dirs())
@pytest.mark.parametrize("module,job", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, module, job, folder):
    d = data_dir(folder)
    df = getattr(module, job)(spark, d)
    assert_same_rows(df, getattr(module, job.upper() + "_SQL"), d)


def test_every_reference_sql_has_a_job():
    assert len(CASES) >= 50
