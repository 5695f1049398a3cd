"""Bitmap offsets of ids beyond the range in which floating point is exact."""

import pytest

from shoplens.functions.bitmap import DEFAULT_BITS, bitmap_offset


def plain_offset(uid):
    total = 0
    for c in str(uid):
        total = (total * 61 + ord(c)) % 2**32
    return total % DEFAULT_BITS


@pytest.mark.parametrize("uid", [0, 7, 543462, 9007199254740993, 90071992547409931, 9223372036854775807])
def test_offset(spark, uid):
    df = spark.createDataFrame([(uid,)], "user_id long")
    assert df.select(bitmap_offset("user_id")).first()[0] == plain_offset(uid)
