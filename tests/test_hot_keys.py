"""Tests that hot key detection and skewed joins shuffle few rows."""

import pytest

from creditroll.plans import skew
from creditroll.plans.scratch import materialize
from tests.support import assert_rows_equal, create_df, collect_rows, measure_shuffle


@pytest.fixture(scope="module")
def unbroadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_detects_hot_key_without_shuffling_all_key_counts(unbroadcast, monkeypatch):
    shuffle_row_counts = []

    def measure_and_materialize(df, purpose):
        if purpose != "salts":
            shuffle_row_counts.append(measure_shuffle(df)[0])
        return materialize(df, purpose)

    monkeypatch.setattr(skew, "materialize", measure_and_materialize)
    left_df = unbroadcast.range(0, 300_000, 1, 2).selectExpr(
        "if(id % 5 = 0, 0, id) AS key", "id"
    )
    right_df = create_df(
        unbroadcast, "key bigint, id bigint", [(0, 1), (0, 1), (1, 2), (None, 3)]
    )
    cogrouped_df = skew.tiled_cogroup(
        left_df, right_df, "key", left_by="id", right_by="id"
    )
    assert 0 < sum(shuffle_row_counts) < 10_000
    sizes = sorted(
        size
        for (size,) in cogrouped_df.selectExpr("size(left) * size(right)").collect()
    )
    assert (len(sizes), sum(sizes)) == (3, 60_001)


def test_joins_hot_keys_without_shuffle(unbroadcast):
    keys = [*[0] * 1_000, *range(1, 20), 5, None]
    skewed_df = create_df(
        unbroadcast,
        "key bigint, id bigint",
        [(key, i % 7) for i, key in enumerate(keys)],
    )
    lookup_df = create_df(
        unbroadcast,
        "key bigint, count bigint",
        [(0, 10**7), (None, 10**7), *((n, 1) for n in range(1, 9))],
    )
    joined_df = skew.hybrid_broadcast_join(skewed_df, lookup_df, "key", salt_by="id")
    assert measure_shuffle(joined_df)[0] < 50
    assert_rows_equal(
        joined_df.collect(), collect_rows(skewed_df.join(lookup_df, "key"))
    )
    assert_rows_equal(
        skew.hybrid_broadcast_join(skewed_df, lookup_df.limit(0), "key", salt_by="id"),
        [],
    )
