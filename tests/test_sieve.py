"""Tests that semi-join filters keep all matching rows and prune most others before the shuffle."""

import pytest

from keelwatch.operators import sieve
from keelwatch.operators.joins import join_on
from keelwatch.operators.sieve import SemiJoinFilter, bloom_test
from keelwatch.sources.scratch import materialize
from tests.helpers import row_multiset, make_df, plan_of, max_rows_shuffled, shuffles_of


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(200_000).filter(bloom_test(spark.range(0, 200_000, 10)))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert true_positives == 20_000 and false_positives < 180_000 / 150


def test_bloom_filter_has_no_false_negatives_at_size_limit(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_FILTER_BYTES", 64)
    keys_df = spark.range(0, 5000, 2)
    assert keys_df.filter(bloom_test(keys_df)).count() == 2500


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("size", [0, 2, 4])
def test_joins_are_exact_with_nulls_duplicates_and_narrower_types(large, how, size):
    key_rows = [(1, "a", 5), (-(2**63), "", 5), (None, "a", 5), (3, None, 1)][:size]
    right_df = make_df(large, "`the id` long, code string, bound int", key_rows)
    left_rows = [(n, code, 2) for n in (None, 1, 2, 3) for code in (None, "a", "a ")]
    left_df = make_df(large, "`the id` int, code string, size int", left_rows * 2)
    expected_df = join_on(left_df, right_df, ["the id", "code"], how, "size < bound")
    assert row_multiset(
        SemiJoinFilter(right_df, ["the id", "code"]).join(left_df, how, "size < bound")
    ) == row_multiset(expected_df)


def test_anti_join_shuffles_only_candidate_rows(large):
    df = large.range(50_000).selectExpr("string(id) AS code", "id AS payload")
    unmatched_df = SemiJoinFilter(df.filter("payload % 100 = 0").select("code")).join(
        df, "left_anti"
    )
    assert 500 <= max_rows_shuffled(shuffles_of(unmatched_df), "payload") < 1000
    assert unmatched_df.count() == 49_500


def test_key_range_is_pushed_down_to_scan(large):
    candidates_df = SemiJoinFilter(large.range(70, 80)).candidates(
        materialize(large.range(100), "ids")
    )
    assert "GreaterThanOrEqual(id,70), LessThanOrEqual(id,79)" in plan_of(candidates_df)


def test_broadcast_keys_skip_bloom_filter(spark):
    plan = plan_of(SemiJoinFilter(spark.range(10)).candidates(spark.range(100)))
    assert "BroadcastHashJoin" in plan and "xxhash64" not in plan


@pytest.mark.parametrize("max_prefixes", [1, 3, 48])
@pytest.mark.parametrize(
    "keys",
    [[], [None], ["EM1", "EM12", "em1", "É😀", "%_\\'", "E" * 9000, None], ["", "EM1"]],
    ids=["none", "null", "odd", "empty"],
)
def test_prefix_predicate_matches_every_key(spark, keys, max_prefixes):
    keys_df = spark.createDataFrame(zip(keys), "`a key` string")
    assert keys_df.filter(
        sieve.build_prefix_predicate(keys_df, "a key", max_prefixes)
    ).count() == len(keys)


def test_prefix_predicate_matches_invalid_utf8_key(spark):
    keys_df = spark.sql(
        "SELECT CAST(key AS string) AS key FROM VALUES (X'45FF'), (X'46') AS t(key)"
    )
    assert keys_df.filter(sieve.build_prefix_predicate(keys_df, "key")).count() == 2


def test_prefix_predicate_prunes_older_codes_from_scan(large, tmp_path):
    codes_df = large.range(400_000, numPartitions=1).selectExpr(
        "id", "printf('EM%07d', id) AS code"
    )
    codes_df.write.parquet(str(tmp_path / "codes"))
    predicate = sieve.build_prefix_predicate(
        codes_df.filter("id >= 390000 AND id % 10 = 0 OR id = 7"), "code"
    )
    filtered_df = large.read.parquet(str(tmp_path / "codes")).filter(predicate)
    assert len(filtered_df.collect()) == 11_000
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 60_000
