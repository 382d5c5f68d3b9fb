"""Tests that skew-aware operators match plain Spark and spread hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.operators.folds import assign_folds
from riskloom.operators.joins import estimate_salt_counts, join_lookup, join_skewed
from riskloom.operators.running_totals import add_running_totals
from tests.support import (
    assert_same_table,
    get_max_partition_fraction,
    get_physical_plan,
    spark_settings,
)

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def facts(spark):
    key_expr = (
        "CASE WHEN id % 10 < 8 THEN 7 WHEN id % 100 <> 9 THEN id % 700 END AS key"
    )
    return spark.range(4000, numPartitions=8).selectExpr(
        "id", key_expr, "id % 5 AS amount"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(500).selectExpr("CAST(id AS int) AS key", "id * 2 AS doubled")


def test_running_totals_match_window_function(facts):
    window = Window.partitionBy("key")
    expected_df = facts.withColumns(
        {
            "running_amount": F.sum("amount").over(window.orderBy(F.desc("id"))),
            "total_amount": F.sum("amount").over(window),
        }
    )
    actual_df = add_running_totals(facts, ["key"], [F.desc("id")], ["amount"])
    assert_same_table(actual_df.select(expected_df.columns), expected_df.toArrow())
    assert get_max_partition_fraction(actual_df) < 0.6


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(facts, lookup, how):
    plain_df = facts.join(lookup, "key", how)
    salted_df = join_skewed(facts, lookup, ["key"], how)
    assert_same_table(salted_df, plain_df.toArrow())
    assert (
        get_max_partition_fraction(salted_df)
        < 0.5
        < 0.8
        < get_max_partition_fraction(plain_df)
    )


def test_salt_counts_scale_with_key_frequency_and_partition_count(spark):
    # Key -1 has a third of the rows, key -2 has 0.5%, and all other keys are unique.
    key_expr = F.expr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 IN (1, 2, 4) THEN -2 ELSE id END"
    )
    df = spark.range(600_000, numPartitions=8)
    assert estimate_salt_counts(df, key_expr).keys() == {-1}
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert estimate_salt_counts(df, key_expr) == pytest.approx(
            {-1: 667, -2: 10}, rel=0.2
        )


@pytest.mark.parametrize("n_facts", [0, 4000])
def test_join_without_hot_keys_reuses_lookup_partitioning(spark, lookup, n_facts):
    uniform_df = spark.range(n_facts, numPartitions=8).selectExpr(
        "CAST(id % 700 AS int) AS key"
    )
    joined_df = join_skewed(uniform_df, lookup.groupBy("key").count(), ["key"], "left")
    assert get_physical_plan(joined_df).count("hashpartitioning") <= 2
    assert joined_df.count() == n_facts


def test_lookup_is_broadcast_only_within_size_limit(facts, lookup):
    broadcast_join_df = join_lookup(facts, lookup, ["key"], "left")
    shuffle_join_df = join_lookup(
        facts, lookup, ["key"], "left", max_broadcast_bytes=1000
    )
    assert "Broadcast" in get_physical_plan(broadcast_join_df)
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert_same_table(shuffle_join_df, broadcast_join_df.toArrow())


@pytest.fixture
def applicants(spark):
    return spark.range(-50, 953).selectExpr("id", "CAST(id % 13 = 0 AS int) AS target")


@pytest.mark.parametrize("end", [953, 951, 938, 900])
def test_folds_are_balanced_per_class_and_overall(applicants, end):
    folds = assign_folds(applicants.filter(f"id < {end}"), "id", "target").collect()
    assert sorted(row.id for row in folds) == list(range(-50, end))
    for targets in ({0}, {1}, {0, 1}):
        sizes = Counter(row.fold for row in folds if row.target in targets)
        assert sorted(sizes) == [0, 1, 2, 3, 4]
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_folds_depend_on_seed_but_not_partitioning_or_key_type(applicants):
    folds = set(assign_folds(applicants, "id", "target").collect())
    repartitioned_df = applicants.repartition(3).selectExpr(
        "CAST(id AS smallint) AS id", "target"
    )
    assert set(assign_folds(repartitioned_df, "id", "target").collect()) == folds
    reseeded_folds = set(assign_folds(applicants, "id", "target", seed=1).collect())
    assert 0.1 < len(folds & reseeded_folds) / len(folds) < 0.3
