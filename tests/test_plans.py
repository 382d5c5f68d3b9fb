"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from unittest.mock import patch

import pytest

from riskloom.learners.network import average_states
from riskloom.operators.narrowing import fit_downcasts
from riskloom.plans.evaluation import calibration, ranking_quality, significance
from riskloom.plans.features import history_jobs, payments
from riskloom.plans.features.wide_tables import plan_features
from riskloom.plans.modelling import application_only
from riskloom.plans.profiling import columns, keys, populations
from riskloom.sources.tables import read_tables
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("spread_out")


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        history_jobs.bureau_status_shares,
        history_jobs.history_category_shares,
        payments.loan_level_rollup,
        keys.history_coverage,
        populations.category_default_rates,
        application_only.stratified_folds,
        ranking_quality.evaluate_predictions,
        calibration.weighted_log_loss,
        significance.paired_auc_difference,
    ],
)
def test_plan_has_no_python_udf_cross_join_forced_broadcast_or_single_partition(
    spark, sample, job
):
    forbidden_pattern = (
        "Python|InPandas|InArrow|CartesianProduct|NestedLoop|Broadcast|SinglePartition"
    )
    assert not re.search(forbidden_pattern, get_physical_plan(job(spark, sample)))


def test_wide_table_scans_each_source_once_and_reuses_partitioning(spark, sample):
    plan = get_physical_plan(plan_features(spark, sample).wide_table())
    assert count_plan_nodes(plan, "Scan parquet") == 8
    # The applications and the five aggregations each shuffle by applicant; the joins add no shuffles.
    assert len(re.findall(r"hashpartitioning\(sk_id_curr#\d+L, \d+\)", plan)) == 6
    assert not re.search("Python|InPandas|InArrow", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_physical_plan(payments.recent_payment_features(spark, sample))
    assert (
        "GreaterThanOrEqual(days_instalment,-1095.0)"
        in re.search("PushedFilters.*", plan)[0]
    )
    assert "num_instalment" not in re.search("ReadSchema.*", plan)[0]
    assert count_plan_nodes(plan, "Exchange") == 1


def test_fit_downcasts_computes_ranges_without_exploding_rows(spark, sample):
    tables = read_tables(spark, sample)
    with patch.object(type(tables["bureau"]), "collect", autospec=True) as mock_collect:
        fit_downcasts(tables)
    plan = get_physical_plan(*mock_collect.call_args.args)
    assert (
        count_plan_nodes(plan, "Scan parquet") == 8
        and count_plan_nodes(plan, "Generate") == 0
    )


@pytest.mark.parametrize(
    "job", [columns.approx_medians, columns.approx_distinct_counts]
)
def test_sketch_aggregations_avoid_coalesce_and_single_partition(spark, sample, job):
    assert not re.search(
        "Coalesce|SinglePartition", get_physical_plan(job(spark, sample))
    )


def test_average_states_uses_tree_aggregation_for_many_partitions(spark):
    states_df = spark.range(5000).selectExpr(
        "0 AS piece",
        "array(float(id % 2)) AS state",
        "1D + id % 2 * 2 AS n_rows",
        "id AS _source",
    )
    averaged_df = average_states(states_df, 5000)
    assert count_plan_nodes(get_physical_plan(averaged_df), "Exchange") == 3
    assert averaged_df.collect() == [(0, [0.75], 10_000)]
