"""Test ranking metrics, calibration and confidence intervals against known and brute-force results."""

import numpy as np
import pyarrow as pa
import pytest
from riskloom.operators.binned_ranking import TOLERANCES, estimate_ranking_metrics
from riskloom.operators.isotonic import fit_isotonic
from riskloom.operators.ranking import evaluate
from riskloom.operators.uncertainty import bootstrap_auc
from riskloom.plans.evaluation.calibration import isotonic_calibration
from riskloom.plans.evaluation.ranking_quality import approx_ranking_metrics
from riskloom.plans.evaluation.significance import (
    bootstrap_auc_interval,
    paired_auc_difference,
)
from riskloom.sql import load_sql_definition
from tests.support import (
    assert_same_table,
    collect_by_key,
    compute_pairwise_auc,
    run_duckdb_sql,
)

pytestmark = pytest.mark.usefixtures("spread_out")


def make_scores_df(spark, **models):
    """Build a (model, label, score) DataFrame from a (labels, scores) pair for each model."""
    tables = [
        pa.table({"model": [name] * len(labels), "label": labels, "score": scores})
        for name, (labels, scores) in models.items()
    ]
    return spark.createDataFrame(pa.concat_tables(tables))


def generate_noisy_scores(n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(n_rows)
    scores = rng.beta(1, 4, n_rows)
    return (rng.random(n_rows) < scores).astype(int), scores


def reference_isotonic_fit(positives: np.ndarray, n_rows: np.ndarray) -> list[float]:
    """Compute the exact isotonic regression using the max-min formula over interval positive rates."""
    n = len(n_rows)
    rates = np.full((n, n), np.nan)
    for start in range(n):
        rates[start, start:] = positives[start:].cumsum() / n_rows[start:].cumsum()
    return [rates[: i + 1, i:].min(axis=1).max() for i in range(n)]


def test_approx_metrics_are_within_tolerance_across_score_distributions(spark):
    labels, scores = generate_noisy_scores(20_000)
    scores_df = make_scores_df(
        spark,
        spread=(labels, scores),
        narrow=(labels, 0.5 + scores * 0.01),
        crowded=(labels, 0.5 + scores * 1e-9),
        graded=(labels, scores.round(1)),
    )
    exact = collect_by_key(evaluate(scores_df, ["model"]), "model")
    estimates = collect_by_key(estimate_ranking_metrics(scores_df, ["model"]), "model")
    assert estimates.keys() == exact.keys()
    for model, estimate in estimates.items():
        assert (estimate.n_rows, estimate.positives) == (20_000, labels.sum())
        for metric, tolerance in TOLERANCES.items():
            assert estimate[metric] == pytest.approx(
                exact[model][metric], abs=tolerance
            )


def test_approx_metrics_handle_edge_cases(spark, awkward):
    estimates = collect_by_key(approx_ranking_metrics(spark, awkward), "model")
    for exact in run_duckdb_sql(
        load_sql_definition("evaluate_predictions"), awkward
    ).to_pylist():
        for metric, tolerance in {**TOLERANCES, "n_rows": 0, "positives": 0}.items():
            assert estimates[exact["model"]][metric] == pytest.approx(
                exact[metric], abs=tolerance
            )


@pytest.mark.parametrize("fan_in", [2, 64])
def test_isotonic_fit_matches_reference_across_range_partitions(spark, fan_in):
    labels, scores = generate_noisy_scores(600)
    scores_df = make_scores_df(
        spark, rising=(labels, scores.round(3)), falling=(labels, 1 - scores.round(2))
    )
    fitted = fit_isotonic(scores_df, ["model"], fan_in).toPandas().sort_values("score")
    for _, points in fitted.groupby("model"):
        n_rows = (points.positives + points.negatives).to_numpy()
        assert n_rows.sum() == 600
        assert points.calibrated.tolist() == reference_isotonic_fit(
            points.positives.to_numpy(), n_rows
        )


def test_isotonic_calibration_handles_edge_cases(spark, awkward):
    fitted = isotonic_calibration(spark, awkward).toPandas().sort_values("score")
    assert len(fitted) == len(
        run_duckdb_sql(load_sql_definition("precision_recall_curve"), awkward)
    )
    for _, points in fitted.groupby("model"):
        expected = reference_isotonic_fit(
            points.positives.to_numpy(), points.n_rows.to_numpy()
        )
        assert points.calibrated.tolist() == expected


def test_bootstrap_interval_matches_row_level_resampling(spark):
    labels, scores = generate_noisy_scores(1500)
    scores_df = make_scores_df(
        spark,
        noisy=(labels, scores),
        constant=(labels, scores * 0),
        perfect=(labels, (labels + scores) / 2),
        one_label=(labels * 0, scores),
    )
    intervals = collect_by_key(bootstrap_auc(scores_df, ["model"], seed=42), "model")
    resamples = np.random.default_rng(0).integers(1500, size=(1000, 1500))
    aucs = [
        compute_pairwise_auc(labels[indices], scores[indices]) for indices in resamples
    ]
    low, high = np.quantile(aucs, [0.025, 0.975])

    assert intervals["noisy"].auc_roc == pytest.approx(
        compute_pairwise_auc(labels, scores), abs=1e-12
    )
    assert intervals["noisy"][3:] == pytest.approx((low, high), abs=(high - low) / 10)
    assert intervals["constant"][1:] == (1500, 0.5, 0.5, 0.5)
    assert intervals["perfect"][1:] == (1500, 1.0, 1.0, 1.0)
    assert "one_label" not in intervals
    assert (
        collect_by_key(
            bootstrap_auc(scores_df.repartition(3), ["model"], seed=42), "model"
        )
        == intervals
    )


def test_bootstrap_interval_handles_edge_cases(spark, awkward):
    intervals = collect_by_key(bootstrap_auc_interval(spark, awkward), "model")
    metrics = run_duckdb_sql(
        load_sql_definition("evaluate_predictions"), awkward
    ).to_pylist()
    expected_aucs = {
        row["model"]: row["auc_roc"] for row in metrics if row["auc_roc"] is not None
    }
    assert {model: row.auc_roc for model, row in intervals.items()} == pytest.approx(
        expected_aucs
    )
    assert all(0 <= row.auc_low <= row.auc_high <= 1 for row in intervals.values())


def test_paired_auc_difference_is_unaffected_by_salting_and_range_partitioning(
    spark, awkward
):
    expected = run_duckdb_sql(load_sql_definition("paired_auc_difference"), awkward)
    assert_same_table(paired_auc_difference(spark, awkward), expected)
