"""Command-line interface. Each job is a subcommand, with its simple parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from riskloom.plans.evaluation import calibration, ranking_quality, report, significance
from riskloom.plans.features import (
    applications,
    categories,
    delivered_blocks,
    extract_merge,
    history_jobs,
    payments,
    refresh,
    wide_tables,
)
from riskloom.plans.ingestion import application_csv, source_files
from riskloom.plans.modelling import (
    application_only,
    baselines,
    matrix,
    neural,
    reasons,
    scoring,
    screening,
)
from riskloom.plans.profiling import (
    arrears,
    changes,
    columns,
    keys,
    populations,
    storage,
)
from riskloom.session import start_session
from riskloom.streaming import history, intake, scores

JOBS = (
    source_files.load_sources,
    application_csv.ingest_application_csv,
    application_csv.infer_csv_types,
    keys.source_key_audit,
    keys.history_coverage,
    columns.numeric_profile,
    columns.categorical_profile,
    columns.approx_medians,
    columns.approx_distinct_counts,
    populations.category_default_rates,
    populations.train_test_drift,
    changes.extract_changes,
    arrears.status_roll_rates,
    storage.narrow_column_types,
    wide_tables.build_feature_tables,
    wide_tables.build_and_report_blocks,
    wide_tables.feature_catalog,
    extract_merge.merge_extract,
    extract_merge.refresh_feature_tables,
    delivered_blocks.store_delivered_blocks,
    applications.application_features,
    categories.category_vocabulary,
    categories.one_hot_applications,
    categories.encode_with_saved_vocabulary,
    history_jobs.bureau_balance_features,
    history_jobs.bureau_features,
    history_jobs.bureau_status_shares,
    history_jobs.clean_previous_applications,
    history_jobs.previous_application_features,
    history_jobs.pos_cash_features,
    history_jobs.installment_features,
    history_jobs.credit_card_features,
    history_jobs.history_category_shares,
    payments.payment_measures,
    payments.applicant_payment_profile,
    payments.loan_level_rollup,
    payments.recent_payment_features,
    payments.point_in_time_features,
    refresh.merge_payment_delivery,
    application_only.stratified_folds,
    application_only.class_weights,
    application_only.impute_and_scale_applications,
    application_only.logistic_coefficients,
    matrix.fit_preprocessing,
    matrix.prepare_model_matrix,
    baselines.compare_baseline_models,
    baselines.tuned_oof_scores,
    baselines.tune_logistic_regression,
    baselines.tune_random_forest,
    baselines.tune_boosted_trees,
    baselines.tune_leaf_limited_boosting,
    baselines.tune_mlp,
    baselines.logistic_regression_oof,
    baselines.random_forest_oof,
    baselines.boosted_trees_oof,
    baselines.leaf_limited_boosting_oof,
    baselines.mlp_oof,
    neural.train_and_evaluate_mlp,
    screening.single_feature_auc,
    screening.feature_value_and_drift,
    screening.feature_correlations,
    screening.feature_importance,
    screening.feature_block_ablation,
    scoring.score_test_applicants,
    scoring.score_extract,
    scoring.score_with_saved_model,
    reasons.score_reasons,
    ranking_quality.evaluate_predictions,
    ranking_quality.approx_ranking_metrics,
    ranking_quality.precision_recall_curve,
    ranking_quality.best_f1_decisions,
    ranking_quality.score_deciles,
    ranking_quality.fold_metrics,
    ranking_quality.segment_metrics,
    calibration.calibration_table,
    calibration.isotonic_calibration,
    calibration.weighted_log_loss,
    significance.bootstrap_auc_interval,
    significance.paired_auc_difference,
    report.model_comparison_report,
    history.stream_installment_features,
    history.stream_bureau_features,
    intake.stream_application_csv,
    intake.stream_application_scoring,
    scores.stream_score_monitor,
    scores.stream_latest_scores,
)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run one job, then write its result as Parquet or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)

    result = job(start_session(), **options)
    if result is None:
        return
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show()


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with subcommands and help text from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        "riskloom", description="Loan-default analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", help="the folder that holds the input tables")
        subparser.add_argument(
            "--result", help="write the result as Parquet to this new folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if isinstance(default, bool):
        parser.add_argument(flag, action=argparse.BooleanOptionalAction)
    elif isinstance(default, int):
        parser.add_argument(flag, type=int)
    elif isinstance(default, tuple):
        parser.add_argument(flag, type=type(default[0]), nargs="+")
    elif parameter.annotation in (str, str | None):
        parser.add_argument(flag, required=default is parameter.empty)
