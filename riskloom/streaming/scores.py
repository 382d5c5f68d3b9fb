"""Streaming jobs that consume the scorecard call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans.evaluation.score_log import HAS_LABEL, HAS_SCORE, SCORE_LOG
from riskloom.sources.delivery_store import DeliveryStore
from riskloom.sources.schemas import APPLICANT_KEY
from riskloom.sources.workspace import materialize, resolve_output_folder
from riskloom.streaming.runner import read_stream, run_stream

DAILY_SCORES_TABLE = "daily_scores"
PREDICTIONS_TABLE = "predictions"
FAILED_CALLS_TABLE = "failed_calls"

_PREDICTION_KEYS = ["model", APPLICANT_KEY]


def stream_score_monitor(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor each model's daily call volume, failure count, mean score and Brier score.

    There is no watermark, because late calls must always count towards their event date. The
    state holds one row per model and day.
    """
    calls_df = read_stream(spark, folder, SCORE_LOG).filter("scored_at IS NOT NULL")
    cleaned_df = calls_df.selectExpr(
        "model",
        "CAST(scored_at AS date) AS score_date",
        f"CASE WHEN {HAS_SCORE} THEN score END AS score",
        f"CASE WHEN {HAS_SCORE} AND {HAS_LABEL} THEN label END AS label",
    )
    group_keys = ["model", "score_date"]
    daily_metrics_df = cleaned_df.groupBy(*group_keys).agg(
        F.expr("count(1) AS n_calls"),
        F.expr("count(1) - count(score) AS n_failed"),
        F.expr("count(label) AS n_labelled"),
        F.expr("avg(score) AS mean_score"),
        F.expr("avg(label) AS default_rate"),
        F.expr("avg((score - label) * (score - label)) AS brier_score"),
    )
    store = DeliveryStore(
        spark,
        resolve_output_folder(spark, output, "monitor"),
        {DAILY_SCORES_TABLE: group_keys},
    )
    run_stream(
        daily_metrics_df,
        store,
        lambda batch_df, _: {DAILY_SCORES_TABLE: materialize(batch_df)},
        interval,
    )
    return store.read(DAILY_SCORES_TABLE)


def stream_latest_scores(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest score per model and applicant, and write failed calls to a separate table.

    Calls are ordered by event time, not arrival time, so a late call never overwrites a newer score.
    """
    store_folder = resolve_output_folder(spark, output, "predictions")
    store = DeliveryStore(
        spark, store_folder, {PREDICTIONS_TABLE: [APPLICANT_KEY, "model"]}
    )

    def compute_changes(calls_df: DataFrame, _: str) -> dict[str, DataFrame]:
        latest_df = materialize(_get_latest_predictions(calls_df.filter(HAS_SCORE)))
        if store.applied():
            stored_df = store.read(
                PREDICTIONS_TABLE, latest_df.select(*_PREDICTION_KEYS)
            )
            latest_df = _get_latest_predictions(stored_df.union(latest_df))
        return {
            PREDICTIONS_TABLE: latest_df,
            FAILED_CALLS_TABLE: calls_df.filter(f"({HAS_SCORE}) IS NOT TRUE"),
        }

    run_stream(read_stream(spark, folder, SCORE_LOG), store, compute_changes, interval)
    return store.read(PREDICTIONS_TABLE)


def _get_latest_predictions(calls_df: DataFrame) -> DataFrame:
    """Return the latest call for each model and applicant.

    Ties are broken by the highest score, then label, then fold. Nulls always rank lowest.
    """
    latest_call = F.expr("max(struct(scored_at, score, label, fold)) AS call")
    fields = [f"call.{name}" for name in ("fold", "label", "score", "scored_at")]
    return (
        calls_df.groupBy(*_PREDICTION_KEYS)
        .agg(latest_call)
        .select(*_PREDICTION_KEYS, *fields)
    )
