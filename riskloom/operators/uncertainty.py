"""ROC AUC uncertainty: bootstrap confidence intervals and DeLong's paired model comparison."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.joins import join_skewed
from riskloom.operators.ranking import (
    count_labels,
    build_curve_from_counts,
    build_score_curve,
)
from riskloom.sources.workspace import materialize

N_RESAMPLES = 1000

# A band spans at most 1/25 of a unit on the log-odds scale of each class's ranks. A trillion rows
# then yield about 10,000 bands, and the first and last 25 rows of a class each get their own band.
BANDS_PER_LOG_ODDS = 25


def bootstrap_auc(
    df: DataFrame,
    keys: Sequence[str],
    seed: int,
    n_resamples: int = N_RESAMPLES,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute each group's exact ``auc_roc`` and bootstrap bounds ``auc_low`` and ``auc_high``.

    Groups with only one class are dropped. Resampling rows with replacement is equivalent to one
    multinomial draw over the counts by label and score. Adjacent scores of similar rank are first
    binned into bands, so the sampling cost is independent of the row count and rows are not
    replicated per resample.
    """
    curve_df = build_score_curve(df, keys).where(
        "total_positives > 0 AND total_negatives > 0"
    )
    # Use both the start and end rank, so a score that straddles a band boundary gets its own band.
    band_terms = [
        f"floor({BANDS_PER_LOG_ODDS} * ln(({rank} + 0.5D) / ({total} - ({rank}) + 0.5D)))"
        for total, ranks in (
            ("total_positives", ("tp - positives", "tp")),
            ("total_negatives", ("fp - negatives", "fp")),
        )
        for rank in ranks
    ]
    bands_df = curve_df.groupBy(*keys, F.expr(f"{' + '.join(band_terms)} AS band")).agg(
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
        F.expr("sum(negatives * (tp - positives / 2)) AS ordered_pairs"),
    )

    def compute_interval(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        counts = pdf.sort_values("band")[["positives", "negatives"]].to_numpy().T
        n_rows = counts.sum()
        probabilities = counts.ravel() / n_rows
        draws = np.random.default_rng(seed).multinomial(
            n_rows, probabilities, n_resamples
        )
        resampled_aucs = _auc_from_counts(draws.reshape(n_resamples, 2, -1))
        exact_auc = pdf["ordered_pairs"].sum() / counts.sum(axis=1, dtype=float).prod()
        # Ties within bands add a small, uniform bias; correct it using the exact AUC.
        bounds = np.nanquantile(
            resampled_aucs, [(1 - confidence) / 2, (1 + confidence) / 2]
        )
        bounds = np.clip(bounds + (exact_auc - _auc_from_counts(counts)), 0, 1)
        return pd.DataFrame([(*key, n_rows, exact_auc, *bounds)])

    metrics_schema = StructType.fromDDL(
        "n_rows bigint, auc_roc double, auc_low double, auc_high double"
    )
    schema = StructType([*(bands_df.schema[key] for key in keys), *metrics_schema])
    return bands_df.groupBy(*keys).applyInPandas(compute_interval, schema)


def compare_paired_scores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare ``score_a`` and ``score_b`` on the same labelled rows. Group keys must be non-null.

    Returns the label counts, ``auc_a``, ``auc_b`` and the ``std_error`` of their difference,
    following DeLong, DeLong and Clarke-Pearson (Biometrics, 1988). A row's placement value is the
    fraction of opposite-class rows it is correctly ranked against, with ties counting as half.
    """
    joint_counts_df = materialize(count_labels(df, [*keys, "score_a", "score_b"]))
    id_cols = [*keys, "positives", "negatives"]
    long_df = joint_counts_df.unpivot(id_cols, ["score_a", "score_b"], "side", "score")
    counts_df = long_df.groupBy(*keys, "side", "score").agg(
        F.expr("sum(positives) AS positives"), F.expr("sum(negatives) AS negatives")
    )
    curve_df = build_curve_from_counts(counts_df, [*keys, "side"])

    joined_df = joint_counts_df
    for side in ("a", "b"):
        placements_df = curve_df.where(f"side = 'score_{side}'").select(
            *keys,
            F.expr(f"score AS score_{side}"),
            F.expr(
                f"1 - try_divide(fp - negatives / 2, total_negatives) AS of_positives_{side}"
            ),
            F.expr(
                f"try_divide(tp - positives / 2, total_positives) AS of_negatives_{side}"
            ),
        )
        # The join is skewed if a model has few distinct scores, since each becomes a hot key.
        joined_df = join_skewed(
            joined_df,
            placements_df,
            [*keys, f"score_{side}"],
            key_source=joint_counts_df,
        )

    return joined_df.groupBy(*keys).agg(
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
        F.expr("try_divide(sum(positives * of_positives_a), sum(positives)) AS auc_a"),
        F.expr("try_divide(sum(positives * of_positives_b), sum(positives)) AS auc_b"),
        F.expr(
            f"sqrt({_delong_variance_term('positives')} + {_delong_variance_term('negatives')}) AS std_error"
        ),
    )


def _auc_from_counts(counts: np.ndarray) -> np.ndarray:
    """Compute the AUC from counts of shape (..., label, band), with bands by descending score.

    Returns NaN where only one class is present.
    """
    positives = counts[..., 0, :].astype(float)
    negatives = counts[..., 1, :]
    concordant_pairs = (negatives * (positives.cumsum(axis=-1) - positives / 2)).sum(
        axis=-1
    )
    with np.errstate(invalid="ignore"):
        return concordant_pairs / (positives.sum(axis=-1) * negatives.sum(axis=-1))


def _delong_variance_term(count_col: str) -> str:
    """Return SQL for the sample variance of a class's placement differences, divided by its size.

    The expression is null if the class has fewer than two rows.
    """
    difference = f"(of_{count_col}_a - of_{count_col}_b)"
    n = f"sum({count_col})"
    sum_squares = f"sum({count_col} * {difference} * {difference})"
    centred_sum_squares = (
        f"abs({sum_squares} - try_divide(pow(sum({count_col} * {difference}), 2), {n}))"
    )
    return f"try_divide({centred_sum_squares}, {n} * ({n} - 1D))"
