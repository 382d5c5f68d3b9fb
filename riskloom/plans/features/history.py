"""Build the five history feature blocks, one for each type of credit history.

Each block is a single aggregation by applicant. It includes every applicant in its source, with or
without a current application. Source rows are not deduplicated.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.names import quote
from riskloom.functions.scalars import (
    clipped_difference,
    difference,
    safe_ratio,
    sentinel_to_null,
)
from riskloom.operators.aggregation import Measure, build_numeric_spec
from riskloom.operators.columns import nan_to_null
from riskloom.operators.encoding import Vocabulary, fit_vocabularies
from riskloom.operators.joins import join_skewed
from riskloom.plans.features.blocks import Block, build_aggregate_block
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    CREDIT_KEY,
    ID_COLUMNS,
    NO_DATE_SENTINEL,
)

JOINED = "joined"

# Aggregations per input column for each block, in the column order of the feature tables.
BALANCE_AGG_SPEC = {"months_balance": ("min", "max", "size")}

BUREAU_AGG_SPEC = {
    "days_credit": ("min", "max", "mean", "var"),
    "days_credit_enddate": ("min", "max", "mean"),
    "days_credit_update": ("mean",),
    "credit_day_overdue": ("max", "mean"),
    "amt_credit_max_overdue": ("mean",),
    "amt_credit_sum": ("max", "mean", "sum"),
    "amt_credit_sum_debt": ("max", "mean", "sum"),
    "amt_credit_sum_limit": ("mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "amt_annuity": ("max", "mean"),
    "cnt_credit_prolong": ("sum",),
    "months_balance_min": ("min",),
    "months_balance_max": ("max",),
    "months_balance_size": ("mean", "sum"),
}

PREVIOUS_AGG_SPEC = {
    "amt_annuity": ("min", "max", "mean"),
    "amt_application": ("min", "max", "mean"),
    "amt_credit": ("min", "max", "mean"),
    "app_credit_perc": ("min", "max", "mean", "var"),
    "amt_down_payment": ("min", "max", "mean"),
    "amt_goods_price": ("min", "max", "mean"),
    "hour_appr_process_start": ("min", "max", "mean"),
    "rate_down_payment": ("min", "max", "mean"),
    "days_decision": ("min", "max", "mean"),
    "cnt_payment": ("mean", "sum"),
    "days_first_drawing": ("min", "max", "mean"),
    "days_first_due": ("min", "max", "mean"),
    "days_last_due_1st_version": ("min", "max", "mean"),
    "days_last_due": ("min", "max", "mean"),
    "days_termination": ("min", "max", "mean"),
}

POS_CASH_AGG_SPEC = {
    "months_balance": ("min", "max", "size"),
    "cnt_instalment": ("max", "mean"),
    "cnt_instalment_future": ("max", "mean"),
    "sk_dpd": ("max", "mean"),
    "sk_dpd_def": ("max", "mean"),
}

INSTALLMENT_AGG_SPEC = {
    "num_instalment_version": ("nunique",),
    "num_instalment_number": ("max", "mean"),
    "days_instalment": ("min", "max", "mean"),
    "days_entry_payment": ("min", "max", "mean"),
    "amt_instalment": ("min", "max", "mean", "sum"),
    "amt_payment": ("min", "max", "mean", "sum"),
    "dpd": ("max", "mean", "sum"),
    "dbd": ("max", "mean", "sum"),
    "payment_difference": ("max", "mean", "sum"),
    "payment_ratio": ("min", "max", "mean"),
}

# Applied to every numeric non-ID column in the credit card source.
CARD_AGGREGATIONS = ("min", "max", "mean", "sum", "var")

# Previous application columns that use the missing-date sentinel.
PREVIOUS_DATE_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)


def add_previous_application_metrics(previous: DataFrame) -> DataFrame:
    """Null out the missing-date sentinel and add the ratio of requested to offered amount."""
    cleaned_dates = {
        column: sentinel_to_null(column, NO_DATE_SENTINEL)
        for column in PREVIOUS_DATE_COLUMNS
    }
    app_credit_ratio = safe_ratio("amt_application", "amt_credit")
    return nan_to_null(previous).withColumns(
        {**cleaned_dates, "app_credit_perc": app_credit_ratio}
    )


def add_payment_metrics(payments: DataFrame) -> DataFrame:
    """Add days past due (``dpd``), days before due (``dbd``), payment shortfall and payment ratio.

    For an unpaid instalment, ``dpd`` and ``dbd`` are 0, and the shortfall and ratio are null.
    """
    return nan_to_null(payments).withColumns(
        {
            "dpd": clipped_difference("days_entry_payment", "days_instalment"),
            "dbd": clipped_difference("days_instalment", "days_entry_payment"),
            "payment_difference": difference("amt_instalment", "amt_payment"),
            "payment_ratio": safe_ratio("amt_payment", "amt_instalment"),
        }
    )


def build_balance_block(balance: DataFrame, vocabulary: Vocabulary) -> Block:
    """Aggregate monthly balances per bureau credit: month range, row count and status shares."""
    return build_aggregate_block(
        nan_to_null(balance), CREDIT_KEY, BALANCE_AGG_SPEC, vocabulary
    )


def bureau_block(
    bureau: DataFrame,
    balance: DataFrame,
    vocabulary: Vocabulary,
    balance_vocabulary: Vocabulary,
) -> Block:
    """Aggregate monthly balances by bureau credit, then aggregate the credits by applicant.

    Each status share is a mean of means: all credits with balance records are weighted equally,
    regardless of the length of their history.
    """
    balance_block = build_balance_block(balance, balance_vocabulary)
    credits = join_skewed(nan_to_null(bureau), balance_block.rows, [CREDIT_KEY], "left")
    status_shares = [
        Measure(f"bureau_{name}_mean", f"avg({quote(column)})")
        for name, column in balance_block.level_columns.items()
    ]
    return build_aggregate_block(
        credits, APPLICANT_KEY, BUREAU_AGG_SPEC, vocabulary, "bureau_", status_shares
    )


def previous_block(previous: DataFrame, vocabulary: Vocabulary) -> Block:
    """Aggregate amounts, terms and dates of previous applications, regardless of approval status."""
    enriched = add_previous_application_metrics(previous)
    return build_aggregate_block(
        enriched, APPLICANT_KEY, PREVIOUS_AGG_SPEC, vocabulary, "prev_"
    )


def pos_cash_block(states: DataFrame, vocabulary: Vocabulary) -> Block:
    """Aggregate months observed, terms and days past due across an applicant's POS and cash loans."""
    return build_aggregate_block(
        nan_to_null(states), APPLICANT_KEY, POS_CASH_AGG_SPEC, vocabulary, "pos_"
    )


def installment_block(payments: DataFrame, vocabulary: Vocabulary) -> Block:
    """Aggregate instalment payment timing, amounts and shortfalls by applicant."""
    enriched = add_payment_metrics(payments)
    return build_aggregate_block(
        enriched, APPLICANT_KEY, INSTALLMENT_AGG_SPEC, vocabulary, "instal_"
    )


def card_block(states: DataFrame, vocabulary: Vocabulary) -> Block:
    """Apply ``CARD_AGGREGATIONS`` to every numeric non-ID column across an applicant's cards."""
    spec = build_numeric_spec(states, CARD_AGGREGATIONS, exclude=ID_COLUMNS)
    return build_aggregate_block(
        nan_to_null(states), APPLICANT_KEY, spec, vocabulary, "cc_"
    )


class HistoryBlockSpec(NamedTuple):
    """A block's source tables and builder function. The first source must have the applicant key."""

    sources: tuple[str, ...]
    builder: Callable[..., Block]

    def is_delivered(self, tables: Mapping[str, DataFrame]) -> bool:
        return all(name in tables for name in self.sources)

    def state(self, tables: Mapping[str, DataFrame]) -> str:
        """Return ``missing`` if a source is absent, ``empty`` if no applicants, else ``joined``."""
        if not self.is_delivered(tables):
            return "missing"
        has_rows = (
            not tables[self.sources[0]].filter(F.isnotnull(APPLICANT_KEY)).isEmpty()
        )
        return JOINED if has_rows else "empty"

    def fit(
        self, tables: Mapping[str, DataFrame], null_level: bool = True
    ) -> dict[str, Vocabulary]:
        """Fit a vocabulary for each of the block's source tables."""
        return fit_vocabularies(
            {name: tables[name] for name in self.sources}, null_level
        )

    def build(
        self, tables: Mapping[str, DataFrame], vocabularies: Mapping[str, Vocabulary]
    ) -> Block:
        source_tables = [tables[name] for name in self.sources]
        source_vocabularies = [
            vocabularies.get(name, Vocabulary({})) for name in self.sources
        ]
        return self.builder(*source_tables, *source_vocabularies)


HISTORY_BLOCK_SPECS = {
    "bureau": HistoryBlockSpec(("bureau", "bureau_balance"), bureau_block),
    "prev": HistoryBlockSpec(("previous_application",), previous_block),
    "pos": HistoryBlockSpec(("pos_cash_balance",), pos_cash_block),
    "instal": HistoryBlockSpec(("installments_payments",), installment_block),
    "cc": HistoryBlockSpec(("credit_card_balance",), card_block),
}
