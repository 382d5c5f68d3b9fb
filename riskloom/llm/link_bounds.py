"""Prune candidate edges between sets without pairwise comparison and with no false negatives.

Implements the prefix and positional filters of Xiao, Wang, Lin and Yu (WWW 2008). With tokens
sorted rarest first, the overlap of two sets is bounded by the number of tokens each has remaining
from their first common token onward. Pages that share a template but each have too much unique
content are therefore ruled out in linear time.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.groups import add_salt, join_group_totals
from riskloom.sources.workspace import materialize


def find_candidate_endpoints(members: DataFrame, threshold: float) -> DataFrame:
    """Return the ids that may still have an edge to another component, in candidate groups.

    ``members`` contains an ``id``, its ``cluster``, the ``root`` of its current component and its
    distinct ``tokens``. The result lists each ``id`` with every candidate group (``circle``) it
    belongs to. The endpoints of any such edge share a group in which at least one has ``is_anchor``
    set. Groups that overlap, directly or transitively, form one ``family``. Both ``circle`` and
    ``family`` are identified by an id from that family.
    """
    prefix_matches = materialize(
        _match_prefix_tokens(members, Fraction(str(threshold)))
    )
    families = connected_components(prefix_matches.selectExpr("id", "first_id AS root"))
    return prefix_matches.join(families, "id", "left").selectExpr(
        "id", "first_id AS circle", "coalesce(root, id) AS family", "is_anchor"
    )


def _match_prefix_tokens(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each ``id`` with the smallest id (``first_id``) for each of its prefix tokens.

    A prefix token is one that could be the rarest token shared by the endpoints of an edge.
    """

    def build_overlap_condition(other_size: str) -> str:
        denominator = threshold.denominator
        numerator = threshold.numerator
        return f"{denominator + numerator}BD * n_left >= {numerator}BD * (n_tokens + {other_size})"

    token_rows = members.selectExpr(
        "cluster",
        "id",
        "root",
        "xxhash64(tokens) AS version",
        "size(tokens) AS n_tokens",
        "explode(tokens) AS token",
    )
    frequency_window = Window.partitionBy("id", "version").orderBy(
        F.desc("n_holders"), "token"
    )
    ranked = _find_cross_component_tokens(token_rows, n_holders="count(*)").withColumn(
        "n_left", F.dense_rank().over(frequency_window)
    )
    # In the best case, the other set consists of exactly the remaining tokens. The smaller set of
    # an edge is its anchor.
    prefix_tokens = ranked.filter(build_overlap_condition("n_left")).drop(
        "version", "n_holders"
    )
    prefix_tokens = materialize(
        prefix_tokens.withColumn(
            "is_anchor", F.expr(build_overlap_condition("n_tokens"))
        )
    )
    matches = _find_cross_component_tokens(
        prefix_tokens,
        has_anchor="bool_or(is_anchor)",
        smallest="min(n_tokens)",
        first_id="min(id)",
    )
    candidates = matches.filter(f"has_anchor AND {build_overlap_condition('smallest')}")
    return candidates.select("id", "first_id", "is_anchor").distinct()


def _find_cross_component_tokens(token_rows: DataFrame, **aggregates: str) -> DataFrame:
    """Keep tokens found in multiple components of a cluster, adding per-token ``aggregates``."""
    aggregates["is_shared"] = "min(root) < max(root)"
    shared_tokens = join_group_totals(
        add_salt(token_rows, "id"), ["cluster", "token"], "is_shared", **aggregates
    )
    return shared_tokens.drop("is_shared")
