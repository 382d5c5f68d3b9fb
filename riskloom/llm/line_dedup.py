"""Drop the lines whose template recurs across documents, with built-in functions alone.

Lines are sorted into the fixed-depth tree of the Drain log parser (He et al., ICWS 2017): first by
their number of tokens, then by each leading token, where any token with a digit is a wildcard.
Drain then merges the lines of a leaf one by one. Here a leaf is generalised by counting, which does
not depend on any order: a token stays if enough documents have it at that place in that leaf, and
is otherwise a variable field. So "This page was edited by Ann on 3 May" becomes "This page was
edited by <*> on <*> May".

Only hashes are shuffled for most lines. Tokens are counted just in the leaves that hold enough
lines to recur and more than one distinct line, and there once for each of those.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.groups import (
    SALT,
    pack_rows_with_key,
    select_keyed_texts,
    add_salt,
    unpack_struct,
    join_group_totals,
)
from riskloom.operators.joins import broadcast_if_small
from riskloom.sources.workspace import materialize

WILDCARD = "<*>"

_LINE_KEYS = ["leaf", "line"]
_TEMPLATE_KEYS = ["leaf", "template_id"]
_IS_PASSAGE = "(leaf & 1 = 1)"

# Runs of lines lie outside the tree. They share one leaf, which is odd like that of any passage.
_RUN_LEAF = 1


@dataclass(frozen=True)
class TemplateTree:
    """How lines are generalised, and when a template recurs.

    A line has a general template only if ``similarity`` of its tokens without digits stay; any
    other line stands for itself. Prose often starts with the same two words, hence three leading
    tokens.

    A line of more than ``passage_tokens``, if that is given, is a passage. It cannot repeat by
    chance, so it recurs in just two documents; and it is content, so the first of them keeps it.
    A run of adjacent lines with more than that many tokens in all is a passage too, and recurs
    where the same lines follow in the same order. Blank lines do not interrupt a run.
    """

    leading_tokens: int = 3
    similarity: float = 0.7
    min_documents: int = 5
    passage_tokens: int | None = None

    @property
    def quorum(self) -> str:
        """SQL for the number of documents from which a token or a template of a ``leaf`` recurs."""
        return f"if({_IS_PASSAGE}, 2, {self.min_documents})"

    def leaf(self, tokens: Column) -> Column:
        """A hash of the path from the root to a line's leaf, which is odd for a passage."""
        leading = [
            _mask_numeric_token(F.get(tokens, level))
            for level in range(self.leading_tokens)
        ]
        is_passage = F.when(F.size(tokens) > self.passage_tokens, 1).otherwise(0)
        return F.shiftleft(F.xxhash64(F.size(tokens), *leading), 1) + is_passage


class RecurringLines(NamedTuple):
    """The lines whose template recurs, and the text of every template that was considered.

    ``lines`` has the ``document`` (see ``document_key``), the ``line_no`` from 0, the ``leaf`` and
    ``template_id``, the template's ``n_documents``, and the smallest id among those, ``first_id``.
    A line is listed once more for each recurring run that covers it; runs have no template text.
    """

    lines: DataFrame
    templates: DataFrame

    def report(self) -> DataFrame:
        """Each recurring ``template`` with its ``n_documents`` and ``first_id``."""
        counts = self.lines.select(
            *_TEMPLATE_KEYS, "n_documents", "first_id"
        ).distinct()
        texts = self.templates.select(*_TEMPLATE_KEYS, "template").distinct()
        return texts.join(counts, _TEMPLATE_KEYS).drop(*_TEMPLATE_KEYS)


def find_recurring_lines(
    documents: DataFrame,
    tree: TemplateTree = TemplateTree(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> RecurringLines:
    """Find the templates and runs of lines that are in at least ``tree.quorum`` documents."""
    texts = select_keyed_texts(documents, id_column, text_column)
    crowded = materialize(_find_candidate_lines(texts, tree))
    occurrences = crowded.filter(f"size >= {tree.quorum}").drop(
        "size", "rank", "n_tokens"
    )
    templates = materialize(
        _extract_templates(_tokenize_distinct_lines(texts, occurrences), tree)
    )
    # A line that most documents have needs its template in each of its salts.
    places = (
        occurrences.select(*_LINE_KEYS, SALT)
        .distinct()
        .join(templates.drop("template"), _LINE_KEYS)
    )
    lines = join_group_totals(
        materialize(
            occurrences.join(places, [*_LINE_KEYS, SALT]).drop("line", "is_varied")
        ),
        _TEMPLATE_KEYS,
        f"n_documents >= {tree.quorum}",
        n_documents="count(DISTINCT document)",
        first_id="min(document.id)",
    )
    if tree.passage_tokens is not None:
        lines = lines.unionByName(
            _find_recurring_run_lines(crowded, tree.passage_tokens)
        )
    return RecurringLines(lines, templates)


def drop_recurring_lines(
    documents: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every row, without the recurring lines of its text, and their number, ``n_lines_dropped``.

    With ``keep_first``, the document with the smallest id keeps a template's lines, so that a text
    with many copies does not vanish altogether.

    Lines end at a line feed, and those that stay are unchanged. Blank lines always stay, and so do
    null and empty texts. Rows with the same id and text are one document, and are treated alike; a
    null id is an id like any other, but never the smallest. Other columns pass through, except that
    an ``n_lines_dropped`` is replaced. No rows give no rows.
    """
    lines = find_recurring_lines(documents, tree, id_column, text_column).lines
    lines = lines.filter(
        f"NOT (document.id <=> first_id AND ({keep_first} OR {_IS_PASSAGE}))"
    )
    dropped = materialize(
        lines.groupBy("document").agg(F.collect_set("line_no").alias("dropped"))
    )

    keyed = pack_rows_with_key(documents, id_column, text_column)
    joined = keyed.join(broadcast_if_small(dropped), "document", "left")
    return apply_line_drops(joined, text_column)


def apply_line_drops(keyed: DataFrame, text_column: str) -> DataFrame:
    """Unpack each ``row`` without the lines numbered in ``dropped``, and with their count."""
    changes = {
        text_column: F.col("rest"),
        "n_lines_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)),
    }
    return unpack_struct(
        add_remaining_text(keyed, F.col("row")[text_column]), "row", changes
    )


def add_remaining_text(rows: DataFrame, text: Column) -> DataFrame:
    """Add as ``rest`` the text without the lines numbered in ``dropped``, which may be null."""
    split = rows.withColumn("lines", F.when(F.isnotnull("dropped"), _split_lines(text)))
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    rest = F.array_join(
        F.transform(staying, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return split.withColumn("rest", F.coalesce(rest, text))


def _find_candidate_lines(texts: DataFrame, tree: TemplateTree) -> DataFrame:
    """Where the lines are, by hash, whose leaf has enough lines for a template or a run to recur.

    A line's ``rank`` is its place among those of its document that are not blank.
    """
    numbered = F.transform(
        _split_lines(F.col("text")),
        lambda line, i: F.struct(i.alias("line_no"), line.alias("text")),
    )
    filled = F.filter(numbered, lambda line: line["text"].rlike(r"\S"))
    lines = texts.select("document", F.posexplode(filled).alias("rank", "line"))
    tokens = lines.withColumn("tokens", _split_tokens(F.col("line.text")))
    hashed = tokens.select(
        "document",
        "line.line_no",
        "rank",
        F.size("tokens").alias("n_tokens"),
        tree.leaf(F.col("tokens")).alias("leaf"),
        F.xxhash64("tokens").alias("line"),
    )
    least = tree.quorum if tree.passage_tokens is None else min(2, tree.min_documents)
    totals = {"size": "count(*)", "is_varied": "min(line) < max(line)"}
    stored = add_salt(materialize(hashed), "document")
    return add_salt(
        join_group_totals(stored, ["leaf"], f"size >= {least}", **totals), "document"
    )


def _find_recurring_run_lines(crowded: DataFrame, passage_tokens: int) -> DataFrame:
    """The lines of the runs of more than ``passage_tokens`` that two documents have.

    Only the shortest such run from each line on, and up to each line, is hashed. Together these
    cover every longer run, wherever it starts and ends.
    """
    lines = crowded.select("document", "rank", "line_no", "line", "n_tokens")
    own = Window.partitionBy("document")
    placed = lines.distinct().withColumn(
        "end", F.sum("n_tokens").over(own.orderBy("rank"))
    )
    placed = placed.withColumn("start", F.col("end") - F.col("n_tokens"))
    members = F.collect_list(F.struct("rank", "line_no", "line", "start", "end"))
    both = placed.select(
        "document",
        members.over(own.orderBy("start").rangeBetween(0, passage_tokens)).alias(
            "ahead"
        ),
        members.over(own.orderBy("end").rangeBetween(-passage_tokens, 0)).alias(
            "behind"
        ),
    )
    each = both.selectExpr(
        "document", "explode(array(sort_array(ahead), sort_array(behind))) AS run"
    )
    first = F.get("run", 0)
    last = F.element_at("run", -1)
    n_lines = F.size("run")
    is_unbroken = last["rank"] - first["rank"] == n_lines - 1
    is_long = last["end"] - first["start"] > passage_tokens
    runs = each.filter((n_lines > 1) & is_unbroken & is_long).selectExpr(
        "document", "run.line_no AS line_nos", "xxhash64(run.line) AS template_id"
    )
    recurring = join_group_totals(
        add_salt(materialize(runs), "document"),
        ["template_id"],
        "n_documents >= 2",
        n_documents="count(DISTINCT document)",
        first_id="min(document.id)",
    )
    covered = recurring.withColumn("line_no", F.explode("line_nos")).drop("line_nos")
    return covered.withColumn("leaf", F.lit(_RUN_LEAF))


def _tokenize_distinct_lines(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """The tokens of each distinct line, fetched from one of its documents, and how many have it."""
    examples = occurrences.groupBy(*_LINE_KEYS, "is_varied").agg(
        F.count_distinct("document").alias("weight"),
        F.min(F.struct("document", "line_no")).alias("example"),
    )
    wanted = examples.groupBy(F.col("example.document").alias("document")).agg(
        F.collect_list(
            F.struct(*_LINE_KEYS, "is_varied", "weight", "example.line_no")
        ).alias("wanted")
    )
    fetched = texts.join(broadcast_if_small(materialize(wanted)), "document")
    each = fetched.select(_split_lines(F.col("text")).alias("lines"), "wanted")
    each = each.select("lines", F.inline("wanted"))
    tokens = _split_tokens(F.get("lines", "line_no")).alias("tokens")
    return materialize(each.select(*_LINE_KEYS, "is_varied", "weight", tokens))


def _extract_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Each distinct line's ``template``, and a hash of it."""
    varied = lines.filter("is_varied")
    cells = varied.select(
        *_LINE_KEYS, "weight", F.posexplode("tokens").alias("place", "token")
    )
    constant = join_group_totals(
        add_salt(cells.filter(~_has_digit(F.col("token"))), "line"),
        ["leaf", "place", "token"],
        f"support >= {tree.quorum}",
        support="sum(weight)",
    )
    constants = constant.groupBy(*_LINE_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("place", "token"))).alias("constants")
    )
    gap = "token.place - coalesce(get(constants, i - 1).place, -1) - 1"
    general = F.expr(
        f"""array_join(
                transform(constants, (token, i) -> repeat('{WILDCARD} ', {gap}) || token.token), ' '
            ) || repeat(' {WILDCARD}', size(tokens) - element_at(constants, -1).place - 1)"""
    )
    n_literal = F.size(F.filter("tokens", lambda token: ~_has_digit(token)))
    is_similar = F.array_size("constants") >= tree.similarity * n_literal
    # The only line of a leaf gives each of its tokens the same support: its own weight.
    recurs_alone = F.expr(f"NOT is_varied AND weight >= {tree.quorum}") & (
        n_literal > 0
    )
    own = F.when(recurs_alone, F.transform("tokens", _mask_numeric_token)).otherwise(
        F.col("tokens")
    )
    template = F.when(is_similar, general).otherwise(F.array_join(own, " "))
    templates = lines.join(constants, _LINE_KEYS, "left").select(
        *_LINE_KEYS, template.alias("template")
    )
    return templates.withColumn("template_id", F.xxhash64("template"))


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _split_tokens(line: Column) -> Column:
    return F.array_remove(F.split(line, r"\s+"), "")


def _has_digit(token: Column) -> Column:
    return token.rlike("[0-9]")


def _mask_numeric_token(token: Column) -> Column:
    return F.when(_has_digit(token), WILDCARD).otherwise(token)
