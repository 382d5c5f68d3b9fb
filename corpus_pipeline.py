"""Prepare a training corpus: filter, deduplicate, decontaminate and tokenize the documents.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Stage outputs are written as Parquet, so losing an executor never recomputes more than part of one
stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.cli import main
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.groups import unpack_struct
from riskloom.llm.jobs import (
    PASSAGE_TOKENS,
    TOXICITY_THRESHOLD,
    learn_toxicity,
    tokenize,
)
from riskloom.llm.line_dedup import TemplateTree
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.passage_copies import drop_recurring_lines_preserving_near_duplicates
from riskloom.sources.tables import read_table, write_table
from riskloom.sources.workspace import resolve_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on ``labels``. Keep all if no label is toxic."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.probability(docs.text) < TOXICITY_THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but their first document, and recompute ``n_chars``.

    A passage of over 50 words counts as recurring once it appears in two documents, except in
    near-duplicates, which are dropped whole later. Documents left blank by this stage are dropped;
    those that were already null or blank pass through unchanged.
    """
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    cleaned_df = drop_recurring_lines_preserving_near_duplicates(
        packed_df, TemplateTree(passage_tokens=PASSAGE_TOKENS)
    )
    filtered_df = cleaned_df.filter(
        (cleaned_df.n_lines_dropped == 0) | cleaned_df.text.rlike(r"\S")
    )
    updates = {"text": filtered_df.text, "n_chars": F.length("text").cast("bigint")}
    return unpack_struct(
        filtered_df,
        "row",
        {name: updates[name] for name in updates if name in docs.columns},
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (0.8 similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any ``benchmark`` item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and decoded text."""
    return tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_copies),
    ("decontamination", drop_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each result to ``output``, and return the last."""
    output = resolve_output_folder(spark, output, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output, name)
    return docs


if __name__ == "__main__":
    main(jobs=[run])
