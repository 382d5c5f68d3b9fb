"""Corpus processing jobs. Each takes a SparkSession and a folder of tables and runs one operator."""

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import map_partitions
from riskloom.llm.bpe import BytePairTokenizer
from riskloom.llm.chat_format import ChatTemplate, format_chats
from riskloom.llm.decontamination import flag_contaminated
from riskloom.llm.exact_dedup import exact_duplicates, sha256
from riskloom.llm.html_text import extract_main_text
from riskloom.llm.language_id import fit_language_model
from riskloom.llm.line_dedup import TemplateTree, drop_recurring_lines
from riskloom.llm.near_dedup import near_duplicate_groups
from riskloom.llm.toxicity import ToxicityModel, fit_toxicity
from riskloom.llm.warc import WebArchive
from riskloom.operators.joins import broadcast_if_small
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.5
PASSAGE_TOKENS = 50


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format ``conversations``, in any supported schema, as training texts with loss spans."""
    return format_chats(read_table(spark, folder, "conversations"))


def audit_chat_format(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, parse them back, and return counts and digests per conversation.

    ``turns_sha256`` covers each role and text, and ``loss_sha256`` the text under the loss mask.
    Hashing is sequential, so a single task streams all chunks of a conversation, holding only one
    in memory at a time.
    """

    def audit_partition(chunks: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, conv_chunks in groupby(chunks, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for chunk in conv_chunks:
                formatted_chars += len(chunk["text"])
                for role, text in template.parse(chunk["text"]):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in chunk["loss_spans"]:
                    loss_text = template.unescape(
                        chunk["text"][span["start"] : span["end"]]
                    )
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    formatted = format_chats(conversations, template)
    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    schema = (
        f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns bigint, "
        "turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    return map_partitions(ordered, audit_partition, schema)


def archive_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write ``pages`` to an indexed web archive, then read back capture metadata for every URL."""
    pages = read_table(spark, folder, "pages")
    archive = WebArchive(resolve_output_folder(spark, output, "archive"))
    archive.write(pages)
    return archive.fetch(pages).selectExpr(
        "page_id",
        "CAST(length(payload) AS bigint) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group ``documents`` by identical text and mark the largest id in each group as kept."""
    groups = exact_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each row in ``pages``, along with its length in code points."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def remove_boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose template recurs across ``documents``.

    A line or run of adjacent lines longer than 50 words counts as a duplicate once it appears in
    two documents, and is kept only in the first.
    """
    tree = TemplateTree(passage_tokens=PASSAGE_TOKENS)
    cleaned = drop_recurring_lines(read_table(spark, folder, "documents"), tree)
    return cleaned.select("doc_id", "text", "n_lines_dropped")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score ``documents`` with a model trained on ``labels``, excluding a 20% ``held_out`` fold."""
    documents = read_table(spark, folder, "documents")
    model = learn_toxicity(documents, read_table(spark, folder, "labels"))
    score = model.probability(documents.text).alias("score")
    scored = documents.select("doc_id", _is_held_out(5, 0), score)
    return scored.withColumn(
        "predicted", (scored.score >= TOXICITY_THRESHOLD).cast("int")
    )


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the 80% training split. Negative labels are only used to estimate the prior."""
    train_labels = labels.filter(~_is_held_out(5, 0))
    prior = train_labels.select(F.avg("toxic")).first()[0] or 0.0
    toxic_ids = broadcast_if_small(train_labels.filter("toxic = 1").select("doc_id"))
    toxic_documents = documents.join(toxic_ids, "doc_id", "left_semi")
    return fit_toxicity(toxic_documents, documents.filter(~_is_held_out(5, 0)), prior)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all ``documents``, excluding a ``held_out`` third from training."""
    documents = read_table(spark, folder, "documents")
    model = fit_language_model(documents.filter(~_is_held_out(3, 1)))
    return model.predict(documents).select(
        "doc_id", _is_held_out(3, 1), "lang_pred", "score"
    )


def tokenize_documents(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode ``documents``, returning token counts and digests of the ids and text."""
    tokenized = tokenize(read_table(spark, folder, "documents"), tokenizer)
    return tokenized.select(
        "doc_id",
        "n_tokens",
        sha256(F.array_join(tokenized.ids.cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        sha256(tokenized.decoded).alias("decoded_sha256"),
    )


def tokenize(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each ``doc_id`` with its token ``ids``, ``n_tokens`` and ``decoded`` text.

    ``tokenizer`` is the path to a tokenizer file and defaults to ``TOKENIZER_FILE`` in
    ``$TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    round_trip = BytePairTokenizer.from_file(documents.sparkSession, path).round_trip(
        documents.text
    )
    return documents.select("doc_id", round_trip.alias("tokens")).selectExpr(
        "doc_id",
        "tokens.ids",
        "CAST(size(tokens.ids) AS bigint) AS n_tokens",
        "tokens.decoded",
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag ``documents`` that contain ``benchmark`` items and report the highest-coverage item."""
    documents = read_table(spark, folder, "documents")
    flagged = flag_contaminated(documents, read_table(spark, folder, "benchmark"))
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "coverage")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster ``documents`` by Jaccard similarity of word bigrams, with a threshold of 0.8."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=2
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")
