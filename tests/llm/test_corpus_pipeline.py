"""Tests for the corpus pipeline, using a synthetic corpus with a known case for each stage."""

import random

import pyarrow as pa
from pyarrow import parquet

import corpus_pipeline
from tests.awkward_tables import write
from tests.llm.support import make_documents_df, generate_words
from tests.support import collect_by_key

FOOTER_TEMPLATE = "Subscribe to our letter, issue {}"


def make_corpus() -> dict[str, pa.Table]:
    rng = random.Random(8)
    texts = {doc_id: " ".join(generate_words(rng, 120)) for doc_id in range(300)}
    benchmark_item = " ".join(generate_words(rng, 30))
    for doc_id in range(200, 260):
        texts[doc_id] += " zqurg wyxxer vrutz"
    for doc_id in range(10, 20):
        texts[doc_id] += f"\n{FOOTER_TEMPLATE.format(doc_id)}"
    texts |= {
        20: FOOTER_TEMPLATE.format(20),
        31: texts[30],
        32: f"{texts[30]} more",
        50: None,
        51: "",
    }
    texts[40] += f" {benchmark_item}"
    doc_ids = [*texts, 60]
    documents = {
        "doc_id": doc_ids,
        "text": [texts[doc_id] for doc_id in doc_ids],
        "n_chars": [len(texts[doc_id] or "") for doc_id in doc_ids],
        **dict.fromkeys(
            ["score", "row", "n_lines_dropped", "kept", "ids"], ["own"] * len(doc_ids)
        ),
    }
    labels = {
        "doc_id": list(texts),
        "toxic": [int(200 <= doc_id < 260) for doc_id in texts],
    }
    benchmark = {"item_id": [0], "text": [benchmark_item]}
    tables = {"documents": documents, "labels": labels, "benchmark": benchmark}
    return {name: pa.table(columns) for name, columns in tables.items()}


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    tables = make_corpus()
    encoded_df = corpus_pipeline.run(
        spark, write(tmp_path / "in", tables), str(tmp_path / "out")
    )
    remaining_ids = set(range(300))
    removed_ids_by_stage = [set(range(200, 260)), {20}, {31, 32}, {40}]
    for (name, _), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        stage_output = parquet.read_table(tmp_path / "out" / f"{name}.parquet")
        assert stage_output.column_names == tables["documents"].column_names
        assert set(stage_output["doc_id"].to_pylist()) == (
            remaining_ids := remaining_ids - removed_ids
        ), name

    rows = {row["doc_id"]: row for row in stage_output.to_pylist()}
    assert [
        doc_id for doc_id, row in rows.items() if "Subscribe" in (row["text"] or "")
    ] == [10]
    assert (
        rows[11]["n_chars"] == len(rows[11]["text"])
        and rows[11]["n_lines_dropped"] == "own"
    )
    encoded_rows = collect_by_key(encoded_df, "doc_id")
    assert {
        doc_id for doc_id in remaining_ids if encoded_rows[doc_id].n_tokens == 0
    } == {50, 51}


def test_deduplicates_passages_without_leaving_near_duplicate_fragments(spark):
    rng = random.Random(9)
    quote, story, a, b, c, d = (
        " ".join(generate_words(rng, n)) for n in (77, 200, 40, 40, 40, 40)
    )
    texts = {
        1: f"{a}\n{quote}",
        2: f"{quote}\n{b}",
        3: f"{quote}\n{b} edited",
        4: f"{story}\n{c}",
        5: f"{story}\n{c.upper()} edited",
        6: f"{d}\n{story}",
        7: quote,
    }
    cleaned_df = corpus_pipeline.drop_boilerplate(
        spark, make_documents_df(spark, texts.items()), ""
    )
    distinct_texts = {1: texts[1], 2: b, 4: texts[4], 6: d}
    assert dict(cleaned_df.collect()) == distinct_texts | {5: texts[5]}
    assert (
        dict(corpus_pipeline.drop_copies(spark, cleaned_df, "").collect())
        == distinct_texts
    )


def test_empty_tables(spark, tmp_path):
    input_dir = write(
        tmp_path, {name: table[:0] for name, table in make_corpus().items()}
    )
    assert corpus_pipeline.run(spark, input_dir).collect() == []
