"""Tests for the corpus pipeline on sample documents, with one synthetic row for each filter stage to remove."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelworks.llm import queries
from reelworks.llm.frames import store, tokenizer_file
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_df,
    make_edge_case_documents,
    read_sample_rows,
    get_shingles,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, lang string"


def select_dissimilar_documents(data_dir: str) -> list[tuple]:
    """Select long sample documents whose shingle sets have pairwise Jaccard similarity below 0.5."""
    selected = {}
    for row in read_sample_rows(data_dir, "documents", "doc_id", "text", "lang"):
        shingles = get_shingles(split_words(row[1]), 5)
        if len(row[1]) > 2000 and all(
            2 * len(shingles & other) < len(shingles | other)
            for other in selected.values()
        ):
            selected[row] = shingles
    return list(selected)


def test_each_stage_removes_only_its_injected_row(spark, small_sample_dir, tmp_path):
    clean_rows = select_dissimilar_documents(small_sample_dir)
    benchmark_text, (_, text, lang) = (
        "which of these made up words is the answer to the question",
        clean_rows[0],
    )
    injected_rows = {
        "language_id": (9001, "12 34 !!", lang),
        "exact_dedup": (9002, text.replace(" ", "  "), lang),
        "near_dedup": (9003, text + " more", lang),
        "decontamination": (9004, f"{text[:900]} {benchmark_text}.", lang),
    }
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    docs = create_df(spark, clean_rows + list(injected_rows.values()), SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = store(stage(spark, docs, str(tmp_path)))
        assert filtered_df.columns == docs.columns
        assert set(docs.collect()) - set(filtered_df.collect()) == {injected_rows[name]}
        docs = filtered_df
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == {row[0] for row in clean_rows}


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (*row, [None, "a", "b"][i % 3])
            for i, row in enumerate(make_edge_case_documents())
        ],
    ],
)
def test_stages_handle_edge_cases_and_empty_input(spark, small_sample_dir, rows):
    docs = with_clashing_columns(create_df(spark, rows, SCHEMA))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, small_sample_dir))
    assert docs.isEmpty() == (not rows)


EDGE_CASE_DOCUMENTS = make_edge_case_documents()
LONG = EDGE_CASE_DOCUMENTS[9]
LONGER = EDGE_CASE_DOCUMENTS[-1]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [(0, None), (1, ""), (2, " \t\n"), (None, None)]),
        (
            "exact_dedup",
            [
                (1, ""),
                (None, None),
                (5, "one two"),
                (6, "one\x0btwo"),
                (None, "no id here"),
            ],
        ),
        (
            "near_dedup",
            [
                (4, "One"),
                (5, "one two"),
                (6, "one\x0btwo"),
                (None, "no id here"),
                LONGER,
            ],
        ),
        ("decontamination", [(None, "no id here"), (None, "no id here"), LONG, LONGER]),
    ],
)
def test_each_stage_drops_only_expected_edge_case_rows(spark, tmp_path, name, dropped):
    benchmark_items = {
        "item_id": [1, None, 2],
        "text": ["ID, here!", LONG[1][-300:], None],
    }
    pq.write_table(pa.table(benchmark_items), tmp_path / "benchmark.parquet")
    filtered_df = dict(corpus_pipeline.STAGES)[name](
        spark,
        with_clashing_columns(create_df(spark, EDGE_CASE_DOCUMENTS)),
        str(tmp_path),
    )
    assert_same_rows(
        filtered_df,
        [
            (*row, *CLASHING_COLUMNS)
            for row in (Counter(EDGE_CASE_DOCUMENTS) - Counter(dropped)).elements()
        ],
    )


def test_packing_stage_preserves_token_counts_for_edge_cases(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.BPE_TOKENIZER))
    expected = Counter()
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        expected[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    packed_df = corpus_pipeline.pack_sequences(
        spark,
        with_clashing_columns(create_df(spark, EDGE_CASE_DOCUMENTS)),
        str(tmp_path),
    )
    assert_same_rows(packed_df.groupBy("doc_id").sum("length"), list(expected.items()))
