"""Tests for sequence packing and batch tokenization against encoding each text individually."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from reelworks.llm import queries
from reelworks.llm.frames import tokenizer_file
from reelworks.llm.packing import pack_documents
from reelworks.llm.tokenizing import BatchTokenizer
from reelworks.llm.words import WordCache
from tests.llm.corpus import (
    create_df,
    generate_words,
    make_edge_case_documents,
    read_sample_rows,
    with_clashing_columns,
)

TOKENIZER_PATH = tokenizer_file(queries.BPE_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
BATCH_TOKENIZER = BatchTokenizer(TOKENIZER.to_str())
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "The",
    "'s",
    "'",
    "7",
    ".",
    "é",
    " ",
    "\u0085",
    "　",
    "甲",
    "<|endoftext|>",
]


def encode_text(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(tokenizer: BatchTokenizer, texts: list[str]) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def expected_pieces(rows, max_length: int):
    for doc_id, text in rows:
        ids = [*encode_text(text), 1]
        start = 0
        length = max_length
        while start < len(ids):
            while length > len(ids) - start:
                length //= 2
            yield doc_id, start, length, len(ids), np.array(
                ids[start : start + length], "<u4"
            ).tobytes()
            start += length


@settings(max_examples=300, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(BATCH_TOKENIZER, texts) == [encode_text(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = ["Two  Words\nand more", "", "é 甲"]
    assert encode_texts(BatchTokenizer(tokenizer.to_str()), texts) == [
        encode_text(text, tokenizer) for text in texts
    ]


def test_full_cache_returns_all_results():
    cache = WordCache(lambda words: map(len, words), capacity=3, longest=4)
    for _ in range(3):
        words = sorted({word.encode() for word in generate_words(random.Random(1), 20)})
        assert cache.results(pa.array(words)) == [len(word) for word in words]


@pytest.mark.parametrize("max_length", [1, 2048])
def test_packs_each_token_into_exactly_one_power_of_two_sequence(
    spark, tmp_path, max_length
):
    rows = [
        row
        for row in make_edge_case_documents()
        if max_length > 1 or len(row[1] or "") < 100
    ]
    docs = with_clashing_columns(create_df(spark, rows))
    packed = pack_documents(
        docs, TOKENIZER_PATH, 1, max_length, str(tmp_path / "out")
    ).collect()
    actual = Counter(
        (row.doc_id, row.start, row.length, row.doc_tokens, bytes(row.ids))
        for row in packed
    )
    assert actual == Counter(expected_pieces(rows, max_length))
    assert len({row.sequence_id for row in packed}) == len(packed)
    assert {path.name for path in (tmp_path / "out").glob("length=*")} == {
        f"length={row.length}" for row in packed
    }


def test_reused_workers_encode_correctly_across_tokenizers(spark):
    rng = random.Random(2)
    rows = [(doc_id, " ".join(generate_words(rng, 12))) for doc_id in range(96)]
    docs = create_df(spark, rows).repartition(24)
    for path in (TOKENIZER_PATH, tokenizer_file("word_bpe_49k.json")):
        tokenizer, actual = Tokenizer.from_file(path), {
            doc_id: [] for doc_id, _ in rows
        }
        for row in pack_documents(docs, path, 1).orderBy("start").collect():
            actual[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        assert actual == {
            doc_id: [*encode_text(text, tokenizer), 1] for doc_id, text in rows
        }


def test_handles_empty_input_and_rejects_non_power_of_two_lengths(spark):
    assert pack_documents(create_df(spark, []), TOKENIZER_PATH, 1).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(create_df(spark, []), TOKENIZER_PATH, 1, max_length=1000)


def test_invalid_utf8_is_tokenized_as_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert {
        row.doc_tokens for row in pack_documents(docs, TOKENIZER_PATH, 1).collect()
    } == {len(encode_text("a�b")) + 1}


def test_query_returns_each_sequence_with_checksum(spark, small_sample_dir):
    sequences = expected_pieces(
        read_sample_rows(small_sample_dir, "documents", "doc_id", "text"), 2048
    )
    expected = [
        (doc_id, start, length, zlib.crc32(ids), total, 0)
        for doc_id, start, length, total, ids in sequences
    ]
    assert sorted(
        queries.packed_sequences(spark, small_sample_dir).drop("sequence_id").collect()
    ) == sorted(expected)
