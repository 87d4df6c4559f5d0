"""Test the longest-match WordPiece automaton against a greedy reference and the tokenizers library."""

from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, models, pre_tokenizers

from reelworks.llm import queries
from reelworks.llm.frames import tokenizer_file
from reelworks.llm.token_counts import WordPieceCounter, count_tokens, read_vocabulary
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_executed_plan

PIECES = strategies.text("abc", min_size=1, max_size=4)


def count_greedy_tokens(word: str, vocabulary: set[str]) -> int | None:
    start = token_count = 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if prefix + word[start:end] in vocabulary
        ]
        if not ends:
            return None
        start, token_count = max(ends), token_count + 1
    return token_count


@settings(max_examples=500, deadline=None, database=None)
@given(
    strategies.sets(PIECES),
    strategies.sets(PIECES, max_size=25),
    strategies.text("abc", min_size=1, max_size=12),
)
def test_automaton_matches_greedy_reference(initial_pieces, continuation_pieces, word):
    vocabulary = initial_pieces | {"##" + piece for piece in continuation_pieces}
    assert WordPieceCounter(vocabulary).count(word) == count_greedy_tokens(
        word, vocabulary
    )


def test_failure_transition_emits_multiple_tokens():
    assert (
        WordPieceCounter(["a", "abcdx", "##b", "##c", "##cdy", "##dz"]).count("abcdz")
        == 4
    )


def test_query_matches_word_piece_tokenizer(spark, small_sample_dir):
    vocabulary = ["[UNK]", *read_vocabulary(tokenizer_file(queries.WORD_PIECES))]
    model = models.WordPiece(
        {piece: i for i, piece in enumerate(vocabulary)}, max_input_chars_per_word=10**6
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    expected = []
    for doc_id, text in read_sample_rows(
        small_sample_dir, "documents", "doc_id", "text"
    ):
        encoding = tokenizer.encode(text)
        expected.append(
            (
                doc_id,
                len(set(encoding.word_ids)),
                len(encoding.ids),
                encoding.ids.count(0),
            )
        )
    counts = queries.word_piece_counts(spark, small_sample_dir)
    assert_same_rows(counts, expected)
    assert "Exchange" not in get_executed_plan(counts)


def test_count_tokens_handles_edge_case_rows(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("one\nx\n##xx\n##x\n,\n")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    rows = [
        (1, None),
        (2, ""),
        (None, "one,one　two"),
        (4, "x" * 200_001),
        (4, "x" * 200_001),
        (5, "xxxy"),
    ]
    expected = [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (None, 4, 4, 1),
        (4, 1, 100_001, 0),
        (4, 1, 100_001, 0),
        (5, 1, 1, 1),
    ]
    assert_same_rows(
        count_tokens(with_clashing_columns(create_df(spark, rows)), vocabulary),
        expected,
    )
    assert len(
        count_tokens(create_df(spark, make_edge_case_documents()), []).collect()
    ) == len(make_edge_case_documents())
    assert count_tokens(create_df(spark, []), vocabulary).collect() == []
