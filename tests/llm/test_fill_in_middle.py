"""Tests that fill-in-the-middle (FIM) rotations match string slicing and round-trip exactly."""

import hashlib

import duckdb
import pytest
from hypothesis import assume, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelworks.llm import fill_in_middle, queries
from reelworks.llm.fill_in_middle import FimConfig, apply_fim, restore_text
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_df,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_schema_fields, get_executed_plan


def apply_fim_format(
    text: str, fim_format: str, middle_start: int, middle_end: int
) -> str:
    prefix = f"<P>{text[:middle_start]}"
    middle = f"<M>{text[middle_start:middle_end]}"
    suffix = f"<S>{text[middle_end:]}"
    return prefix + suffix + middle if fim_format == "psm" else suffix + prefix + middle


def reference_fim_row(doc_id: int | None, text: str | None) -> tuple:
    text, digest = (
        text or "",
        hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest(),
    )
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in ("<P>", "<S>", "<M>"))
        or hash_values[2] % 100 >= 90
    ):
        return doc_id, text, "plain", len(text), None, None, text
    middle_start, middle_end = sorted(
        value % (len(text) + 1) for value in hash_values[:2]
    )
    fim_format = "spm" if hash_values[3] % 100 < 20 else "psm"
    return (
        doc_id,
        apply_fim_format(text, fim_format, middle_start, middle_end),
        fim_format,
        len(text),
        middle_start,
        middle_end - middle_start,
        text,
    )


@given(
    st.text("<>PSMaé语😀\x00", max_size=12), st.sampled_from(["psm", "spm"]), st.data()
)
def test_rotations_match_slicing_and_round_trip(text, fim_format, data):
    assume(not any(sentinel in text for sentinel in FimConfig().sentinels))
    middle_start, middle_end = sorted(
        data.draw(st.integers(0, len(text))) for _ in range(2)
    )
    buffer = bytearray(text.encode())
    encoded_sentinels = FimConfig().marks
    fill_in_middle.rearrange(
        buffer, encoded_sentinels, fim_format, middle_start, middle_end
    )
    assert buffer.decode() == apply_fim_format(
        text, fim_format, middle_start, middle_end
    )
    fill_in_middle.restore(buffer, encoded_sentinels, fim_format)
    assert buffer.decode() == text


def test_edge_case_documents_match_reference(spark):
    texts = [
        "has <M> inside",
        "<P",
        "S><",
        "x",
        "é👩‍👩‍👧",
        "aé语😀" * 60_000,
        "x" * 65_535 + "语" * 50_000,
    ]
    rows = [*make_edge_case_documents(), *enumerate(texts * 6, 100)]
    result_df = apply_fim(create_df(spark, rows))
    result_df = result_df.withColumn(
        "restored", restore_text(result_df.text, result_df.form)
    )
    assert_same_rows(result_df, [reference_fim_row(*row) for row in rows])
    assert "Exchange" not in get_executed_plan(result_df)


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(
            queries.expected_sql("infilling_digests")
        ).to_arrow_table()
    actual = queries.infilling_digests(spark, sample_dir).toArrow()
    assert get_schema_fields(actual) == get_schema_fields(expected) and set(
        actual["form"].to_pylist()
    ) == {"plain", "psm", "spm"}
    assert_same_rows(actual, expected)


def test_supports_custom_sentinels_and_extra_columns(spark):
    config = FimConfig(
        seed=5,
        percent=100,
        spm_percent=50,
        sentinels=("<|pre|>", "⟦mid⟧", "<|suffix|>"),
    )
    docs_df = with_clashing_columns(
        create_df(spark, [(n, "a <P> is ordinary here") for n in range(20)])
    )
    result_df = apply_fim(
        docs_df.withColumns({"form": F.lit(1), "first": F.lit(2)}), config
    )
    assert result_df.columns[:-5] == ["doc_id", *CLASHING_COLUMNS, "first"]
    actual_df = result_df.select(
        "form", "first", "digest", restore_text(result_df.text, result_df.form, config)
    ).distinct()
    assert_same_rows(
        actual_df,
        [
            (fim_format, 2, "digest", "a <P> is ordinary here")
            for fim_format in ("psm", "spm")
        ],
    )


def test_replaces_invalid_utf8_before_applying_fim(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    result_df = apply_fim(
        spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    )
    assert result_df.select(
        "characters", restore_text(result_df.text, result_df.form)
    ).first() == (3, "a�b")


def test_empty_input_returns_no_rows(spark):
    assert apply_fim(create_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "sentinels", [("<a>", "<a>", "<b>"), ("|p|", "<m>", "<s>"), ("", "<m>", "<s>")]
)
def test_rejects_overlapping_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        FimConfig(sentinels=sentinels)
