"""The operators with production settings, each exposed as a function of a SparkSession and a data directory."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.llm import (
    chat,
    decontamination,
    exact_dedup,
    fill_in_middle,
    language,
    language_model,
    near_dedup,
    packing,
    personal_data,
    quality,
    sharding,
    token_counts,
    whitening,
)
from reelworks.llm.frames import job, store, text_or_empty, tokenizer_file
from reelworks.sources.tables import table_path

BPE_TOKENIZER = "byte_bpe_50k.json"
WORD_PIECES = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 2048
SHARDS = 40
COMPONENTS = 4


def read(spark: SparkSession, sf_dir: str, table: str = "documents") -> DataFrame:
    """Read all columns of a Parquet table from the data directory."""
    return spark.read.parquet(table_path(sf_dir, table))


def expected_sql(query: str) -> str:
    """Load the reference DuckDB SQL used to verify a query's output independently."""
    return (files(__package__) / "sql" / f"{query}.sql").read_text(encoding="utf-8")


def is_held_out(num_folds: int, fold: int = 1) -> Column:
    """Return whether the CRC-32 of a document's id assigns it to ``fold``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def pack(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of token ids, with a checksum of the ids.

    Each sequence holds a single document chunk, so its ``offset`` is always 0.
    """
    sequences = packing.pack_documents(
        docs, tokenizer_file(BPE_TOKENIZER), END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    offset = F.lit(0).cast("long").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "ids",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the power-of-two-length training sequences."""
    return pack(read(spark, sf_dir)).drop("ids")


@job
def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    return near_dedup.find_near_duplicate_groups(
        read(spark, sf_dir), near_dedup.SimilarityConfig(width=4, threshold=0.85)
    )


def chat_digests(
    turns: DataFrame, segment_turns: int = chat.DEFAULT_SEGMENT_TURNS
) -> DataFrame:
    """Format conversations and return counts and digests derived from each one's text and loss mask."""
    loss_text = chat.extract_loss_text(F.col("text"), F.col("loss_spans"))
    segments = chat.format_conversations(turns, segment_turns=segment_turns).withColumn(
        "loss", loss_text
    )
    # Per-segment digests cannot be combined, so a split conversation must fit in a single row here.
    sorted_segments = F.sort_array(F.collect_list(F.struct("segment", "text", "loss")))
    text_columns = [
        F.array_join(sorted_segments[name], "").alias(name) for name in ("text", "loss")
    ]
    reassembled = segments.where("is_split").groupBy("conv_id").agg(*text_columns)
    conversations = reassembled.union(
        segments.where(~F.col("is_split")).select(*reassembled.columns)
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return conversations.withColumn("turns", chat.parse_turns(F.col("text"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    return token_counts.count_tokens(
        read(spark, sf_dir), token_counts.read_vocabulary(tokenizer_file(WORD_PIECES))
    )


@job
def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least half the item's five-word shingles."""
    return decontamination.find_contamination(
        read(spark, sf_dir), read(spark, sf_dir, "benchmark")
    )


@job
def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a digest of the strict rules' matches."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return personal_data.find_personal_data(read(spark, sf_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.RULES
        ],
        F.sha2(serialize_spans(filter_spans(*personal_data.RULES)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


@job
def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read(spark, sf_dir)
    predictions = language.identify_languages(
        docs, language.fit_identifier(docs.where(~is_held_out(3)))
    )
    return predictions.select(
        "doc_id", is_held_out(3).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


@job
def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the group's canonical document."""
    return exact_dedup.mark_exact_duplicates(read(spark, sf_dir))


@job
def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model, holding out a fifth of them from training."""
    scores, _, model_size = language_model.score_documents(
        read(spark, sf_dir), ~is_held_out(5)
    )
    train_tokens = F.lit(model_size.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


@job
def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle documents into 40 shards balanced by row count, and read their positions back from the output files."""
    return sharding.shuffle_into_shards(read(spark, sf_dir), SHARDS).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


@job
def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's whitened coordinate on each of the first four principal components."""
    vectors = read(spark, sf_dir, "embeddings")
    model = whitening.fit_whitening(vectors, COMPONENTS)
    variance_ratios = F.lit(model.explained.tolist()).cast("array<double>")
    coordinate = F.posexplode("whitened").alias("place", "whitened")
    coordinates = whitening.whiten(vectors, model).select(
        "vec_id", "deviation", coordinate
    )
    return coordinates.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(variance_ratios, "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def infilling_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format, with digests of the transformed and restored texts."""
    restored = fill_in_middle.restore_text(F.col("text"), F.col("form"))
    return fill_in_middle.apply_fim(read(spark, sf_dir)).select(
        "doc_id",
        F.col("characters").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a discriminant, holding out a fifth of the labels from training."""
    held_out = is_held_out(5, fold=0)
    features = store(
        quality.with_text_statistics(read(spark, sf_dir)).select("doc_id", "statistics")
    )
    discriminant = quality.fit_discriminant(
        features, read(spark, sf_dir, "labels").where(~held_out)
    )
    scored = quality.score_quality(features, discriminant)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
