"""Build training sequences from raw documents: language ID, deduplication, decontamination and packing.

Each stage takes the session, the previous stage's output and the data directory. Every stage except
the last filters rows and preserves the schema. Handling of nulls, empty text and duplicate rows is
documented on the operator that each stage calls.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelworks.llm import decontamination, exact_dedup, language, near_dedup, queries
from reelworks.llm.frames import job, store
from reelworks.session import build_session
from reelworks.sources.scratch import new_scratch_path, scratch_scope


@job
def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts with no letters or no clear language."""
    return language.drop_unidentified(docs, language.fit_identifier(docs))


@job
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


@job
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.SimilarityConfig(width=5, threshold=0.8)
    )


@job
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences with power-of-two lengths."""
    return queries.pack(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


@job
def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's result is materialized in shared scratch storage. Only the final result is retained,
    either there or in ``output``, which must be a new directory.
    """
    *filter_stages, (_, last_stage) = STAGES
    output_path = output or new_scratch_path(spark, "corpus")
    with scratch_scope(spark):
        docs = queries.read(spark, sf_dir)
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return store(last_stage(spark, docs, sf_dir), output_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a folder for the sequences that does not exist yet"
    )
    arguments = parser.parse_args()
    sequences = run(
        build_session("corpus-pipeline"), arguments.data_dir, arguments.output
    )
    sequences.groupBy("length").count().orderBy("length").show()
