"""Incremental ingestion of CSV exports from a landing folder into the stored catalogue."""

import posixpath
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelworks import catalog
from reelworks.operators.dedupe import dedupe
from reelworks.plans import preparation
from reelworks.plans.quality import rejection_reason
from reelworks.session import default_settings
from reelworks.sources.csv_files import bind_columns, filter_data_records
from reelworks.sources.csv_records import (
    list_files,
    read_folder_records,
    parse_csv_texts,
)
from reelworks.sources.scratch import materialize, scratch_scope
from reelworks.sources.sorted_tables import SortedTable
from reelworks.sources.stored import StoredTable
from reelworks.sources.tables import escape_glob
from reelworks.streaming.runner import RETENTION, Table, get_batch_files, start

# Each batch's file paths are collected to the driver, so cap the number of files.
DEFAULT_FILES_PER_BATCH = 10_000

_FILE_LISTING = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
_COUNT_COLUMNS = ["record_count", "invalid_count"]


class LandingTables:
    """The ``films``, ``quarantine`` and ``files`` tables under ``state_dir``.

    Films are deduplicated to the first valid record by file and record number, regardless of arrival
    order. ``file_id`` maps a file's URI to a unique value used to identify and order files. Ingestion
    is idempotent: every table is keyed, and a film is only replaced by an earlier record. ``films`` is
    range-partitioned by ID, and a batch reads only the ranges and pages covering its IDs.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        file_id: Callable[[Column], Column] = lambda uri: uri,
    ):
        self._spark, self._file_id = spark, file_id

        def init_table(
            table_cls: type[Table], name: str, template_df: DataFrame, *keys: str
        ) -> Table:
            return table_cls(
                spark, posixpath.join(state_dir, name), RETENTION
            ).create_if_absent(template_df.schema, keys)

        empty_files_df = spark.createDataFrame([], "file_id STRING, csv_text STRING")
        empty_df = self._judged(parse_csv_texts(empty_files_df, catalog.COLUMNS))
        self.films = init_table(
            SortedTable, "films", _get_first_valid_records(empty_df), "movie_id"
        )
        self.quarantine = init_table(
            StoredTable, "quarantine", empty_df, *catalog.FILE_ORDER
        )
        self.files = init_table(
            StoredTable, "files", _count_records_per_file(empty_df), "file_id"
        )

    def take_in(self, paths: list[str]) -> None:
        """Upsert the files' valid records and quarantine the rest. Per-file counts are written last."""
        patterns = [escape_glob(path) for path in paths]
        with scratch_scope(self._spark), default_settings(
            self._spark, _listing_parallelism_settings(self._spark)
        ):
            validated_df = materialize(
                self._judged(
                    read_folder_records(self._spark, patterns, catalog.COLUMNS)
                )
            )
            self.quarantine.add(validated_df.where(F.col("reason").isNotNull()))
            deduped_df = materialize(_get_first_valid_records(validated_df))
            position = F.struct(*catalog.FILE_ORDER)
            existing_df = self.films.look_up(deduped_df).select(
                "movie_id", position.alias("stored")
            )
            is_new_or_earlier = F.col("stored").isNull() | (position < F.col("stored"))
            self.films.add(
                deduped_df.join(existing_df, "movie_id", "left").where(
                    is_new_or_earlier
                )
            )
            files_df = list_files(self._spark, patterns).withColumn(
                "file_id", self._file_id(F.col("file_id"))
            )
            self.files.add(
                files_df.join(
                    _count_records_per_file(validated_df), "file_id", "left"
                ).fillna(0, _COUNT_COLUMNS)
            )

    def accounts(self) -> DataFrame:
        """Return per-file counts of total, invalid, duplicate and currently kept records, and of kept films' ratings."""
        kept_counts_df = (
            self.films.read()
            .groupBy("file_id")
            .agg(
                F.count(F.lit(1)).alias("kept_count"),
                F.sum("rating_count").alias("kept_rating_count"),
            )
        )
        stats_df = (
            self.files.read()
            .join(kept_counts_df, "file_id", "left")
            .fillna(0, ["kept_count", "kept_rating_count"])
        )
        duplicate_count = (
            F.col("record_count") - F.col("invalid_count") - F.col("kept_count")
        ).alias("repeat_count")
        return stats_df.select(
            "file_id",
            "record_count",
            "invalid_count",
            duplicate_count,
            "kept_count",
            "kept_rating_count",
        )

    def _judged(self, records_df: DataFrame) -> DataFrame:
        bound_df = bind_columns(filter_data_records(records_df))
        return bound_df.withColumns(
            {"file_id": self._file_id(F.col("file_id")), "reason": rejection_reason()}
        )


@dataclass(frozen=True)
class LandingStream:
    """A started ``query`` and the ``landing`` tables it writes to, which can be read at any time."""

    query: StreamingQuery
    landing: LandingTables

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the per-file ingestion statistics."""
        self.query.awaitTermination()
        return self.landing.accounts()


def watch_folder(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    file_id: Callable[[Column], Column] = lambda uri: uri,
) -> LandingStream:
    """Ingest UTF-8 CSV files as they arrive in ``input_dir`` or its subfolders. Files must appear atomically.

    The stream carries only file paths. Contents go through the regular CSV reader, whatever their size.
    A file has no statistics until its batch has been ingested.
    """
    landing = LandingTables(spark, state_dir, file_id)
    paths_df = _stream_file_paths(
        spark, input_dir, files_per_batch or DEFAULT_FILES_PER_BATCH
    )

    def process_batch(_: DataFrame, batch_id: int) -> None:
        landing.take_in(get_batch_files(spark, state_dir, batch_id))

    return LandingStream(
        start(paths_df, state_dir, process_batch, every=every), landing
    )


def _stream_file_paths(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Return a streaming DataFrame of the file paths under ``input_dir``.

    Throughout its lifetime, a file stream lists files using the config of the session that created it.
    It is therefore created in a copy of ``spark`` and passed back through a global temp view.
    """
    listing_session = spark.newSession()
    view_name = f"arrivals_{uuid.uuid4().hex}"
    for key, value in (
        _listing_parallelism_settings(spark) | spark.conf.getAll
    ).items() - listing_session.conf.getAll.items():
        # Copy storage options as well as SQL settings. Application-level settings cannot be modified.
        if listing_session.conf.isModifiable(key) or not key.startswith("spark."):
            listing_session.conf.set(key, value)
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    listing_session.readStream.load(
        input_dir, "binaryFile", _FILE_LISTING, **options
    ).select("path").createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _listing_parallelism_settings(spark: SparkSession) -> dict[str, str]:
    """Return the config that limits file listing to one task per core.

    Otherwise Spark starts a task per path, and each task's report to the driver is several times its listing's size.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def _get_first_valid_records(validated_df: DataFrame) -> DataFrame:
    valid_df = validated_df.where(F.col("reason").isNull()).drop("reason")
    return dedupe(
        preparation.cast_numeric_columns(valid_df), ["movie_id"], catalog.FILE_ORDER
    )


def _count_records_per_file(validated_df: DataFrame) -> DataFrame:
    return validated_df.groupBy("file_id").agg(
        F.count("*").alias("record_count"), F.count("reason").alias("invalid_count")
    )
