"""Versioned Parquet tables with atomic commits and snapshot isolation for readers.

Every write goes to a new folder under ``data/``. A numbered JSON manifest under ``versions/`` then
lists the folders that make up the table, and readers use the latest manifest. A failed write
therefore leaves the table unchanged, and nothing is ever overwritten. A writer deletes only its
own files; folders left by earlier runs are listed by :meth:`StoredTable.unused_folders`.
Concurrent writers are not supported.
"""

import json
import time
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelworks.functions.columns import as_column
from reelworks.operators.dedupe import dedupe
from reelworks.operators.joins import anti_join
from reelworks.sources.filesystem import Location

# Above this many folders, the newest ones are compacted into one to keep reads cheap.
MAX_FOLDERS = 12


@dataclass(frozen=True)
class RetentionPolicy:
    """Retains a writer's latest ``versions``, plus older ones for ``seconds`` after they are superseded.

    Readers must finish with their snapshot within that period.
    """

    versions: int = 3
    seconds: float = 3600


@dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    keys: list[str]
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class StoredTable:
    """A versioned Parquet table at ``path``.

    Writers can pass commit metadata as ``notes``, such as the last applied batch. It is committed
    atomically with the rows, which lets a job resume idempotently. If ``retention`` is set,
    a long-running writer expires its own superseded versions on commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention: RetentionPolicy | None = None
    ):
        self.spark = spark
        self._root = Location(spark, path)
        self._retention = retention
        self._own_folders: set[str] = set()
        self._own_versions: deque[tuple[_Version, float]] = deque()

    def exists(self) -> bool:
        return self._last_number() is not None

    @property
    def version(self) -> int:
        """The current version number, incremented on every commit."""
        return self._current().number

    @property
    def notes(self) -> dict:
        return self._current().notes

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        current = self._current()
        return self._combine(current, current.folders)

    def create_if_absent(
        self, schema: StructType, keys: Sequence[str] = ()
    ) -> "StoredTable":
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._commit(_Version(0, schema.jsonValue(), list(keys)))
        return self

    def replace(
        self,
        df: DataFrame,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        notes: dict | None = None,
    ) -> None:
        """Replace the table with ``df``. ``check`` validates the written rows and may raise to abort the commit."""
        number = self.version + 1 if self.exists() else 0
        folder = self._write(df, keys, partition_by)
        version = _Version(
            number, df.schema.jsonValue(), list(keys), [folder], notes or {}
        )
        if check is not None:
            check(self._combine(version, version.folders))
        self._commit(version)

    def replace_in_parts(
        self, parts: Sequence[DataFrame], partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the table with ``parts``, written separately and committed atomically. They must share a schema."""
        number = self.version + 1 if self.exists() else 0
        folders = [self._write(part, (), partition_by) for part in parts]
        self._commit(_Version(number, parts[0].schema.jsonValue(), [], folders))

    def add(self, df: DataFrame, notes: dict | None = None) -> None:
        """Append rows, or upsert them if the table has keys, in which case ``df`` must have unique keys.

        An empty ``df`` leaves no data folder, and commits a new version only if ``notes`` is given.
        """
        current = self._current()
        new_folder = self._write(
            df.select(*map(as_column, StructType.fromJson(current.schema).names)),
            current.keys,
        )
        folders = [*current.folders, new_folder]
        if self._combine(current, [new_folder]).isEmpty():
            self._remove_own(folders.pop())
            if notes is None:
                return
        if len(folders) > MAX_FOLDERS:
            keep_count = self._folders_to_keep(folders)
            folders = [
                *folders[:keep_count],
                self._write(self._combine(current, folders[keep_count:]), current.keys),
            ]
            self._remove_own(new_folder)
        self._commit(
            replace(
                current,
                number=current.number + 1,
                folders=folders,
                notes=notes or current.notes,
            )
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from earlier versions and failed writes, for a retention job to delete."""
        active_folders = set(self._current().folders)
        return [
            self._data(name).uri
            for name in (self._root / "data").names()
            if name not in active_folders
        ]

    def _combine(
        self,
        version: _Version,
        folders: list[str],
        prune_scan: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Merge ``folders`` on read. With keys, the latest row wins; only the delta folders are shuffled to find it."""
        schema = StructType.fromJson(version.schema)
        if not folders:
            return self.spark.range(0).select(
                *[F.lit(None).cast(c.dataType).alias(c.name) for c in schema]
            )
        scan_dfs = [
            prune_scan(self.spark.read.schema(schema).parquet(self._data(name).uri))
            for name in folders
        ]
        base_df, *delta_dfs = [
            df.select(*map(as_column, schema.names)) for df in scan_dfs
        ]
        if not version.keys or not delta_dfs:
            return reduce(DataFrame.unionByName, delta_dfs, base_df)
        changes_df = reduce(
            DataFrame.unionByName,
            [df.withColumn("_step", F.lit(n)) for n, df in enumerate(delta_dfs)],
        )
        latest_df = (
            dedupe(changes_df, version.keys, [F.desc("_step")])
            if len(delta_dfs) > 1
            else changes_df
        )
        return anti_join(base_df, changes_df, version.keys).unionByName(
            latest_df.drop("_step")
        )

    def _folders_to_keep(self, folders: list[str]) -> int:
        """Return how many old folders to exclude from compaction for being much larger than all newer ones combined."""
        sizes = [self._data(name).size() for name in folders]
        keep_count = len(folders) - 2
        while keep_count > 0 and sizes[keep_count - 1] <= 2 * sum(sizes[keep_count:]):
            keep_count -= 1
        return keep_count

    def _writer(self, df: DataFrame, keys: Sequence[str]) -> DataFrameWriter:
        """Return the writer for a data folder. Subclasses override this to control the file layout."""
        return df.write

    def _write(
        self, df: DataFrame, keys: Sequence[str], partition_by: Sequence[str] = ()
    ) -> str:
        name = uuid.uuid4().hex
        self._writer(df, keys).parquet(
            self._data(name).uri, partitionBy=list(partition_by) or None
        )
        self._own_folders.add(name)
        return name

    def _remove_own(self, folder: str) -> None:
        if folder in self._own_folders:
            self._own_folders.remove(folder)
            self._data(folder).remove()

    def _commit(self, version: _Version) -> None:
        self._version_file(version.number).create_text(json.dumps(asdict(version)))
        if self._retention is not None:
            self._own_versions.append((version, time.monotonic()))
            self._expire(self._retention)

    def _expire(self, retention: RetentionPolicy) -> None:
        """Delete this writer's expired versions and their unreferenced folders.

        A folder is only referenced by consecutive versions, so it can be deleted once the next version omits it.
        """
        while len(self._own_versions) > max(retention.versions, 1):
            (oldest, _), (successor, superseded_at) = (
                self._own_versions[0],
                self._own_versions[1],
            )
            if time.monotonic() - superseded_at < retention.seconds:
                return
            self._own_versions.popleft()
            self._version_file(oldest.number).remove()
            for folder in set(oldest.folders) - set(successor.folders):
                self._remove_own(folder)

    def _current(self) -> _Version:
        number = self._last_number()
        if number is None:
            raise FileNotFoundError(f"no stored table at {self._root.uri}")
        return _Version(**json.loads(self._version_file(number).read_text()))

    def _last_number(self) -> int | None:
        name = (self._root / "versions").last_name("*.json")
        return None if name is None else int(name.removesuffix(".json"))

    def _version_file(self, number: int) -> Location:
        return self._root / f"versions/{number:012d}.json"

    def _data(self, name: str) -> Location:
        return self._root / f"data/{name}"
