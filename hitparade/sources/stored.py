"""Tables that support atomic updates without a transactional table format.

Spark cannot overwrite files that it is reading, and an overwrite that fails halfway loses data.
Updates are therefore copy-on-write: changed partitions are written to a new directory, and then a
small manifest is committed that maps each partition to its current directory. Readers see the
previous snapshot until the commit, and an interrupted update is safe to retry.

Superseded files are retained for an hour for in-flight readers. A run then deletes only the files
that it wrote itself. Files from earlier runs are never deleted, only listed for manual cleanup.
"""

import json
import re
import time
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from hitparade.session import configured
from hitparade.sources.folders import Folder

# Updates spanning more partitions are rebalanced first, to stop every task writing to each one.
_SMALL_PARTITION_COUNT = 4

# Without concurrent writers, Spark sorts each task's rows by partition, even if there is only one.
# With them, only the rows beyond this many partitions are sorted.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

_READERS_GRACE_SECONDS = 3600
_UPDATE_NAME_PATTERN = re.compile(r"([0-9]+)-[0-9a-f]{32}")

# Table path -> directory written by this run -> time it was superseded (None while current).
_OWNED_FOLDERS: dict[str, dict[str, float | None]] = defaultdict(dict)


class StoredTable:
    """A partitioned table with atomic updates, for one writer at a time.

    ``partition`` is the partitioning expression. It must produce non-null numbers or plain names
    with low enough cardinality to list, such as days, buckets or files. A string is treated as a
    literal, which puts all rows in a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | str = "all",
        file_format: str = "parquet",
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._partition = lit(partition).cast("string").alias("part")
        self._format = file_format
        self._data = Folder(spark, f"{path}/data")
        self._manifests = Folder(spark, f"{path}/manifests")
        self._own_folders = _OWNED_FOLDERS[path]
        self._manifest = self._published()

    def _published(self) -> dict:
        if names := self._manifests.names():
            return json.loads(self._manifests.read_text(names[-1]))
        return {"version": 0, "partitions": {}, "progress": {}}

    @property
    def version(self) -> int:
        """The number of committed updates."""
        return self._manifest["version"]

    @property
    def partitions(self) -> set[str]:
        """The non-empty partitions."""
        return set(self._manifest["partitions"])

    @property
    def progress(self) -> Mapping[str, int]:
        """Progress metadata committed with updates, such as completed loads."""
        return self._manifest["progress"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``progress`` records this micro-batch, or a later one, as ``batch_id``."""
        return self.progress.get("batch_id", -1) >= batch_id

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values for the rows in ``df``."""
        return {row.part for row in df.select(self._partition).distinct().collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later updates."""
        selected = (
            self.partitions if partitions is None else self.partitions & set(partitions)
        )
        paths = [
            f"{self._data.path}/{self._folder_of(part)}" for part in sorted(selected)
        ]
        return self._spark.read.schema(self._schema).format(self._format).load(paths)

    def file_sizes(self, partitions: Collection[str]) -> list[int]:
        """Return the size in bytes of each file in the given partitions."""
        folders = map(self._folder_of, partitions)
        return [size for folder in folders for size in self._data.file_sizes(folder)]

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        progress: Mapping[str, int] | None = None,
        into: str | None = None,
    ) -> None:
        """Atomically overwrite ``partitions`` with ``df`` and record ``progress``.

        Rows may create new partitions, but must not belong to an existing one that is not being
        replaced. Pass ``into`` to write all rows to a single partition without rebalancing.
        """
        df = df.select(
            "*", self._partition if into is None else lit(into).alias("part")
        )
        if into is None and not 0 < len(partitions) <= _SMALL_PARTITION_COUNT:
            df = df.hint("rebalance", "part")
        self._publish(partitions, df, progress)

    def _folder_of(self, partition: str) -> str:
        return f"{self._manifest['partitions'][partition]}/part={partition}"

    def _publish(
        self,
        partitions: Collection[str],
        df: DataFrame,
        progress: Mapping[str, int] | None,
    ) -> None:
        version = self.version + 1
        update_id = f"{version}-{uuid4().hex}"
        with configured(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            df.write.partitionBy("part").format(self._format).save(
                f"{self._data.path}/{update_id}"
            )

        written = {
            name.removeprefix("part="): update_id
            for name in self._data.names(update_id)
        }
        # Track the new directories as unreferenced until the manifest is committed.
        self._own_folders |= {
            f"{update_id}/part={part}": time.monotonic() for part in written
        }
        existing = self._manifest["partitions"]
        retained = {
            part: folder for part, folder in existing.items() if part not in partitions
        }
        if conflicts := sorted(written.keys() & retained.keys()):
            raise ValueError(
                f"rows fall into partitions that are not being replaced: {conflicts}"
            )
        manifest = {
            "version": version,
            "partitions": retained | written,
            "progress": {**self.progress, **(progress or {})},
        }
        self._manifests.publish_text(f"{version:012d}.json", json.dumps(manifest))
        stale = self._own_folders.keys() & map(
            self._folder_of, existing.keys() - retained.keys()
        )
        self._manifest = manifest
        self._own_folders |= dict.fromkeys(stale, time.monotonic())
        self._own_folders |= dict.fromkeys(map(self._folder_of, written))
        self.free_space(_READERS_GRACE_SECONDS)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Rewrite affected partitions by applying ``merge_fn`` to their existing and new rows."""
        affected = self.partitions_of(df) if self.partitions else set()
        self.replace(affected, merge_fn(self.read(affected).unionByName(df)), progress)

    def free_space(self, grace_seconds: float = 0) -> None:
        """Delete directories written by this run and superseded at least ``grace_seconds`` ago."""
        cutoff = time.monotonic() - grace_seconds
        expired = [
            name for name, ts in self._own_folders.items() if ts and ts <= cutoff
        ]
        current = self._published()["partitions"] if expired else {}
        for folder in set(expired) - {
            f"{update}/part={part}" for part, update in current.items()
        }:
            self._data.delete(folder)
            del self._own_folders[folder]

    def superseded_folders(self) -> list[str]:
        """List directories that the table no longer references and that its owner may delete."""
        current = self._manifest["partitions"]
        return [
            f"{self._data.path}/{update}/{name}"
            for update in self._data.names()
            if (match := _UPDATE_NAME_PATTERN.fullmatch(update))
            and int(match[1]) <= self.version
            for name in self._data.names(update)
            if current.get(name.removeprefix("part=")) != update
        ]


class LayeredTable(StoredTable):
    """A stored table that supports appends without rewriting existing data.

    Rows belong to an integer ``period``, such as their day. Each update adds one layer (a separate
    partition) to every period that it has rows for.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, period: Column
    ) -> None:
        super().__init__(spark, path, schema, period)

    def layers(self) -> dict[int, list[str]]:
        """Map each non-empty period to its partitions."""
        layers = defaultdict(list)
        for part in sorted(self.partitions):
            layers[int(part.partition("_")[0])].append(part)
        return dict(layers)

    def layers_of(self, periods: Collection[int]) -> list[str]:
        """Return the partitions of the given periods."""
        layers = self.layers()
        return [part for period in periods for part in layers.get(period, [])]

    def periods_of(self, df: DataFrame) -> set[int]:
        """Return the distinct periods for the rows in ``df``."""
        return set(map(int, self.partitions_of(df)))

    def add(
        self,
        df: DataFrame,
        progress: Mapping[str, int] | None = None,
        instead_of: Collection[int] = (),
    ) -> None:
        """Atomically append ``df`` and drop the existing layers of the ``instead_of`` periods."""
        layered = df.withColumn(
            "part", concat(self._partition, lit(f"_{self.version + 1}"))
        )
        self._publish(set(self.layers_of(instead_of)), layered, progress)

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by period to reduce the output file count; large periods are split."""
        return df.select("*", self._partition).hint("rebalance", "part").drop("part")
