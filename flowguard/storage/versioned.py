"""A partitioned Parquet table with atomic commits."""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from flowguard.storage import files

# Spark's placeholder for null values in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Rebalance writes to more partitions than this, so that not every task writes to every partition.
_FEW_PARTITIONS = 8
# Data folders and manifests that this process has created and not yet deleted, keyed by table path.
_own_paths: defaultdict[str, set[str]] = defaultdict(set)

Change = str | int | None


class Part(NamedTuple):
    """The immutable set of files that one write added to one partition."""

    write: str
    partition: str


@dataclass
class _Manifest:
    layout: str
    version: int = 0
    parts: list[Part] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    inputs: list[Part] = field(default_factory=list)
    last_batch: int = -1


@dataclass
class VersionedTable:
    """A table that supports read-modify-write jobs, which are unsafe with Spark's overwrite mode.

    Each commit writes to a new folder, then publishes a small manifest listing the table's data
    folders. If a job fails before publishing, the previous snapshot remains readable. Unaffected
    partitions are not rewritten. Only one writer is supported at a time. The partition column must
    be a date or a number; partitions are identified by its string value.

    Replaced data remains readable until the next commit, which deletes it if this process wrote it.
    Data from previous runs is never deleted; use ``retired_folders`` to list unreferenced folders.

    Attributes:
        spread_by: Low-cardinality expression that distributes a partition's writes across tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    spread_by: Column | None = None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given partitions."""
        return self.read_parts(self.parts(partitions))

    def read_parts(self, parts: Collection[Part]) -> DataFrame:
        """Read the given parts of the table."""
        if not parts:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*map(self._folder, parts)).select(self.schema.names)

    def parts(self, partitions: Collection[str] | None = None) -> list[Part]:
        """Return the parts in the current snapshot, optionally filtered by partition."""
        parts = self._manifest().parts
        return [
            part for part in parts if partitions is None or part.partition in partitions
        ]

    def partitions(self) -> set[str]:
        """Return the partition names in the current snapshot."""
        return {part.partition for part in self.parts()}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows in ``df`` belong to."""
        values = df.select(df[self.partition_by].cast("string")).distinct().collect()
        return {NULL_PARTITION if value is None else value for (value,) in values}

    def changes(self) -> list[str]:
        """Return the committed change names, oldest first."""
        return self._manifest().changes

    def inputs(self) -> set[Part]:
        """Return the upstream table parts that this table was last computed from."""
        return set(self._manifest().inputs)

    def size_of(self, part: Part) -> int:
        """Return the total size of a part's files in bytes."""
        return files.size(self.spark, self._folder(part))

    def append(
        self,
        df: DataFrame,
        change: Change = None,
        inputs: Collection[Part] | None = None,
    ) -> None:
        """Append ``df`` to the table. See ``replace`` for ``change`` and ``inputs``."""
        self.replace(df, (), change, inputs)

    def replace(
        self,
        df: DataFrame,
        to_replace: Collection[str | Part] | None = None,
        change: Change = None,
        inputs: Collection[Part] | None = None,
    ) -> None:
        """Overwrite the given partitions or parts with ``df``. Defaults to the entire table.

        Args:
            change: Idempotency key, either a name or a streaming batch ID. A change that is already
                committed is skipped. Batch IDs increase monotonically, so only the last is stored.
            inputs: Upstream parts the table is now computed from, recorded in the same commit.
        """
        previous = self._manifest()
        if change in previous.changes or (
            isinstance(change, int) and change <= previous.last_batch
        ):
            return
        df = df.select(self.schema.names)
        if self.partition_by and not (
            to_replace and len(to_replace) <= _FEW_PARTITIONS
        ):
            salted_df = df.withColumn("_spread", lit(self.spread_by))
            df = salted_df.hint("rebalance", self.partition_by, "_spread").drop(
                "_spread"
            )
        manifest = replace(
            previous,
            parts=_exclude_replaced_parts(previous.parts, to_replace) + self._write(df),
            changes=previous.changes + [change] * isinstance(change, str),
            last_batch=change if isinstance(change, int) else previous.last_batch,
            inputs=previous.inputs if inputs is None else sorted(inputs),
        )
        self._publish(manifest, still_read=previous.parts)

    def drop(self, partitions: Collection[str]) -> None:
        """Drop entire partitions without retaining them for readers of the previous snapshot."""
        manifest = self._manifest()
        self._publish(
            replace(
                manifest, parts=_exclude_replaced_parts(manifest.parts, partitions)
            ),
            still_read=[],
        )

    def retired_folders(self) -> list[str]:
        """List unreferenced data folders, which the owner can purge when no job is running."""
        stored_parts = {
            part
            for write_id in self._values("data")
            for part in self._parts_of(write_id)
        }
        return sorted(map(self._folder, stored_parts.difference(self.parts())))

    def _write(self, df: DataFrame) -> list[Part]:
        write_id = f"w{uuid.uuid4().hex}"
        folder = f"{self.path}/data/write={write_id}"
        df.write.parquet(folder, partitionBy=self.partition_by)
        parts = self._parts_of(write_id)
        _own_paths[self.path].update([folder, *map(self._folder, parts)])
        return parts

    def _parts_of(self, write_id: str) -> list[Part]:
        partitions = (
            self._values(f"data/write={write_id}") if self.partition_by else [""]
        )
        return [Part(write_id, partition) for partition in partitions]

    def _folder(self, part: Part) -> str:
        folder = f"{self.path}/data/write={part.write}"
        return (
            f"{folder}/{self.partition_by}={part.partition}"
            if self.partition_by
            else folder
        )

    def _values(self, folder: str) -> list[str]:
        """Return the values of the ``name=value`` subfolders in one of the table's folders."""
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return [name.partition("=")[2] for name in names]

    def _manifest(self) -> _Manifest:
        names = files.list_names(self.spark, f"{self.path}/manifests")
        layout = f"{self.schema.simpleString()} by {self.partition_by}"
        if not names:
            return _Manifest(layout)
        raw_manifest = json.loads(
            files.read_text(self.spark, f"{self.path}/manifests/{names[-1]}")
        )
        if raw_manifest["layout"].strip() != layout:
            raise ValueError(
                f"{self.path} was made with another layout: {raw_manifest['layout']}"
            )
        parts = {
            key: [Part(*part) for part in raw_manifest[key]]
            for key in ("parts", "inputs")
        }
        return _Manifest(**raw_manifest | parts)

    def _publish(self, manifest: _Manifest, still_read: list[Part]) -> None:
        manifest.version += 1
        folder = f"{self.path}/manifests"
        owned_paths = _own_paths[self.path]
        previous_name, name = (
            f"{manifest.version - offset:010d}.json" for offset in (1, 0)
        )
        files.write_text(self.spark, folder, name, json.dumps(asdict(manifest)))
        owned_paths.add(f"{folder}/{name}")

        retained_paths = {f"{folder}/{previous_name}", f"{folder}/{name}"}
        for part in (*manifest.parts, *still_read):
            retained_paths.update(
                [f"{self.path}/data/write={part.write}", self._folder(part)]
            )
        for path in owned_paths - retained_paths:
            fs, obsolete_path = files.resolve_hadoop_path(self.spark, path)
            fs.delete(obsolete_path, True)
            owned_paths.remove(path)


def _exclude_replaced_parts(
    parts: list[Part], replaced: Collection[str | Part] | None
) -> list[Part]:
    if replaced is None:
        return []
    return [
        part
        for part in parts
        if part not in replaced and part.partition not in replaced
    ]
