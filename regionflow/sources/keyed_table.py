"""A partitioned Parquet table that applies each labelled batch of changes exactly once.

Each batch writes to its own folder and is committed once Spark writes the ``_SUCCESS`` marker.
Nothing is modified in place, so a job can be interrupted safely. A batch reads only the partitions
that its keys map to and writes only the changed rows; readers take the latest row per key
(merge-on-read). A partition that has accumulated several versions is compacted by the next batch
that touches it. Only one writer at a time is supported.
"""

import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.filesystem import find_paths
from regionflow.operators.skew import lookup

# Maximum number of version folders to merge when reading a partition.
MAX_LIVE_VERSIONS = 8

_BATCH_LABEL_PATTERN = r"[\w.-]+"
_COMPLETE_FOLDER = re.compile(
    rf"(version=(\d+)/kind=(\w+)/parts=(\d+)/batch=({_BATCH_LABEL_PATTERN}))/_SUCCESS$"
)
_PARTITION_FOLDER = re.compile(r"part=(\d+)/whole=(\w+)$")


def id_ranges(column: str, width: int = 1024) -> str:
    """Return a ``cluster_by`` expression that co-locates consecutive ids."""
    return f"{column} DIV {width}"


def _default_partitions(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions, 2 * spark.sparkContext.defaultParallelism)


class KeyedTable:
    """A table at ``path`` with the DDL ``schema`` and the primary key ``keys``.

    Rows are hash-partitioned by key, or by ``cluster_by``, a SQL expression over the key columns.
    When new keys are close together, as run ids are, clustering by range limits a batch to a few
    partitions. The first batch fixes the number of ``partitions``, which by default scales with
    the cluster size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        cluster_by: str | None = None,
        partitions: int | None = None,
        max_live_versions: int = MAX_LIVE_VERSIONS,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._cluster_by = cluster_by or ", ".join(keys)
        self._partitions = partitions or _default_partitions(spark)
        self._max_live_versions = max_live_versions
        self._batches: list[str] = []
        self._live: dict[int, list[str]] = {}
        self._superseded: list[str] = []

        markers = find_paths(spark, f"{path}/version=*/kind=*/parts=*/batch=*/_SUCCESS")
        commits = [_COMPLETE_FOLDER.search(marker).groups() for marker in markers]
        for folder, _, kind, num_partitions, batch_id in sorted(
            commits, key=lambda commit: int(commit[1])
        ):
            self._partitions = int(num_partitions)
            self._register(batch_id, kind, f"{path}/{folder}")

    @property
    def batches(self) -> list[str]:
        """The ids of the committed batches, in commit order."""
        return list(self._batches)

    def superseded_folders(self) -> list[str]:
        """Return the folders that are no longer read and can be deleted by a retention job."""
        return list(self._superseded)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the clustering keys in ``matching``."""
        if matching is None:
            return self._current(self._stored(self._live), self._live)
        partition_ids = self._touched_by(matching)
        return self._current(self._matching(partition_ids, matching), partition_ids)

    def replace(self, batch_id: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, unless ``batch_id`` is already committed."""
        self._commit(batch_id, "full", df, ())

    def upsert(self, batch_id: str, df: DataFrame) -> None:
        """Upsert ``df`` (at most one row per key), unless ``batch_id`` is already committed."""
        if to_compact := self._crowded() and self._crowded() & self._touched_by(df):
            updates = df.withColumn("version", F.lit(len(self._batches)))
            df = self._newest(self._stored(to_compact).unionByName(updates))
        self._commit(batch_id, "changes", df, to_compact)

    def merge(
        self, batch_id: str, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``df`` into the existing rows by key, unless ``batch_id`` is already committed.

        ``combine`` receives the union of existing and new rows and reduces it to one row per key.
        It must leave keys with a single row unchanged. ``df`` may be evaluated more than once.
        """
        if batch_id in self._batches:
            return
        partition_ids = self._touched_by(df)
        to_compact = partition_ids & self._crowded()
        matched = self._matching(partition_ids - to_compact, df.select(*self._keys))
        existing = self._current(
            matched.unionByName(self._stored(to_compact)), partition_ids
        )
        self._commit(batch_id, "changes", combine(existing.unionByName(df)), to_compact)

    @property
    def _part(self) -> str:
        return f"pmod(xxhash64({self._cluster_by}), {self._partitions})"

    def _touched_by(self, df: DataFrame) -> set[int]:
        """Return the ids of the non-empty partitions that the rows of ``df`` map to."""
        if not self._live:
            return set()
        partition_rows = df.selectExpr(self._part).distinct().collect()
        return {part for [part] in partition_rows} & self._live.keys()

    def _crowded(self) -> set[int]:
        return {
            part
            for part, folders in self._live.items()
            if len(folders) >= self._max_live_versions
        }

    def _stored(self, partition_ids: Collection[int]) -> DataFrame:
        """Read all live row versions in the given partitions, including the ``version`` column."""
        schema = f"{self._schema}, version int"
        folders = [folder for part in partition_ids for folder in self._live[part]]
        if not folders:
            # limit(0) tells the optimizer that the relation is empty, so it prunes the branch.
            return self._spark.createDataFrame([], schema).limit(0)
        partition_cols = ("kind", "parts", "batch", "part", "whole")
        reader = self._spark.read.schema(
            schema + "".join(f", {name} string" for name in partition_cols)
        )
        return (
            reader.option("basePath", self._path)
            .parquet(*folders)
            .drop(*partition_cols)
        )

    def _matching(self, partition_ids: Collection[int], keys: DataFrame) -> DataFrame:
        return lookup(
            self._stored(partition_ids), keys.distinct(), keys.columns, "left_semi"
        )

    def _current(self, df: DataFrame, partition_ids: Collection[int]) -> DataFrame:
        has_multiple_versions = any(len(self._live[part]) > 1 for part in partition_ids)
        return self._newest(df) if has_multiple_versions else df.drop("version")

    def _newest(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != "version"]
        values = F.struct(*[name for name in columns if name not in self._keys])
        latest = df.groupBy(*self._keys).agg(
            F.max_by(values, "version").alias("newest")
        )
        return latest.select(*self._keys, "newest.*").select(*columns)

    def _commit(
        self, batch_id: str, kind: str, df: DataFrame, compacted: Collection[int]
    ) -> None:
        """Commit a new version. ``df`` must contain every row of the ``compacted`` partitions."""
        if not re.fullmatch(_BATCH_LABEL_PATTERN, batch_id):
            raise ValueError(
                f"a batch label has to be usable as a folder name: {batch_id!r}"
            )
        if batch_id in self._batches:
            return
        version_path = (
            f"version={len(self._batches)}/kind={kind}/parts={self._partitions}"
        )
        folder = f"{self._path}/{version_path}/batch={batch_id}"
        partitioned = df.withColumn("part", F.expr(self._part)).hint(
            "rebalance", "part"
        )
        writer = partitioned.withColumn(
            "whole", F.col("part").isin(list(compacted))
        ).write
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(folder, mode="overwrite", partitionBy=["part", "whole"])
        self._register(batch_id, kind, folder)

    def _register(self, batch_id: str, kind: str, folder: str) -> None:
        self._batches.append(batch_id)
        matches = map(
            _PARTITION_FOLDER.search,
            find_paths(self._spark, f"{folder}/part=*/whole=*"),
        )
        written = {int(match[1]): match for match in matches}
        for part in list(self._live):
            if kind == "full" or (part in written and written[part][2] == "true"):
                self._superseded += self._live.pop(part)
        for part, match in written.items():
            self._live.setdefault(part, []).append(f"{folder}/{match[0]}")
