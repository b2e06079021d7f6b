"""Base class for live tables: start a streaming query and apply each micro-batch exactly once.

Input can arrive arbitrarily late and no row may be dropped, so watermarks are not used. State that
grows with the data is kept in the stored tables rather than the state store. Spark replays an
incomplete micro-batch with the same batch id, and the tables skip batches already committed.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from regionflow.session import temporary_settings
from regionflow.sources.keyed_table import KeyedTable
from regionflow.sources.tables import write_table


class LiveTable(ABC):
    """A materialized view over input streams, with its data and checkpoint stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose output is passed to :meth:`apply` in update mode."""

    @abstractmethod
    def apply(self, batch_id: str, changes: DataFrame) -> None:
        """Write one micro-batch to the stored tables. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the currently stored result."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(lambda changes, batch_id: self.apply(str(batch_id), changes))
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        # A streaming query copies the session config when it starts.
        with temporary_settings(self.spark, self._stream_settings()):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all input received since the last checkpoint and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def _stream_settings(self) -> Mapping[str, str]:
        """Return the session config overrides for this streaming query."""
        return {}

    def _open(
        self, name: str, schema: str, keys: Sequence[str], **table_options: Any
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, **table_options
        )

    def _stage(self, changes: DataFrame) -> DataFrame:
        """Materialize a micro-batch so it can be read repeatedly without recomputation.

        Stateful queries must call this even if the batch is already committed, because streaming
        state only advances when the batch is computed.
        """
        path = f"{self.folder}/current_batch"
        # The query's cloned session may have adaptive query execution (AQE) disabled.
        return self.spark.read.schema(write_table(changes, path).schema).parquet(path)
