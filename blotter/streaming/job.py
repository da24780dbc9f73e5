"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blotter.storage.scratch import passing_steps
from blotter.storage.table import MicroBatch
from blotter.storage.warehouse import Warehouse


class StreamJob(ABC):
    """Writes the micro-batches of a stream to warehouse tables.

    On restart, Spark replays the unfinished micro-batch with the same batch ID, and each table
    commits a batch ID only once, which gives exactly-once semantics. No job uses a watermark,
    because reports and corrections can arrive years late. Per-incident state therefore never
    expires, and is kept in tables rather than in the executors' state store.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Write one prepared micro-batch. State that the results depend on must be written last."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or `availableNow` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.warehouse.stream_checkpoint(self.name))
            .foreachBatch(self._take)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return `result()`."""
        self.start(stream).awaitTermination()
        return self.result()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with passing_steps(self.warehouse.spark):
            self.apply(batch_df, MicroBatch(self.name, batch_id))
