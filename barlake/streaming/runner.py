"""Run streaming jobs on an interval or until all available data is processed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barlake.storage.lake import Lake


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler and a reader for the stored result."""

    lake: Lake
    name: str
    stream: DataFrame
    on_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` (e.g. ``"1 minute"``), or else stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.lake.path(f"checkpoints/{self.name}"))
            .foreachBatch(self.on_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start().awaitTermination()
        return self.result()
