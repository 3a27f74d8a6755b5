"""Trigger configuration and lifecycle management for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardtally.operators.frames import rebind_to_session
from wardtally.sources.keyed_table import KeyedTable
from wardtally.sources.tables import stream_table
from wardtally.workspace import scratch_folder


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    ``files_per_batch`` limits the micro-batch size. If ``every`` is a trigger interval such as
    ``"1 minute"``, the stream runs until stopped; otherwise it processes available data and ends.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


class StreamJob:
    """The sources, sinks and checkpoints of a streaming job."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None, pace: Pace
    ) -> None:
        self.spark = spark
        self._data_dir = data_dir
        self._output_dir = output_dir or scratch_folder(spark)
        self._pace = pace

    def read(self, table_name: str) -> DataFrame:
        """Read a table from the data directory as a stream, using its declared schema."""
        return stream_table(
            self.spark, self._data_dir, table_name, self._pace.files_per_batch
        )

    def path(self, output_name: str) -> str:
        """Return the path of the named output."""
        return f"{self._output_dir}/{output_name}"

    def each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a writer that calls ``process_batch`` with each micro-batch and its ID.

        A batch may be replayed after a restart. Each batch is rebound to the job's session, because
        a stateful query disables adaptive query execution in its own session.
        """
        return stream_df.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(
                rebind_to_session(self.spark, df), batch_id
            )
        )

    def keep_current(
        self, aggregate_df: DataFrame, table: KeyedTable
    ) -> DataStreamWriter:
        """Return a writer that upserts the updated rows of a streaming aggregate into ``table``."""
        return self.each_batch(aggregate_df, lambda df, _: table.upsert(df)).outputMode(
            "update"
        )

    def run(self, **writers: DataStreamWriter) -> None:
        """Run the writers concurrently, each resuming from the checkpoint stored under its name.

        If a query fails, the others are stopped and its error is raised.
        """
        queries = []
        try:
            for name, writer in writers.items():
                queries.append(self._start(writer, name))
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        interval = self._pace.every
        configured = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return configured.option(
            "checkpointLocation", self.path(f"progress/{name}")
        ).start()
