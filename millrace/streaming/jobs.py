"""Run Structured Streaming queries that can stop and resume at any point."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.locations import WorkFolder
from millrace.operators.slicing import MIN_SLICE_ROWS_SETTING
from millrace.scratch import output_folder
from millrace.session import default_settings, empty_dataframe, get_shuffle_partitions
from millrace.sinks.tables import AppendTable
from millrace.sources.logs import Log
from millrace.streaming.batches import MicroBatch
from millrace.streaming.feeds import Feed, Prepare, unchanged

BatchHandler = Callable[[MicroBatch], None]

_log = logging.getLogger(__name__)

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Defaults that apply unless the session overrides them.
_STREAM_SETTINGS = {
    # Keep state on disk, checkpoint only its changes, and skip the reads needed for row counts.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Rows are cached for one batch only, and a small batch should not produce many small files.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Splitting a hot key adds stages to every batch; sorting this many rows in one task is faster.
    MIN_SLICE_ROWS_SETTING: "100000",
}
# On a local filesystem, the default checkpoint file manager spawns several processes per rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamEndedError(RuntimeError):
    """Raised when a job is asked to take more input after finalizing its windows and deadlines."""


class StreamJob:
    """A single run of a streaming job, storing its tables, state and progress under `output`.

    A later run with the same output directory resumes where this one stopped or failed.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None, feed: Feed
    ):
        self.spark = spark
        self.output = output_folder(spark, output_dir)
        self.state = WorkFolder(spark, (self.output / "state").path)
        self._input_dir = input_dir
        self._feed = feed
        self._work = self.output / "progress"
        self._watches_end = False

    def read(
        self, log: Log, prepare: Prepare = unchanged, *, order: str = "seq"
    ) -> DataFrame:
        """Read a log as a stream, validate it against its declared schema and apply `prepare`."""
        return self.read_together(log, order=order, prepare=prepare)[0]

    def read_together(
        self, *logs: Log, order: str, prepare: Prepare = unchanged
    ) -> list[DataFrame]:
        """Read several logs as streams aligned on their shared `order` column."""
        return self._feed.open(self._input_dir, self._work, logs, order, prepare)

    def end_of_input(self) -> DataFrame:
        """Return a stream that emits a single sentinel row when the input ends."""
        self._watches_end = True
        return self.spark.readStream.text((self._work / "end").create_folder().path)

    def run(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        *,
        output_mode: str = "append",
        last_batch: bool = False,
        ordered_by: Sequence[Column | str] = (),
    ) -> None:
        """Call `handler` on each micro-batch, plus a final empty one if `last_batch` is set.

        Order-dependent jobs list their ordering columns in `ordered_by`. An out-of-order live
        batch then fails the job instead of producing incorrect results.
        """
        closed_marker = self._work / "closed"
        end_dir = self._work / "end"
        if closed_marker.exists():
            if self._feed.can_grow:
                raise StreamEndedError(f"the stream at {self.output.path} has ended")
            return

        def handle_in_order(batch: MicroBatch) -> None:
            if ordered_by and not self._feed.keeps_order:
                batch.require_order(ordered_by)
            handler(batch)

        start_query = partial(self._start, stream, handle_in_order, output_mode)
        has_ended = (end_dir / "marker").exists() or self._feed.consume(
            self._work, start_query
        )
        if not has_ended or not (last_batch or self._watches_end):
            return
        end_dir.commit("marker", lambda tmp_file: tmp_file.write_text("end of input\n"))
        if self._watches_end:
            start_query(availableNow=True).awaitTermination()
        if last_batch:
            empty_df = empty_dataframe(self.spark, stream.schema)
            batch = MicroBatch(empty_df, self._next_id(), self.state, is_last=True)
            with self._settings(), batch:
                handler(batch)
        closed_marker.write_text("")

    def fill(
        self, table: AppendTable, stream: DataFrame, output_mode: str
    ) -> DataFrame:
        """Append each micro-batch of `stream` to `table` and return the table's contents."""
        self.run(
            stream,
            lambda batch: table.write(batch.rows, batch.id),
            output_mode=output_mode,
        )
        return table.read()

    def _start(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str,
        after_batch: Callable[[], None] = lambda: None,
        **trigger: object,
    ) -> StreamingQuery:
        interrupted_id = self._next_id("offsets") - 1

        def process_batch(df: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            with MicroBatch(df, batch_id, self.state) as batch:
                if batch_id == interrupted_id:
                    # Sinks skip committed batches, so force evaluation to update the state store.
                    batch.keep(df).count()
                handler(batch)
            _log.info("batch %d took %.1f s", batch_id, time.monotonic() - start_time)
            after_batch()

        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        with self._settings():
            checkpoint = (self._work / "checkpoint").path
            return writer.start(outputMode=output_mode, checkpointLocation=checkpoint)

    def _settings(self) -> AbstractContextManager[None]:
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark))
        }
        disk_settings = _LOCAL_DISK_SETTINGS if self.output.scheme == "file" else {}
        return default_settings(
            self.spark, _STREAM_SETTINGS | disk_settings | shuffle_settings
        )

    def _next_id(self, log_name: str = "commits") -> int:
        """Return the ID after the last batch in the given checkpoint log, or 0 if it is empty."""
        entries = (self._work / "checkpoint" / log_name).children()
        return max((int(name) for name in entries if name.isdigit()), default=-1) + 1
