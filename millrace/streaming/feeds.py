"""Input feeds for streaming jobs: replay stored logs or tail live ones."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.locations import Location
from millrace.operators.slicing import SLICE, SliceBoundaries
from millrace.sinks.files import write_table
from millrace.sources.logs import Log, read_log

StartQuery = Callable[..., StreamingQuery]
"""Starts the job's query, given trigger arguments and optionally an `after_batch` callback."""

Prepare = Callable[[DataFrame], DataFrame]
"""Row-wise filter and projection that keeps the order column. Replays stage only its output."""

_DELIVERY = "delivery"
# Small row groups let all cores read in parallel, even for a small batch.
_STAGING_OPTIONS = {"parquet.block.size": 4 << 20}


def unchanged(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged. This is the no-op `Prepare` for jobs that need the full log."""
    return rows


class Feed(ABC):
    """Base class for opening logs as streams and running a query over them."""

    can_grow: ClassVar[bool]
    """Whether new input can arrive between runs."""

    keeps_order: ClassVar[bool]
    """Whether the feed guarantees ordering across batches."""

    @abstractmethod
    def open(
        self,
        input_dir: str,
        work_dir: Location,
        logs: Sequence[Log],
        order: str,
        prepare: Prepare,
    ) -> list[DataFrame]:
        """Return one stream per log. The job expects rows in ascending `order` across batches."""

    @abstractmethod
    def consume(self, work_dir: Location, start_query: StartQuery) -> bool:
        """Run the query and return whether the input has permanently ended."""


@dataclass(frozen=True)
class Replay(Feed):
    """Replays complete stored logs in order, in about `batches` batches of similar size.

    More batches are used if a batch would exceed `batch_rows`. With `stop_after`, the run returns
    after that many batches and the next run resumes from there. With `restart_every`, the query
    is stopped and restarted from its checkpoint each time that many batches complete.
    """

    can_grow: ClassVar[bool] = False
    keeps_order: ClassVar[bool] = True

    batches: int = 3
    stop_after: int | None = None
    restart_every: int | None = None
    batch_rows: int = 2_000_000_000

    def __post_init__(self) -> None:
        if self.batches < 1:
            raise ValueError("a replay needs at least one batch")

    def open(
        self,
        input_dir: str,
        work_dir: Location,
        logs: Sequence[Log],
        order: str,
        prepare: Prepare,
    ) -> list[DataFrame]:
        tables = {log.name: read_log(work_dir.spark, input_dir, log) for log in logs}
        (work_dir / "staged").commit(
            "+".join(tables), partial(self._stage, tables, order, prepare)
        )
        reader = work_dir.spark.readStream.option("recursiveFileLookup", True)
        return [
            reader.schema(prepare(df).schema).parquet(
                (work_dir / "inbox" / log).create_folder().path
            )
            for log, df in tables.items()
        ]

    def consume(self, work_dir: Location, start_query: StartQuery) -> bool:
        partition_ids = {
            n
            for log_dir in _staged_log_folders(work_dir).values()
            for n in log_dir.numbers(_DELIVERY)
        }
        pending = sorted(partition_ids)[: self.stop_after]
        for chunk in (
            batched(pending, self.restart_every)
            if pending and self.restart_every
            else [pending]
        ):
            self._run(work_dir, start_query, deque(chunk))
        return len(pending) == len(partition_ids)

    @staticmethod
    def _run(work_dir: Location, start_query: StartQuery, pending: deque[int]) -> None:
        """Run the query once, moving the next staged partition into its inbox after each batch."""

        def deliver_next_partition() -> None:
            if pending:
                partition_id = pending.popleft()
                for log, log_dir in _staged_log_folders(work_dir).items():
                    if (partition := log_dir / f"{_DELIVERY}={partition_id}").exists():
                        partition.move_to(
                            work_dir / "inbox" / log / f"{_DELIVERY}-{partition_id}"
                        )

        deliver_next_partition()
        query = start_query(
            after_batch=deliver_next_partition, processingTime="0 seconds"
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def _stage(
        self,
        tables: Mapping[str, DataFrame],
        order: str,
        prepare: Prepare,
        staging_dir: Location,
    ) -> None:
        """Stage the prepared logs with one partition per batch, all split at the same quantiles."""
        order_values = reduce(
            DataFrame.union, [table.select(order) for table in tables.values()]
        )

        def upper_bounds_expr(num_partitions: int) -> Column:
            quantiles = [i / num_partitions for i in range(1, num_partitions + 1)]
            return F.coalesce(
                F.percentile_approx(order, quantiles, 20 * num_partitions), F.array()
            )

        count, bounds = order_values.agg(
            F.count("*"), upper_bounds_expr(self.batches)
        ).first()
        if count > self.batches * self.batch_rows:
            (bounds,) = order_values.agg(
                upper_bounds_expr(math.ceil(count / self.batch_rows))
            ).first()
        boundaries = SliceBoundaries.before(order, [bound + 1 for bound in bounds[:-1]])
        for name, table in tables.items():
            partitioned = boundaries.assign(prepare(table)).withColumnRenamed(
                SLICE, _DELIVERY
            )
            write_table(
                partitioned, staging_dir / name, split_by=_DELIVERY, **_STAGING_OPTIONS
            )


@dataclass(frozen=True)
class Live(Feed):
    """Reads the files that producers add to each log's directory, oldest first.

    Stops once all available input is processed, unless `poll_every` is set. `ends` declares that
    no more input will arrive, which closes open windows and fires pending deadlines. `sources`
    maps log names to streams, such as Kafka topics, to read instead of their directories.
    """

    can_grow: ClassVar[bool] = True
    keeps_order: ClassVar[bool] = False

    poll_every: str | None = None
    ends: bool = False
    files_per_batch: int | None = None
    sources: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.poll_every and self.ends:
            raise ValueError("a feed that waits for more input cannot also end")

    def open(
        self,
        input_dir: str,
        work_dir: Location,
        logs: Sequence[Log],
        order: str,
        prepare: Prepare,
    ) -> list[DataFrame]:
        streams = [
            self._stream(Location(work_dir.spark, log.path(input_dir)), log)
            for log in logs
        ]
        return [prepare(stream) for stream in streams]

    def consume(self, work_dir: Location, start_query: StartQuery) -> bool:
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        query = start_query(**trigger)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.ends

    def _stream(self, log_dir: Location, log: Log) -> DataFrame:
        if log.name in self.sources:
            return log.conform(self.sources[log.name])
        try:
            log.conform(log_dir.spark.read.parquet(log_dir.path))
        except AnalysisException as error:
            # An empty directory has no schema to validate yet.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return (
            log_dir.spark.readStream.schema(log.columns)
            .options(**options)
            .parquet(log_dir.path)
        )


def _staged_log_folders(work_dir: Location) -> dict[str, Location]:
    """Map each log to its staging directory. Logs read together share a parent directory."""
    staging_dir = work_dir / "staged"
    groups = [name for name in staging_dir.children() if not name.startswith("_")]
    return {
        log: staging_dir / group / log for group in groups for log in group.split("+")
    }


REPLAY = Replay()
