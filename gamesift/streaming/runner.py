"""Streaming file sources and a runner for checkpointed streaming queries."""

from collections import Counter
from dataclasses import dataclass
from datetime import datetime, timedelta
from threading import Event, Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.types import StructType

from gamesift.functions.times import EPOCH, epoch_millis
from gamesift.session import temporarily
from gamesift.sources.files import Folder
from gamesift.sources.inputs import SCHEMAS, Inputs
from gamesift.sources.scratch import materialize
from gamesift.sources.tables import Table
from gamesift.sources.warehouse import Warehouse
from gamesift.streaming.clock import (
    WATERMARK_SETTINGS,
    END_OF_STREAM,
    build_ticks_with_holds,
    holds,
)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
LAST_EVENT_SECONDS = 60
_start_lock = Lock()


class LateRowsDropped(RuntimeError):
    """Raised when the watermark drops out-of-order rows, leaving the output incomplete."""


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    By default the query processes all available input in one batch and stops. `bytes_per_batch` or `files_per_batch`
    splits that input into several micro-batches within one run. `poll_seconds` keeps the query running afterwards.
    `is_final` marks the end of the input, so that the remaining windows are finalized as well.
    """

    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    poll_seconds: int | None = None
    is_final: bool = False

    def __post_init__(self) -> None:
        if self.is_final and self.poll_seconds:
            raise ValueError("a stream that keeps polling has no final run")
        if self.files_per_batch and self.bytes_per_batch:
            raise ValueError("a batch is limited either by files or by bytes")


@dataclass(frozen=True)
class Feed:
    """A source of Parquet files arriving under a path or glob. Adds each file's modification time as `file_time`."""

    spark: SparkSession
    path: str
    schema: StructType | str
    is_nested: bool = False

    @classmethod
    def of_input(cls, inputs: Inputs, table: str) -> "Feed":
        # A streaming file source requires a directory or a glob, so match a single file with a glob.
        is_directory = Folder(inputs.spark, inputs.path(table)).exists()
        path = (
            inputs.path(table)
            if is_directory
            else f"{inputs.data_dir}/{{{table}}}.parquet"
        )
        return cls(inputs.spark, path, SCHEMAS[table])

    @classmethod
    def of_appends(cls, table: Table) -> "Feed":
        """Create a feed of the rows appended to a table, excluding its partition column."""
        file_schema = StructType(
            [
                field
                for field in table.current().schema
                if field.name != table.layout.partition
            ]
        )
        return cls(table.spark, table.appended_files, file_schema, is_nested=True)

    def stream(self, pace: Pace) -> DataFrame:
        limits = {
            "maxFilesPerTrigger": pace.files_per_batch,
            "maxBytesPerTrigger": pace.bytes_per_batch,
        }
        return self._read(
            self.spark.readStream.options(
                **{name: limit for name, limit in limits.items() if limit}
            )
        )

    def so_far(self) -> DataFrame:
        return self._read(self.spark.read)

    def may_take_several_batches(self, pace: Pace) -> bool:
        if not (pace.files_per_batch or pace.bytes_per_batch):
            return False
        return Folder(self.spark, self.path).total_bytes() > (pace.bytes_per_batch or 0)

    def _read(self, reader) -> DataFrame:
        df = (
            reader.schema(self.schema)
            .option("recursiveFileLookup", self.is_nested)
            .parquet(self.path)
        )
        return df.withColumn("file_time", F.col("_metadata.file_modification_time"))


class StreamJob:
    """A single run of a named streaming query whose checkpoint and output are stored in a warehouse."""

    def __init__(self, warehouse: Warehouse, name: str, pace: Pace = Pace()):
        self.spark = warehouse.spark
        self.output_path = f"{warehouse.stream_path(name)}/output"
        self._pace = pace
        self._checkpoint = f"{warehouse.stream_path(name)}/checkpoint"
        self._clock = Folder(self.spark, f"{warehouse.stream_path(name)}/clock")
        self._backlog_end: datetime | None = None

    def read_with_ticks(
        self, feed: Feed, arrival_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the feed as a stream, along with ticks derived from `arrival_col` for `with_tick_watermark`."""
        stream = feed.stream(self._pace)
        ticks = stream.select(arrival_col)
        self._clock.create()
        if feed.may_take_several_batches(self._pace):
            # Rows older than the last published tick are already processed and can be skipped using file statistics.
            last_tick_ms = max(
                (int(name.partition("_")[0]) for name in self._clock.names()), default=0
            )
            backlog = feed.so_far().where(
                F.col(arrival_col) >= F.timestamp_millis(F.lit(last_tick_ms))
            )
            backlog_holds = materialize(holds(backlog, arrival_col), "holds")
            max_arrival_ms = backlog_holds.agg(F.unix_millis(F.max("latest"))).first()[
                0
            ]
            self._backlog_end = EPOCH + timedelta(
                milliseconds=max_arrival_ms or last_tick_ms
            )
            ticks = build_ticks_with_holds(stream, arrival_col, backlog_holds)
        published_ticks = self.spark.readStream.text(self._clock.path).select(
            F.timestamp_millis(F.col("value").cast("bigint"))
        )
        return stream, ticks.union(published_ticks)

    def read_output(self) -> DataFrame:
        return self.spark.read.parquet(self.output_path)

    def append(self, df: DataFrame) -> dict[str, str]:
        """Write the stream to the output path. Spark's file sink provides exactly-once semantics."""
        self.run(df.writeStream.format("parquet").option("path", self.output_path))
        return {"output": self.output_path}

    def run(self, writer: DataStreamWriter) -> None:
        """Start the query once and block until it catches up or, in polling mode, until it is stopped."""
        pace = self._pace
        writer = writer.option("checkpointLocation", self._checkpoint)
        if pace.poll_seconds:
            writer = writer.trigger(processingTime=f"{pace.poll_seconds} seconds")
        elif not self._backlog_end:
            writer = writer.trigger(availableNow=True)
            if pace.is_final and self._clock.exists():
                self._tick(END_OF_STREAM)
        with _DropWatch(self.spark) as listener:
            query = listener.watched = self._start(writer)
            try:
                if self._backlog_end:
                    self._work_off_backlog(query)
                query.awaitTermination()
            finally:
                query.stop()
            if dropped := listener.dropped_by(query):
                raise LateRowsDropped(
                    f"at least {dropped} rows came out of arrival order; replay in a new warehouse"
                )

    def _work_off_backlog(self, query: StreamingQuery) -> None:
        """Wait until the backlog is processed, then publish a tick to release its watermark holds."""
        query.processAllAvailable()
        if query.isActive:
            self._tick(END_OF_STREAM if self._pace.is_final else self._backlog_end)
            query.processAllAvailable()
        if not self._pace.poll_seconds:
            query.stop()

    def _tick(self, time: datetime) -> None:
        self._clock.publish_text(
            f"{epoch_millis(time)}_{uuid4().hex}", str(epoch_millis(time))
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with temporary settings. It copies them on startup, so they can be reverted immediately."""
        context = self.spark.sparkContext
        settings = dict(WATERMARK_SETTINGS)
        with _start_lock:
            if (
                context.master.startswith("local")
                and self.spark.conf.get(SHUFFLE_PARTITIONS, None) is None
            ):
                # Streams cannot coalesce shuffle partitions, so local mode would otherwise maintain 200 state stores.
                settings[SHUFFLE_PARTITIONS] = str(context.defaultParallelism)
            with temporarily(self.spark, settings):
                return writer.start()


class _DropWatch(StreamingQueryListener):
    """A listener that counts the rows dropped by each query's watermark for the duration of a `with` block."""

    def __init__(self, spark: SparkSession):
        self.watched: StreamingQuery | None = None
        self._streams = spark.streams
        self._dropped: Counter[str] = Counter()
        self._ended: dict[str, Event] = {}

    def __enter__(self) -> "_DropWatch":
        self._streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self._streams.removeListener(self)

    def dropped_by(self, query: StreamingQuery) -> int:
        """Return a stopped query's dropped row count. Events are asynchronous, so wait for the termination event."""
        self._ended.setdefault(query.runId, Event()).wait(LAST_EVENT_SECONDS)
        return self._dropped[query.runId]

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        """Update the dropped row count and stop the `watched` query as soon as it drops a row."""
        run_id = str(event.progress.runId)
        self._dropped[run_id] += sum(
            operator.numRowsDroppedByWatermark
            for operator in event.progress.stateOperators
        )
        if self._dropped[run_id] and self.watched and self.watched.runId == run_id:
            self.watched.stop()

    def onQueryTerminated(self, event) -> None:
        self._ended.setdefault(str(event.runId), Event()).set()
