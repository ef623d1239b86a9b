"""Replay of a table as a file stream, incremental runs and exactly-once sinks.

A table is replayed by landing it in arrival order as a sequence of slice
folders, each one committed write. A streaming query reads the landing
folder with a declared schema and runs with ``availableNow`` after each
slice lands: it processes what is new, commits to its checkpoint and stops,
and the next run restarts from that checkpoint. That is how an incremental
job runs in production, and every slice boundary is a stop and restart.

End of input is a marker row per input whose event time is later than any
real one (``END_OF_INPUT_MS``): it moves the watermark past every open
window and timer, so the last run emits everything. Outputs derived from the
marker are removed at the sink, by time.

Sinks use ``foreachBatch`` and overwrite one folder per batch id, so a batch
that is replayed after a failure replaces its own output: the sink is exactly
once together with the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.ranking import numbered
from eventide.session import new_work_dir

# 2200-01-01 00:00:00 UTC in epoch milliseconds: the end-of-input marker time,
# far after any real event and still inside pandas' nanosecond timestamp range.
END_OF_INPUT_MS = 7_258_118_400_000


def _order_col(order: str | Column) -> Column:
    return F.col(order) if isinstance(order, str) else order


def land_slice(df: DataFrame, landing: str, index: int) -> str:
    """Write one slice of arrivals as its own committed folder."""
    path = f"{landing}/slice={index:05d}"
    df.write.mode("overwrite").parquet(path)
    return path


def cut_in_slices(df: DataFrame, order: Sequence[Column], slices: int, path: str) -> DataFrame:
    """Write ``df`` in ``order`` as folders ``{path}/slice=0``, ``1``, ... that differ in size by one row at most.

    One sort deals the rows out to all slices, however many there are. Returns the table
    with its ``slice``.
    """
    placed = numbered(df, order)
    rows = df.count()
    cut = placed.select(*df.columns, F.floor((F.col("position") - 1) * slices / F.lit(max(rows, 1))).alias("slice"))
    cut.write.partitionBy("slice").parquet(path)
    return df.sparkSession.read.schema(cut.schema).parquet(path)


def slices_in_order(df: DataFrame, order: str | Column, slices: int) -> list[DataFrame]:
    """``df`` cut by ``order`` into at most ``slices`` slices of about equal size, earliest first.

    Rows that are equal in ``order`` stay together. The slices are ranges of ``df`` itself, so
    nothing is sorted or stored.
    """
    at = _order_col(order)
    shares = [i / slices for i in range(1, slices)]
    last_of = (df.agg(F.percentile_approx(at, shares, 10_000)).first()[0] or []) if shares else []
    bounds = sorted(set(last_of))
    if not bounds:
        return [df]
    between = [(at > low) & (at <= high) for low, high in zip(bounds, bounds[1:])]
    parts = [df.where(c) for c in [at.isNull() | (at <= bounds[0]), *between, at > bounds[-1]]]
    return parts if parts[-1].limit(1).count() else parts[:-1]


def end_marker(spark: SparkSession, schema: T.StructType, ts: str = "ts", **values) -> DataFrame:
    """One end-of-input row of ``schema``: event time ``END_OF_INPUT_MS``, other fields from ``values`` or null."""
    row = {f.name: values.get(f.name) for f in schema.fields}
    row[ts] = END_OF_INPUT_MS
    return spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)


def before_end(c: str | Column) -> Column:
    """True for times earlier than the end-of-input marker's window and timer range."""
    col = F.col(c) if isinstance(c, str) else c
    return F.unix_millis(col) < F.lit(END_OF_INPUT_MS - 366 * 24 * 3600 * 1000)


def batch_folder_writer(sink: str, keep: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to ``sink/batch=<id>``, replacing a replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = keep(batch) if keep is not None else batch
        out.write.mode("overwrite").parquet(f"{sink}/batch={batch_id:010d}")
    return write


def read_sink(spark: SparkSession, sink: str, schema: T.StructType | None = None) -> DataFrame:
    """All batches a sink received, without the batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
    return reader.parquet(sink).drop("batch")


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Set ``key`` for a while and restore it afterwards."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Start a streaming query with ``partitions`` state partitions (default: one per core).

    A new checkpoint keeps the count it starts with; a restarted query reads
    it from its checkpoint. The session setting is restored afterwards.
    """
    return setting(spark, "spark.sql.shuffle.partitions", str(partitions or spark.sparkContext.defaultParallelism))


@dataclass
class StreamJob:
    """A streaming query over landed slices, run incrementally to completion.

    ``build`` turns the source stream into the result stream; ``keep``
    filters each output batch before the sink (for example to drop rows
    derived from the end-of-input marker).
    """

    name: str
    work: str
    schema: T.StructType
    build: Callable[[DataFrame], DataFrame]
    output_mode: str = "append"
    keep: Callable[[DataFrame], DataFrame] | None = None
    sink_name: str = "sink"
    options: dict = field(default_factory=dict)
    progress: list = field(default_factory=list)

    @property
    def landing(self) -> str:
        return f"{self.work}/landing"

    @property
    def sink(self) -> str:
        return f"{self.work}/{self.sink_name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.work}/checkpoint-{self.sink_name}"

    def source(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema).format("parquet")
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader.load(f"{self.landing}/*")

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.build(self.source(spark))

    def run(self, spark: SparkSession) -> None:
        """Process everything landed so far, then stop. ``progress`` gets a report of every batch."""
        with setting(spark, "spark.sql.streaming.numRecentProgressUpdates", str(2**31 - 1)):
            self._run(spark)

    def _run(self, spark: SparkSession) -> None:
        with state_partitions(spark):
            query = (self.stream(spark).writeStream
                     .queryName(f"{self.name}_{abs(hash(self.work)) % 10**8}")
                     .outputMode(self.output_mode)
                     .foreachBatch(batch_folder_writer(self.sink, self.keep))
                     .option("checkpointLocation", self.checkpoint)
                     .trigger(availableNow=True)
                     .start())
        try:
            query.awaitTermination()
        finally:
            if query.isActive:
                query.stop()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        self.progress.extend(query.recentProgress)


def replay(spark: SparkSession, table: DataFrame, jobs: Sequence[StreamJob], order: str | Column = "seq",
           slices: int = 4, stops: Sequence[int] | None = None, marker: DataFrame | None = None) -> None:
    """Land ``table`` in ``order`` as ``slices`` slices and run ``jobs`` after each.

    Jobs sharing a landing folder read one landed copy. ``stops`` lists the
    slice indexes after which the jobs run (default: every slice). A
    ``marker`` row lands last, as the end of input, followed by a final run.
    """
    landings = {job.landing for job in jobs}
    parts = slices_in_order(table, order, slices)
    runs_after = set(range(len(parts))) if stops is None else set(stops) | {len(parts) - 1}
    for i, part in enumerate(parts):
        for landing in landings:
            land_slice(part, landing, i)
        if i in runs_after:
            for job in jobs:
                job.run(spark)
    if marker is not None:
        for landing in landings:
            land_slice(marker, landing, len(parts))
        for job in jobs:
            job.run(spark)


@dataclass
class MultiStreamJob(StreamJob):
    """A streaming query over several landed inputs; ``build`` receives a dict of streams."""

    inputs: dict = field(default_factory=dict)

    def landing_of(self, name: str) -> str:
        return f"{self.work}/landing_{name}"

    @property
    def landing(self) -> str:
        return self.landing_of(next(iter(self.inputs)))

    def stream(self, spark: SparkSession) -> DataFrame:
        streams = {n: spark.readStream.schema(schema).format("parquet").load(f"{self.landing_of(n)}/*")
                   for n, schema in self.inputs.items()}
        return self.build(streams)


@dataclass
class Replayed:
    """One input of a multi-input replay: its table, order, number of slices and end marker."""

    name: str
    table: DataFrame
    order: str | Column
    slices: int
    marker: DataFrame | None = None


def replay_inputs(spark: SparkSession, work: str, inputs: Sequence[Replayed], jobs: Sequence[StreamJob]) -> None:
    """Land several inputs slice by slice, each at its own pace, and run ``jobs`` after each step.

    Step ``i`` lands slice ``i`` of every input that has one, so the inputs
    reach the jobs in micro-batches of different sizes; the end markers land
    last, followed by a final run.
    """
    parts = {i.name: slices_in_order(i.table, i.order, i.slices) for i in inputs}
    for step in range(max(len(p) for p in parts.values())):
        for i in inputs:
            if step < len(parts[i.name]):
                land_slice(parts[i.name][step], f"{work}/landing_{i.name}", step)
        for job in jobs:
            job.run(spark)
    final = max(len(p) for p in parts.values())
    for i in inputs:
        if i.marker is not None:
            land_slice(i.marker, f"{work}/landing_{i.name}", final)
    for job in jobs:
        job.run(spark)


def progress_rows(progress: Sequence) -> list[tuple]:
    """``(batch_id, input_rows, rows dropped by the watermark, watermark)`` per reported batch."""
    def get(obj, name, default=None):
        if isinstance(obj, dict):
            return obj.get(name, default)
        return getattr(obj, name, default)

    rows = {}
    for p in progress:
        ops = get(p, "stateOperators", []) or []
        dropped = sum(int(get(op, "numRowsDroppedByWatermark", 0) or 0) for op in ops)
        event_time = get(p, "eventTime", {}) or {}
        rows[int(get(p, "batchId"))] = (int(get(p, "numInputRows", 0) or 0), dropped, event_time.get("watermark"))
    return [(b, *v) for b, v in sorted(rows.items())]
