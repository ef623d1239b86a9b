"""Event-time window aggregations over click-like rows.

Every operator takes a DataFrame with a timestamp column ``ts`` and works on
batch and streaming DataFrames alike: windows come from ``F.window`` (epoch
aligned, half open, one ``Expand`` row per window a click falls in), and
every aggregate is a native, partially aggregated one, so a hot visitor is
collapsed map-side before the shuffle.

Exact distinct counts are two grouped aggregations (per window and value,
then per window), which Structured Streaming also accepts in append mode
and which never gathers one window's values in one buffer. A null value in
the distinct column forms one group of its own, so all null names count as
one visitor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.timecols import duration_ms, floor_ms, interval_text, ms_to_ts, ts_to_ms


ROWS_PER_TASK = 500_000
PART_MS = duration_ms("4 hours")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle a table by ``keys`` into as many tasks as its size needs, so that a task's memory stays the same."""
    return df.repartition(df.count() // ROWS_PER_TASK + df.sparkSession.sparkContext.defaultParallelism, *keys)


def once_in_parts(df: DataFrame, keys: Sequence[str], size: int | str, slide: int | str | None) -> DataFrame:
    """The rows of a table without their copies, with the ``part`` of time in which their windows start.

    A row whose windows start in two parts is in both. This is the only shuffle: what is then grouped by
    ``part`` and ``keys`` is together already, and rows are copied into their windows afterwards.
    """
    first, last = _window_starts(size, slide)
    part = F.explode(F.sequence(F.floor(first / F.lit(PART_MS)), F.floor(last / F.lit(PART_MS))))
    return spread(df.withColumn("part", part), *keys, "part").distinct()


def _window_starts(size: int | str, slide: int | str | None) -> tuple[Column, Column]:
    """Start of the first and of the last window that holds ``ts``, in epoch milliseconds."""
    size_ms, slide_ms = duration_ms(size), duration_ms(slide or size)
    ms = ts_to_ms("ts")
    return floor_ms(ms - size_ms, slide_ms) + slide_ms, floor_ms(ms, slide_ms)


def _in_windows(rows: DataFrame, size: int | str, slide: int | str | None) -> DataFrame:
    """Rows of :func:`once_in_parts` in each ``window`` of their part."""
    first, last = _window_starts(size, slide)
    started = rows.withColumn("start", F.explode(F.sequence(first, last, F.lit(duration_ms(slide or size)))))
    return (started.where(F.floor(F.col("start") / F.lit(PART_MS)) == F.col("part"))
            .withColumn("window", _window_from("start", size)))


def _window_from(start: str, size: int | str) -> Column:
    return F.struct(ms_to_ts(start).alias("start"), ms_to_ts(F.col(start) + duration_ms(size)).alias("end"))


def event_window(size: int | str, slide: int | str | None = None, ts: str = "ts") -> Column:
    """The tumbling (no slide) or sliding window column over ``ts``."""
    size_ms = duration_ms(size)
    if slide is None or duration_ms(slide) == size_ms:
        return F.window(ts, interval_text(size_ms)).alias("window")
    return F.window(ts, interval_text(size_ms), interval_text(duration_ms(slide))).alias("window")


def with_bounds(df: DataFrame, *rest: str | Column) -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end``."""
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *rest,
    )


def row_count(once: str | None = None) -> Column:
    """The number of rows in a group; rows that are equal in ``once`` count as one.

    On a stream this keeps the few values of ``once`` with their group, where a separate
    deduplication would keep every row in a state of its own.
    """
    return F.count(F.lit(1)) if once is None else F.size(F.collect_set(once)).cast("long")


def window_counts(df: DataFrame, keys: Sequence[str], size: int | str,
                  slide: int | str | None = None, out: str = "clicks", once: str | None = None) -> DataFrame:
    """Rows per window and key: ``window_start, window_end, *keys, out``. Copies that share ``once`` count as one."""
    if once is not None and not df.isStreaming:
        rows = _in_windows(once_in_parts(df, keys, size, slide), size, slide)
        return with_bounds(rows.groupBy("part", "window", *keys).agg(row_count().alias(out)), *keys, out)
    counted = df.groupBy(event_window(size, slide), *keys).agg(row_count(once).alias(out))
    return with_bounds(counted, *keys, out)


def distinct_per_window(df: DataFrame, keys: Sequence[str], value: str, size: int | str,
                        slide: int | str | None = None, once: str | None = None) -> DataFrame:
    """Views and exact distinct ``value`` per window and key. Copies that share ``once`` are one view.

    Returns ``window, *keys, pv, uv``; the window stays a struct so the result
    can feed a further streaming aggregation.
    """
    if once is not None and keys and not df.isStreaming and duration_ms(size) % duration_ms(slide or size) == 0:
        return _distinct_by_panes(df, keys, value, size, slide or size)
    per_value = (df.groupBy(event_window(size, slide), *keys, value)
                 .agg(row_count(once).alias("views")))
    return (per_value.groupBy("window", *keys)
            .agg(F.sum("views").alias("pv"), F.count(F.lit(1)).alias("uv")))


def _distinct_by_panes(df: DataFrame, keys: Sequence[str], value: str, size: int | str, slide: int | str) -> DataFrame:
    """Views and distinct values per window and key of a table, from counts in panes as long as the slide.

    A value counts in those windows of a pane that don't hold its previous pane too, so values
    are never copied into their windows.
    """
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    panes = (once_in_parts(df, keys, size, slide)
             .groupBy("part", *keys, value, floor_ms(ts_to_ms("ts"), slide_ms).alias("pane")).agg(row_count().alias("n")))
    before = F.lag("pane").over(Window.partitionBy("part", *keys, value).orderBy("pane"))
    starts = F.sequence(F.col("pane") - size_ms + slide_ms, F.col("pane"), F.lit(slide_ms))
    placed = (panes.withColumn("before", before).withColumn("start", F.explode(starts))
              .where(F.floor(F.col("start") / F.lit(PART_MS)) == F.col("part")))
    first_seen = F.col("before").isNull() | (F.col("before") < F.col("start"))
    counts = placed.groupBy("part", "start", *keys).agg(F.sum("n").alias("pv"), F.count_if(first_seen).alias("uv"))
    return counts.select(_window_from("start", size).alias("window"), *keys, "pv", "uv")


def pv_uv(df: DataFrame, user: str, size: int | str, slide: int | str | None = None,
          keys: Sequence[str] = (), once: str | None = None) -> DataFrame:
    """Page views, exact unique visitors and views per visitor per window. Copies that share ``once`` are one view."""
    both = distinct_per_window(df, keys, user, size, slide, once)
    return with_bounds(both, *keys, "pv", "uv",
                       (F.col("pv") / F.col("uv")).cast("double").alias("pv_per_uv"))


def unique_visitors(df: DataFrame, user: str, size: int | str,
                    slide: int | str | None = None) -> DataFrame:
    """Exact unique visitors per window, with the window bounds."""
    both = distinct_per_window(df, [], user, size, slide)
    return with_bounds(both, "uv")


def visitor_sets(df: DataFrame, user: str, size: int | str,
                 slide: int | str | None = None) -> DataFrame:
    """The distinct visitors of each window, computed from the window's rows.

    ``visitors`` holds the non-null names sorted by code point,
    ``has_null_name`` tells whether a null name occurred, and ``uv`` counts
    the null name as one more visitor. ``collect_set`` merges partial sets,
    so no task sees more than one window's distinct names.
    """
    sets = df.groupBy(event_window(size, slide)).agg(
        F.array_sort(F.collect_set(user)).alias("visitors"),
        F.max(F.col(user).isNull()).alias("has_null_name"),
    )
    uv = (F.size("visitors") + F.when(F.col("has_null_name"), 1).otherwise(0)).cast("long")
    return with_bounds(sets, "visitors", "has_null_name", uv.alias("uv"))


def latest_per_window(df: DataFrame, keys: Sequence[str], size: int | str,
                      slide: int | str | None = None, order: Sequence[str] = ("ts", "seq"),
                      carry: Sequence[str] = ("url",)) -> DataFrame:
    """Reduce each key's rows of a window to the latest one.

    Latest is the greatest ``order`` tuple. ``max`` over a struct compares its
    fields in order, is associative and merges partial results, which is the
    pairwise window reduce with the function "keep the later click".
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry])
    reduced = df.groupBy(event_window(size, slide), *keys).agg(
        F.max(packed).alias("latest"), F.count(F.lit(1)).alias("clicks"))
    fields = [F.col(f"latest.{c}").alias(c) for c in [*carry, *order]]
    return with_bounds(reduced, *keys, *fields, "clicks")


def window_summary(df: DataFrame, keys: Sequence[str], item: str, size: int | str,
                   slide: int | str | None = None) -> DataFrame:
    """Per window and key of a table: rows, distinct ``item`` values, first and last ``ts``. Copies count once.

    The accumulator is split in two mergeable levels: per item, then per key,
    so a visitor with very many distinct pages never sits in one buffer.
    """
    rows = _in_windows(once_in_parts(df, keys, size, slide), size, slide)
    per_item = rows.groupBy("part", "window", *keys, item).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    summary = per_item.groupBy("part", "window", *keys).agg(
        F.sum("n").alias("clicks"),
        F.count(F.lit(1)).alias(f"{item}s"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
    )
    return with_bounds(summary, *keys, "clicks", f"{item}s", "first_ts", "last_ts")


def window_paths(df: DataFrame, keys: Sequence[str], item: str, size: int | str,
                 order: Sequence[str] = ("ts", "seq")) -> DataFrame:
    """Each key's ordered sequence of ``item`` per tumbling window.

    ``path`` lists the items by ``order`` with repeats, ``steps`` is its
    length and ``changes`` counts adjacent pairs that differ. The path is
    the output itself, so the window's rows are gathered, but only per key.
    """
    entries = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order], F.col(item).alias("v"))))
    grouped = df.groupBy(event_window(size), *keys).agg(entries.alias("entries"))
    path = F.transform("entries", lambda e: e["v"])
    with_path = grouped.select("window", *keys, path.alias("path"))
    steps = F.size("path").cast("long")
    pairs = F.zip_with(F.slice("path", 2, F.greatest(steps - 1, F.lit(0)).cast("int")),
                       F.slice("path", 1, F.greatest(steps - 1, F.lit(0)).cast("int")),
                       lambda a, b: ~a.eqNullSafe(b))
    changes = F.size(F.filter(pairs, lambda x: x)).cast("long")
    return with_bounds(with_path, *keys, "path", steps.alias("steps"), changes.alias("changes"))


def window_aggregate(df: DataFrame, keys: Sequence[str], size: int | str,
                     slide: int | str | None, aggs: Sequence[Column],
                     finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """A user accumulator per window and key, given as native aggregate columns.

    ``finish`` receives ``window_start, window_end, *keys`` and the aggregate
    columns, so it can see the window bounds, like a window-aware finisher.
    """
    agg = df.groupBy(event_window(size, slide), *keys).agg(*aggs)
    rest = [c for c in agg.columns if c != "window"]
    result = with_bounds(agg, *rest)
    return finish(result) if finish is not None else result


def window_reduce(df: DataFrame, keys: Sequence[str], size: int | str, value: Column,
                  fn: Callable[[Column, Column], Column], slide: int | str | None = None,
                  parts: int = 64, part_by: str = "seq") -> DataFrame:
    """A pairwise reduce ``fn`` of ``value`` per window and key.

    ``fn`` must be associative and commutative, as a reduce that the engine
    may apply in any grouping. Each group is first reduced in ``parts``
    slices chosen by a hash of ``part_by``, then the partial results are
    reduced, so a hot key is spread over many tasks.
    """
    def fold(values: Column) -> Column:
        return F.aggregate(F.slice(values, 2, F.size(values)), F.element_at(values, 1), fn)

    slice_id = F.pmod(F.xxhash64(F.col(part_by)), F.lit(parts))
    partial = (df.withColumn("_v", value)
               .groupBy(event_window(size, slide), *keys, slice_id.alias("_part"))
               .agg(fold(F.collect_list("_v")).alias("_r"), F.count(F.lit(1)).alias("_n")))
    total = partial.groupBy("window", *keys).agg(
        fold(F.collect_list("_r")).alias("value"), F.sum("_n").alias("rows"))
    return with_bounds(total, *keys, "value", "rows")


def window_apply(df: DataFrame, keys: Sequence[str], size: int | str, fn: Callable, schema: str,
                 slide: int | str | None = None, order: Sequence[str] | None = None) -> DataFrame:
    """Run a function on all rows of each window and key at once; it returns rows of ``schema``.

    ``fn(pdf)`` receives one group as a pandas frame with ``window_start`` and ``window_end``
    columns added. The whole group is held in one Python worker, so use it only where the
    function needs every row; aggregations that merge belong in :func:`window_aggregate`.

    With ``order`` the function gets a plain record instead, and returns a list of tuples: the record has
    ``window_start``, ``window_end``, the keys, and per other column an array of the group's values in
    that order. This suits many small windows, where building a frame costs far more than the
    function itself. Rows that are equal in every column count once there.

    On a watermarked stream a window's rows wait in state until it has closed and
    then come out together, so the function is called once per window and key there too.
    """
    if order is not None:
        return _apply_to_records(df, keys, event_window(size, slide), fn, schema, order)
    if df.isStreaming:
        closed = df.groupBy(event_window(size, slide), *keys).agg(F.collect_list(F.struct(*df.columns)).alias("rows"))
        rows = closed.select("window", F.explode("rows").alias("row")).select("window", "row.*")
    else:
        rows = df.select(event_window(size, slide), "*")
    framed = (rows
              .withColumn("window_start", F.col("window.start"))
              .withColumn("window_end", F.col("window.end"))
              .drop("window"))
    return framed.groupBy("window_start", "window_end", *keys).applyInPandas(fn, schema)


def _apply_to_records(df: DataFrame, keys: Sequence[str], window: Column, fn: Callable, schema: str,
                      order: Sequence[str]) -> DataFrame:
    values = [*order, *[c for c in df.columns if c not in (*order, *keys)]]
    rows = F.sort_array(F.collect_set(F.struct(*values))).alias("rows")
    groups = with_bounds(df.groupBy(window, *keys).agg(rows), *keys, *[F.col(f"rows.{c}").alias(c) for c in values])
    names = T.StructType.fromDDL(schema).names

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([row for group in batch.itertuples(index=False) for row in fn(group)], columns=names)

    return groups.mapInPandas(call, schema)


def busiest_windows(df: DataFrame, keys: Sequence[str], size: int | str, slide: int | str) -> DataFrame:
    """Each key's sliding window with the most rows, the earliest of equal ones, and all its rows.

    Returns ``*keys, window_start, window_end, most, rows``. Rows are first counted in panes
    as long as the slide, and windows add up neighbouring panes, so no row is copied into every
    window that holds it. The most rows are first reached where a pane enters the window, so only
    windows that end with a filled pane count. A busy key is split by time into parts of
    one window's length, each with the panes of the part before.
    """
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    panes = df.groupBy(*keys, F.floor(ts_to_ms("ts") / F.lit(slide_ms)).alias("pane")).agg(F.count(F.lit(1)).alias("n"))
    reach = size_ms // slide_ms
    own = F.floor(F.col("pane") / F.lit(reach))
    placed = panes.withColumn("own", own).withColumn("part", F.explode(F.array(own, own + 1)))
    in_window = Window.partitionBy(*keys, "part").orderBy("pane").rangeBetween(1 - reach, 0)
    sums = placed.withColumn("rows", F.sum("n").over(in_window)).where("own = part")
    best = sums.groupBy(*keys).agg(F.max(F.struct("rows", -F.col("pane"))).alias("best"), F.sum("n").alias("rows"))
    start = (1 - reach - F.col("best.col2")) * slide_ms
    return best.select(*keys, ms_to_ts(start).alias("window_start"), ms_to_ts(start + size_ms).alias("window_end"),
                       F.col("best.rows").alias("most"), "rows")
