"""Reconciliation of app orders against third-party payments.

Two inputs are connected on a key into one timeline per key (``connect``),
and each key's timeline is resolved like a keyed two-input process function
with one pending slot per side and timers that are never deleted:

* an order that finds no pending payment becomes pending (replacing any
  pending order) and sets a timer at ``ts + order_wait``;
* a payment that finds a pending order is ``matched`` with it; otherwise it
  becomes pending (replacing any pending payment) with a timer at ``ts``
  (the payment wait is zero);
* a firing timer reports the pending record as ``missing_payment`` or
  ``missing_app`` and clears both slots.

Rows of a key are taken by ``ts``, orders before payments, then ``seq``;
before a row at time ``t`` the key's timers earlier than ``t`` fire, and the
rest fire at the end of input.

In batch the state machine needs no per-row code. In that order every order
row becomes pending, and the earliest live timer when it does is
``order_wait`` after the earliest order of the key in ``[ts - order_wait, ts]``
(timers of earlier orders are still live). Hence an order is matched by the
next row of its key if that row is a payment no later than this deadline,
silently replaced if it is an order no later than it, and otherwise reported
missing at the deadline. A payment is consumed exactly when the previous row
matched it; otherwise it is replaced by a next payment at the same instant,
or reported missing at its own time. Three window expressions over one
shuffle by key and time bucket compute all of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import duration_ms, ms_to_ts, ts_to_ms

APP, PAYMENT = "app", "payment"
OUTCOMES = ("matched", "missing_payment", "missing_app")


def connect(app: DataFrame, pay: DataFrame, key: str = "order_id",
            app_payload: Sequence[str] = (), pay_payload: Sequence[str] = ()) -> DataFrame:
    """One side-tagged timeline of both inputs: ``key, side, ts, seq`` and payloads.

    Payload columns missing on one side are null there.
    """
    a = app.select(key, F.lit(APP).alias("side"), "ts", "seq", *app_payload)
    p = pay.select(key, F.lit(PAYMENT).alias("side"), "ts", "seq", *pay_payload)
    return a.unionByName(p, allowMissingColumns=True)


BUCKET_MS = 600_000


def _side_rank() -> Column:
    return F.when(F.col("side") == APP, 0).otherwise(1)


def in_buckets(rows: DataFrame, wait: int, bucket_ms: int) -> DataFrame:
    """Place timeline rows (with their time in ``ms``) in time buckets of ``bucket_ms``, wait or longer.

    A deadline reaches back one ``wait``, the deadline of the row before a payment
    another one, and a match at most one ``wait`` ahead. So a bucket also gets
    guests: the rows from two waits before it to one wait after it. ``own`` is the bucket
    that a row belongs to, ``bucket`` the one that it is placed in.
    """
    at = F.floor(F.col("ms") / F.lit(bucket_ms))
    first = F.floor((F.col("ms") - F.lit(wait)) / F.lit(bucket_ms))
    last = F.floor((F.col("ms") + F.lit(2 * wait)) / F.lit(bucket_ms))
    return rows.withColumn("own", at).withColumn("bucket", F.explode(F.sequence(first, last)))


def _mark(placed: DataFrame, key: str, wait: int, payload: Sequence[str]) -> DataFrame:
    """Deadline, next row and previous row of each bucket's own rows, as far as they can decide its outcome."""
    in_wait = Window.partitionBy(key, "bucket").orderBy("ms").rangeBetween(-wait, 0)
    ordered = Window.partitionBy(key, "bucket").orderBy("ms", _side_rank(), "seq")
    return (placed
            .withColumn("deadline", F.min(F.when(F.col("side") == APP, F.col("ms"))).over(in_wait) + F.lit(wait))
            .withColumn("next", F.lead(F.struct("side", "ms", "seq", *payload)).over(ordered))
            .withColumn("prev", F.lag(F.struct("side", "deadline")).over(ordered))
            .where(F.col("bucket") == F.col("own")).drop("bucket", "own"))


def reconcile(app: DataFrame, pay: DataFrame, key: str = "order_id", order_wait: int | str = 5000,
              app_payload: Sequence[str] = (), pay_payload: Sequence[str] = (),
              bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Outcomes of reconciling ``app`` against ``pay`` (both ``key, ts, seq, ...``).

    Returns ``key, outcome, app_ts, pay_ts, app_seq, pay_seq, decided_at``
    plus ``app_<col>`` and ``pay_<col>`` for the payload columns, null for an
    absent side.

    Every key's timeline is worked on in time buckets of ``max(bucket_ms, order_wait)``,
    so no task holds the whole timeline of a busy key. Results don't depend on the
    bucket size.
    """
    wait = duration_ms(order_wait)
    rows = connect(app, pay, key, app_payload, pay_payload).withColumn("ms", ts_to_ms("ts"))
    return bucket_outcomes(in_buckets(rows, wait, max(bucket_ms, wait)), key, wait, app_payload, pay_payload)


def bucket_outcomes(placed: DataFrame, key: str, wait: int, app_payload: Sequence[str] = (),
                    pay_payload: Sequence[str] = ()) -> DataFrame:
    """The outcomes of the rows that belong to the buckets of ``placed``. Every bucket must be complete."""
    return outcomes(_mark(placed, key, wait, list(dict.fromkeys([*app_payload, *pay_payload]))),
                    key, app_payload, pay_payload)


def outcomes(marked: DataFrame, key: str, app_payload: Sequence[str] = (), pay_payload: Sequence[str] = ()) -> DataFrame:
    """What becomes of each row, given its ``deadline``, ``next`` and ``prev``."""
    is_app = F.col("side") == APP
    nxt, prev = F.col("next"), F.col("prev")
    next_in_time = nxt.isNotNull() & (nxt["ms"] <= F.col("deadline"))
    consumed = prev.isNotNull() & (prev["side"] == APP) & (F.col("ms") <= prev["deadline"])
    replaced_now = nxt.isNotNull() & (nxt["ms"] == F.col("ms"))
    outcome = (F.when(is_app & next_in_time & (nxt["side"] == PAYMENT), F.lit("matched"))
               .when(is_app & ~next_in_time, F.lit("missing_payment"))
               .when(~is_app & ~consumed & ~replaced_now, F.lit("missing_app")))
    decided = marked.withColumn("outcome", outcome).where(F.col("outcome").isNotNull())

    matched = F.col("outcome") == "matched"
    app_side = F.col("outcome") != "missing_app"
    pay_from_next = matched
    pay_from_row = F.col("outcome") == "missing_app"
    decided_ms = (F.when(matched, nxt["ms"])
                  .when(F.col("outcome") == "missing_payment", F.col("deadline"))
                  .otherwise(F.col("ms")))
    payload_cols = []
    for c in app_payload:
        payload_cols.append(F.when(app_side, F.col(c)).alias(f"app_{c}"))
    for c in pay_payload:
        payload_cols.append(F.when(pay_from_next, nxt[c]).when(pay_from_row, F.col(c)).alias(f"pay_{c}"))
    return decided.select(
        key, "outcome",
        F.when(app_side, F.col("ts")).alias("app_ts"),
        F.when(pay_from_next, ms_to_ts(nxt["ms"])).when(pay_from_row, F.col("ts")).alias("pay_ts"),
        F.when(app_side, F.col("seq")).alias("app_seq"),
        F.when(pay_from_next, nxt["seq"]).when(pay_from_row, F.col("seq")).alias("pay_seq"),
        ms_to_ts(decided_ms).alias("decided_at"),
        *payload_cols,
    )


def positions(timeline: DataFrame, key: str = "order_id", bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Add ``position`` (1, 2, ...) to each row of a connected timeline within its key.

    Rows are ordered by time, orders before payments, then ``seq``. They are
    numbered per time bucket and shifted by the number of the key's rows in
    earlier buckets, so no task numbers the whole timeline of a busy key.
    """
    rows = timeline.withColumn("bucket", F.floor(ts_to_ms("ts") / F.lit(bucket_ms)))
    inside = Window.partitionBy(key, "bucket").orderBy("ts", _side_rank(), "seq")
    earlier = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(key, "bucket").agg(F.count(F.lit(1)).alias("n")).select(
        key, "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (rows.withColumn("place", F.row_number().over(inside)).join(offsets, [key, "bucket"])
            .withColumn("position", (F.col("before") + F.col("place")).cast("long"))
            .drop("bucket", "place", "before"))


def earliest(df: DataFrame, key: str, carry: Sequence[str] = ()) -> DataFrame:
    """The earliest row per key by ``ts`` then ``seq``: ``key, ts, seq, *carry``.

    A ``min`` over a struct, so each task keeps one row per key before the
    shuffle, however many rows a key has.
    """
    first = df.groupBy(key).agg(F.min(F.struct("ts", "seq", *carry)).alias("first"))
    return first.select(key, *[F.col(f"first.{c}").alias(c) for c in ["ts", "seq", *carry]])


def first_pairs(app: DataFrame, pay: DataFrame, key: str = "order_id",
                pay_carry: Sequence[str] = (), how: str = "full") -> DataFrame:
    """Each key's earliest order and earliest payment side by side.

    Returns ``key, app_ts, app_seq, pay_ts, pay_seq, *pay_carry``. Both sides are
    aggregated by key first, so the join meets co-partitioned inputs.
    """
    a = earliest(app, key).select(key, F.col("ts").alias("app_ts"), F.col("seq").alias("app_seq"))
    p = earliest(pay, key, pay_carry).select(
        key, F.col("ts").alias("pay_ts"), F.col("seq").alias("pay_seq"), *pay_carry)
    return a.join(p, key, how)


def reconcile_unique(app: DataFrame, pay: DataFrame, key: str = "order_id",
                     order_wait: int | str = 5000) -> DataFrame:
    """Interval full outer join of each key's first order and first payment.

    ``matched`` when ``0 <= pay_ts - app_ts <= order_wait`` (decided at the
    payment); otherwise ``missing_payment`` at ``app_ts + order_wait`` and/or
    ``missing_app`` at ``pay_ts``, each with the other side null.
    """
    wait = duration_ms(order_wait)
    pairs = first_pairs(app, pay, key).withColumn("a", ts_to_ms("app_ts")).withColumn("p", ts_to_ms("pay_ts"))
    delay = F.col("p") - F.col("a")
    both = F.col("a").isNotNull() & F.col("p").isNotNull()
    is_match = both & (delay >= 0) & (delay <= wait)
    null_ts = F.lit(None).cast("timestamp")
    candidates = F.array(
        F.struct(F.lit("matched").alias("outcome"), F.col("app_ts").alias("app_ts"),
                 F.col("pay_ts").alias("pay_ts"), F.col("pay_ts").alias("decided_at"),
                 is_match.alias("keep")),
        F.struct(F.lit("missing_payment").alias("outcome"), F.col("app_ts").alias("app_ts"),
                 null_ts.alias("pay_ts"), ms_to_ts(F.col("a") + F.lit(wait)).alias("decided_at"),
                 (F.col("a").isNotNull() & ~is_match).alias("keep")),
        F.struct(F.lit("missing_app").alias("outcome"), null_ts.alias("app_ts"),
                 F.col("pay_ts").alias("pay_ts"), F.col("pay_ts").alias("decided_at"),
                 (F.col("p").isNotNull() & ~is_match).alias("keep")),
    )
    rows = pairs.select(key, F.explode(F.filter(candidates, lambda c: c["keep"])).alias("r"))
    return rows.select(key, "r.outcome", "r.app_ts", "r.pay_ts", "r.decided_at")


OPEN_ORDERS = "order_id string, ms long, seq long, pending boolean, deadline long"


def reconcile_part(rows: DataFrame, carried: DataFrame, until_ms: int, order_wait: int | str) -> tuple[DataFrame, DataFrame]:
    """Reconcile one stretch of time, going on from what the stretch before left open.

    ``rows`` is the connected timeline up to ``until_ms``, and ``carried`` (``OPEN_ORDERS``) the orders whose
    timers had not fired before it. Returns the outcomes decided before ``until_ms``, and the orders to
    carry on. ``pending`` tells those still waiting for a payment, which fail at ``deadline``, from
    those already settled, whose timers can still end a later order's wait.
    """
    wait = duration_ms(order_wait)
    before = carried.select("order_id", F.lit(APP).alias("side"), ms_to_ts("ms").alias("ts"), "seq", "ms", "pending")
    both = rows.withColumn("ms", ts_to_ms("ts")).withColumn("pending", F.lit(True)).unionByName(before)
    in_wait = Window.partitionBy("order_id").orderBy("ms").rangeBetween(-wait, 0)
    ordered = Window.partitionBy("order_id").orderBy("ms", _side_rank(), "seq")
    timed = both.withColumn("deadline", F.min(F.when(F.col("side") == APP, F.col("ms"))).over(in_wait) + F.lit(wait))
    marked = (timed.where("pending").withColumn("next", F.lead(F.struct("side", "ms", "seq")).over(ordered))
              .withColumn("prev", F.lag(F.struct("side", "deadline")).over(ordered)))
    last_open = (F.col("side") == APP) & F.col("next").isNull() & (F.col("deadline") >= until_ms)
    decided = outcomes(marked.where(~last_open), "order_id")
    waiting = marked.where(last_open).select("order_id", "ms", "seq", "pending", "deadline")
    settled = timed.where((F.col("side") == APP) & (F.col("ms") + wait >= until_ms)).join(
        waiting, ["order_id", "ms", "seq"], "left_anti").select(
        "order_id", "ms", "seq", F.lit(False).alias("pending"), "deadline")
    return decided, waiting.unionByName(settled)
