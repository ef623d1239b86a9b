"""Text rendering of clicks and job results as report lines.

Rendering is a separate projection over typed results, built only from
native string expressions. Times render in UTC from epoch milliseconds as
``yyyy-MM-dd HH:mm:ss.f`` where the fraction is the milliseconds with
trailing zeros removed, keeping at least one digit (1000 ms renders
``1970-01-01 00:00:01.0``, 1050 ``…01.05``, 1500 ``…01.5``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.timecols import MS_PER_DAY, col_of, ts_to_ms

# Report templates, in the order the jobs print them: click record, window
# unique visitors, event-time timer arrival and firing, processing-time timer
# arrival and firing, reconciliation success and the two failures.
CLICK_TEMPLATE = "Event{name='%s', url='%s', timeStamp=%s}"
UV_PREFIX = "当前窗口时间信息："
UV_MIDDLE = ", UV数为： "
ARRIVAL_PREFIX = "数据到达，当前时间为："
TIMER_PREFIX = "定时器逻辑触发，当前处理时间为："
WATERMARK_PREFIX = ", watermark为："
MATCHED_PREFIX = "对账成功："
FAILED_PREFIX = "对账失败："
MISSING_PAYMENT_SUFFIX = " 第三方支付平台信息未到"
MISSING_APP_SUFFIX = " app信息未到"


def ms_text(ms: str | Column) -> Column:
    """Epoch milliseconds as UTC text with the trimmed millisecond fraction."""
    m = col_of(ms).cast("long")
    day = F.floor(m / F.lit(MS_PER_DAY))
    rest = m - day * F.lit(MS_PER_DAY)
    clock = F.format_string(
        "%02d:%02d:%02d",
        F.floor(rest / 3_600_000).cast("int"),
        F.pmod(F.floor(rest / 60_000), F.lit(60)).cast("int"),
        F.pmod(F.floor(rest / 1000), F.lit(60)).cast("int"),
    )
    fraction = F.regexp_replace(F.format_string("%03d", F.pmod(rest, F.lit(1000)).cast("int")), "0{1,2}$", "")
    date = F.date_from_unix_date(day.cast("int")).cast("string")
    return F.concat(date, F.lit(" "), clock, F.lit("."), fraction)


def ts_text(ts: str | Column) -> Column:
    """A timestamp as text, truncated to milliseconds."""
    return ms_text(ts_to_ms(ts))


def null_text(c: str | Column) -> Column:
    """A value as text, with null rendered as ``null``."""
    return F.coalesce(col_of(c).cast("string"), F.lit("null"))


def click_line(name: str = "name", url: str = "url", ts: str = "ts") -> Column:
    return F.format_string(CLICK_TEMPLATE, null_text(name), null_text(url), ts_text(ts))


def uv_line(start: str = "window_start", end: str = "window_end", uv: str = "uv") -> Column:
    return F.concat(F.lit(UV_PREFIX), ts_text(start), F.lit(" ~ "), ts_text(end),
                    F.lit(UV_MIDDLE), F.col(uv).cast("string"))


def _watermark_text(watermark: str) -> Column:
    return F.coalesce(ts_text(watermark), F.lit("null"))


def event_timer_line(kind: str = "kind", at: str = "at", watermark: str = "watermark") -> Column:
    prefix = F.when(F.col(kind) == "arrival", F.lit(ARRIVAL_PREFIX)).otherwise(F.lit(TIMER_PREFIX))
    return F.concat(prefix, ts_text(at), F.lit(WATERMARK_PREFIX), _watermark_text(watermark))


def processing_timer_line(kind: str = "kind", at: str = "at") -> Column:
    prefix = F.when(F.col(kind) == "arrival", F.lit(ARRIVAL_PREFIX)).otherwise(F.lit(TIMER_PREFIX))
    return F.concat(prefix, ts_text(at))


def tuple_text(*values: str | Column) -> Column:
    """Values as ``(a,b,c)`` with nulls as ``null``."""
    return F.concat(F.lit("("), F.concat_ws(",", *[null_text(v) for v in values]), F.lit(")"))


def reconciliation_line(outcome: str, order: Column, payment: Column) -> Column:
    """The success or failure line of a reconciliation outcome.

    ``order`` and ``payment`` are the rendered record tuples (see :func:`tuple_text`).
    """
    o = F.col(outcome)
    return (F.when(o == "matched", F.concat(F.lit(MATCHED_PREFIX), order, F.lit(" "), payment))
            .when(o == "missing_payment", F.concat(F.lit(FAILED_PREFIX), order, F.lit(MISSING_PAYMENT_SUFFIX)))
            .when(o == "missing_app", F.concat(F.lit(FAILED_PREFIX), payment, F.lit(MISSING_APP_SUFFIX))))
