"""Shared pieces of the job functions: reading inputs, writing result tables,
and SQL fragments used by the reference SQL of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import new_work_dir


def write_table(spark: SparkSession, df: DataFrame, job: str, out: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a parquet table (replacing earlier output) and read it back.

    Without ``out`` the table goes to a fresh folder in the shared folder.
    """
    path = out or new_work_dir(spark, job)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


# SQL fragments for DuckDB, over the raw tables registered under their names.
# Times are epoch milliseconds; ``TS(x)`` renders them as timestamps.
def sql_ts(ms: str) -> str:
    return f"make_timestamp(({ms}) * 1000)"


def sql_floor(ms: str, size: int) -> str:
    return f"(({ms}) - ((({ms}) % {size}) + {size}) % {size})"


_TIME_TEXT = ("strftime(make_timestamp(({x}) * 1000), '%Y-%m-%d %H:%M:%S') || '.' || "
              "regexp_replace(lpad(CAST(((({x}) % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0{{1,2}}$', '')")


def sql_time_text(ms: str) -> str:
    """DuckDB text of epoch milliseconds in the report-line time format."""
    return _TIME_TEXT.format(x=ms)



VALID_CLICKS_SQL = "SELECT DISTINCT seq, name, url, ts FROM click_log WHERE ts IS NOT NULL"
