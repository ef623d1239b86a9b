"""Session settings every job relies on, and the shared work folder.

Jobs compute on epoch-millisecond arithmetic, so their results do not depend
on the session time zone; the UTC setting only makes timestamps display and
collect the way the data defines them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_utc(spark: SparkSession) -> SparkSession:
    """Render and collect timestamps in UTC, the time zone of all inputs."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_stateful_streaming(spark: SparkSession, partitions: int | None = None,
                           count_state: bool = True) -> SparkSession:
    """Settings for streaming jobs: RocksDB state (spills to disk, required by
    transformWithState) and an explicit state partition count.

    ``count_state`` reports how many rows the state holds, for which every write first has to
    look up its key.

    The number of shuffle partitions of a streaming query is fixed at its first
    checkpoint, so it has to be chosen before the first run.
    """
    use_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", str(count_state).lower())
    if partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the folder named by ``spark.checkpoint.dir``. Only a local-mode
    session, whose executors share the driver's disk, may fall back to a fresh
    temporary folder when the setting is missing.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job inside the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
