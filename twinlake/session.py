"""Session helpers: recommended settings, the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins from measured sizes
# (broadcasting a side only once its materialised size is known to be small) and splits
# skewed partitions, which the update feed needs for its hot twins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def builder(master: str = "local[*]", shuffle_partitions: int = 8, **extra):
    """A session builder with the recommended settings, for scripts and tests."""
    b = SparkSession.builder.master(master).config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    b = b.config("spark.ui.enabled", "false")
    for k, v in {**RECOMMENDED_CONF, **extra}.items():
        b = b.config(k, v)
    return b


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Iterative and stateful jobs keep their intermediate tables there, so the folder must be
    visible to every executor. It is read from the session and never invented here.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; iterative and stateful jobs need a shared folder")
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run of one job."""
    return f"{checkpoint_dir(spark)}/twinlake/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a table in the shared checkpoint folder and return that table.

    Iterative jobs call this every round, so a lost executor recomputes at most one round and
    plans do not grow with the number of rounds. The table's size is known when the next round
    is planned, so a small one is broadcast without being shuffled first.
    """
    path = scratch_path(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """The session with these settings; its own return afterwards."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state on the executors' disks instead of in their memory.

    A batch then saves only what it changed, so a state with every message of a feed neither fills
    the executors nor is copied for each batch. The session's own settings return afterwards.
    """
    return _settings(spark, STATE_ON_DISK)


def text_batches(rows: int) -> dict[str, str]:
    """Settings under which Python is handed at most ``rows`` rows at a time, and Parquet is read 500 at a time.

    Spark reads 4,096 rows into one array a column. For whole texts that takes tens of megabytes, for
    which an executor's heap grows.
    """
    return {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows), "spark.sql.parquet.columnarReaderBatchSize": "500"}


def small_batches(spark: SparkSession, rows: int = 500):
    """Steps that run inside read few rows at a time and hand Python at most ``rows``.

    A batch of whole texts is held several times over: by the executor, by Arrow, as Python strings and
    as what is made of them. Python's processes keep that memory for the steps that follow.
    """
    return _settings(spark, text_batches(rows))
