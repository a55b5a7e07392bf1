"""Spark session settings the engine relies on.

All time columns are instants; every date, hour and weekday the engine derives
is read in UTC, so the session time zone is pinned to UTC.  Adaptive query
execution is switched on so that joins against small dimension tables become
broadcast joins only once their measured size is known to be small, shuffle
partitions are coalesced, and skewed join partitions (a premiere showtime) are
split at run time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are sized at run time towards this many bytes each.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen sale keys, per-showtime seats) lives in RocksDB, off the
    # JVM heap, with incremental changelog checkpoints.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marquee",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the engine's settings.

    ``master`` is left to the cluster launcher when ``None``; ``extra`` adds or
    overrides configuration (shuffle partitions, checkpoint folder, memory).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Read dates, hours and weekdays in UTC, as every query of the engine does."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Iterative and streaming jobs keep their state below it so that a lost
    executor never loses progress.  There is no fallback to a machine-local
    folder: a job that needs one fails with a clear message instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


_temporary: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("temporary", default=None)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove, at the end, every table that ``durable`` writes inside.

    For runs that have written their results elsewhere by then; also usable as a decorator.
    """
    made: list[tuple[SparkSession, str]] = []
    before = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(before)
        for spark, path in made:
            _delete(spark, path)


def _delete(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table in the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing the chain) and, unlike ``checkpoint()``, gives later plans the
    table's real size rather than an estimate inherited from the plan that
    built it; in iterative jobs that re-join their own output, inherited
    estimates compound round after round.  Without a checkpoint folder the
    frame is persisted in memory and on disk instead.
    """
    spark = df.sparkSession
    if has_checkpoint_dir(spark):
        path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
        if _temporary.get() is not None:
            _temporary.get().append((spark, path))
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


class Stages:
    """The intermediate tables of one run, written below the shared checkpoint folder.

    A written table cuts the lineage, so a lost executor re-reads files instead of
    recomputing the chain, and gives later plans its true size.  ``drop`` removes a
    table that is no longer read and ``close`` removes all that remain; both touch
    only folders this object made itself.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._written: dict[int, tuple[DataFrame, str]] = {}
        self._count = 0

    def save(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self.folder}/{self._count}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(out)] = (out, path)
        return out

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            _, path = self._written.pop(id(table))
            _delete(self.spark, path)

    def close(self, keep: tuple[DataFrame, ...] = ()) -> None:
        """Remove every table but those in ``keep``, which a returned result still reads."""
        kept = {id(table) for table in keep}
        self.drop(*[table for key, (table, _) in self._written.items() if key not in kept])
        if not self._written and self._count:
            _delete(self.spark, self.folder)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
