"""What a stream has to remember, in tables by show date or day on shared storage.

A micro-batch reads only the parts that its own rows belong to.  So what was decided for
shows that have started, or counted on days gone by, is out of the way, but a row that
arrives weeks late still finds it.  Each micro-batch adds a small folder to the parts it
touches; once a part has many of them they are merged into one, which later batches read
instead.  Folders carry the number of their
batch: a batch that is tried again replaces its own and never reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import path_exists

# Rows of shows that are not in the schedule.
UNKNOWN = "unknown"
MERGE_FOLDERS = 16


def with_part(rows: DataFrame, showtimes: DataFrame) -> DataFrame:
    """``rows`` with the date of their showtime as text in ``part``."""
    dates = showtimes.select("showtime_id", F.date_format("starts_at", "yyyy-MM-dd").alias("part"))
    return rows.join(dates, "showtime_id", "left").withColumn("part", F.coalesce("part", F.lit(UNKNOWN)))


class Ledger:
    """Rows of ``schema`` by ``part``, a text, below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark, self.folder, self.schema = spark, folder, T.StructType.fromDDL(schema)

    def _folders(self, part: str, batch_id: int) -> list[str]:
        """What batches before ``batch_id`` left for a part: the last merged folder and those after it."""
        folder = f"{self.folder}/part={part}"
        if not path_exists(self.spark, folder):
            return []
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        names = [f.getPath().getName() for f in path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path)]
        found = sorted((int(n), kind) for kind, n in (name.split("=") for name in names if "=" in name) if int(n) < batch_id)
        whole = max((n for n, kind in found if kind == "merged"), default=None)
        return [f"{folder}/{kind}={n}" for n, kind in found if whole is None or n > whole or (n, kind) == (whole, "merged")]

    def read(self, parts: list[str], batch_id: int) -> DataFrame:
        """Rows of the given parts from all batches before ``batch_id``."""
        folders = [f for part in parts for f in self._folders(part, batch_id)]
        # Spark leaves out joins with a table that it knows to be empty.
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema).limit(0)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Keep ``rows``, which have a ``part``, as those of ``batch_id``."""
        (rows.select(*self.schema.fieldNames(), "part", F.lit(batch_id).alias("batch")).repartition("part").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("part", "batch").parquet(self.folder))

    def merge(self, parts: list[str], batch_id: int) -> None:
        """Merge the folders of parts that have many."""
        for part in parts:
            if len(self._folders(part, batch_id + 1)) >= MERGE_FOLDERS:
                self.read([part], batch_id + 1).coalesce(1).write.mode("overwrite").parquet(
                    f"{self.folder}/part={part}/merged={batch_id}")
