"""Durable, replay-safe result tables written from ``foreachBatch``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGED = 16  # so many runs become one


class UpsertTable:
    """Rows keyed by ``keys``, of which the latest write of a key holds its value.

    Each batch writes one run, a folder with its own keys only, which a repeated batch replaces.
    Every ``MERGED`` runs are merged into a larger one, and so on, so a row is rewritten a few times
    however long a stream runs, and a reader opens a few dozen runs.  Nothing is deleted.

    ``order`` names a column that tells which write is the latest, for batches that may hold older
    values than earlier ones; without it the highest batch wins.  Where ``gone`` names a boolean
    column, a row in which it is true removes its key.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: str | None = None, gone: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys, self.order, self.gone = list(keys), order, gone

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch_id = int(batch_id)
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        size = MERGED
        while size <= batch_id + 1:
            number = (batch_id + 1) // size - 1  # the last full set of runs; its last batch may have had no rows
            if (batch_id + 1) % size == 0 or not self._is_written(self._merged(size, number)):
                runs = self._runs(number * size, (number + 1) * size, size // MERGED)
                if runs:
                    self._latest(runs).write.mode("overwrite").parquet(self._merged(size, number))
            size *= MERGED

    def _merged(self, size: int, number: int) -> str:
        return f"{self.path}_merged/{size}-{number}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def _is_written(self, path: str) -> bool:
        fs, p = self._fs(f"{path}/_SUCCESS")
        return fs.exists(p)

    def _batches(self) -> list[int]:
        """Batches that have a folder, the last one first."""
        fs, p = self._fs(self.path)
        names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
        return sorted((int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")), reverse=True)

    def exists(self) -> bool:
        """Whether a batch has been written."""
        return any(self._is_written(f"{self.path}/batch_id={b}") for b in self._batches())

    def _runs(self, start: int, end: int, size: int) -> DataFrame | None:
        """Rows of the batches from ``start`` to before ``end``, from the largest runs of at most ``size`` that hold them."""
        found = []
        while start < end:
            run = size
            while run > 1 and (start % run or start + run > end or not self._is_written(self._merged(run, start // run))):
                run //= MERGED
            if run > 1:
                found.append(self.spark.read.parquet(self._merged(run, start // run)))
            elif self._is_written(f"{self.path}/batch_id={start}"):
                found.append(self.spark.read.parquet(f"{self.path}/batch_id={start}").withColumn("batch_id", F.lit(start).cast("long")))
            start += run
        return reduce(DataFrame.unionByName, found) if found else None

    def _latest(self, runs: DataFrame) -> DataFrame:
        values = [c for c in runs.columns if c not in self.keys]
        latest = F.max_by(F.struct(*values), F.struct(*([self.order] if self.order else []), "batch_id"))
        return runs.groupBy(*self.keys).agg(latest.alias("_v")).select(*self.keys, "_v.*")

    def read(self, upto: int | None = None) -> DataFrame:
        """The table after batch ``upto``, or after the last one."""
        upto = self._batches()[0] if upto is None else int(upto)
        size = 1
        while size * MERGED <= upto + 1:
            size *= MERGED
        runs = self._runs(0, upto + 1, size)
        if runs is None:  # nothing was written by then
            return self.spark.read.parquet(self.path).drop("batch_id").limit(0)
        rows = self._latest(runs)
        if self.gone:
            rows = rows.where(~F.col(self.gone)).drop(self.gone)
        return rows.drop("batch_id", *([self.order] if self.order else []))


class AppendTable:
    """Rows appended per batch (quarantine, emitted windows); a replayed batch replaces its folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop("batch_id")
