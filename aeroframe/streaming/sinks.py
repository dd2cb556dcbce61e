"""Durable outputs for streaming aggregations.

A running aggregation in update mode emits, per micro-batch, only the keys
whose value changed. ``BatchLog`` stores each micro-batch's updates in its own
folder ``batch_id=<n>`` with overwrite semantics, so replaying a batch after
a failure rewrites the same folder instead of adding rows: the sink is
idempotent and, with the query's checkpoint, exactly-once. The current table
is the latest value per key across the batch folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# What Spark says of a folder that does not exist yet, or holds no finished file.
_NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class BatchLog:
    """Per-batch update folders plus periodic snapshots of the current table.

    ``batches/batch_id=<n>`` holds the rows batch ``n`` updated. Every
    ``compact_every`` batches the sink also writes
    ``snapshots/snapshot_id=<n>``: the current table as of batch ``n``, built
    from the previous snapshot and the batches since. Reading the current
    table takes the newest snapshot and only the batches after it (partition
    pruning on ``batch_id``), so reads stay bounded however long the stream
    runs. Every write overwrites its own folder, so a replayed batch rewrites
    the same data.
    """

    def __init__(self, path: str, keys: Sequence[str], values: Sequence[str], compact_every: int = 20):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.values = list(values)
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batches/batch_id={batch_id}")
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            spark = batch.sparkSession
            current = self._current(spark, upto=batch_id)
            current.write.mode("overwrite").parquet(f"{self.path}/snapshots/snapshot_id={batch_id}")

    def _read(self, spark: SparkSession, folder: str) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{self.path}/{folder}")
        except AnalysisException as error:
            if error.getCondition() not in _NOTHING_WRITTEN:
                raise
            return None

    def _current(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        snapshots = self._read(spark, "snapshots")
        base, since = None, -1
        if snapshots is not None:
            ids = snapshots.select("snapshot_id")
            if upto is not None:
                ids = ids.where(F.col("snapshot_id") < upto)
            since = ids.agg(F.max("snapshot_id")).first()[0]
            if since is None:
                since = -1
            else:
                base = snapshots.where(F.col("snapshot_id") == since).select(
                    *self.keys, *self.values, F.col("snapshot_id").alias("batch_id")
                )
        batches = self._read(spark, "batches")
        if batches is not None:
            batches = batches.where(F.col("batch_id") > since)
            if upto is not None:
                batches = batches.where(F.col("batch_id") <= upto)
            batches = batches.select(*self.keys, *self.values, "batch_id")
        parts = [df for df in (base, batches) if df is not None]
        if not parts:
            return None
        log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        packed = F.struct(*[F.col(v) for v in self.values])
        picked = log.groupBy(*self.keys).agg(F.max_by(packed, F.col("batch_id")).alias("_v"))
        return picked.select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in self.values])

    def latest(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """One row per key with the values written by the latest batch that updated it.

        Before the first batch has run there is no log yet; with ``schema``
        (a DDL string of the key and value columns) that reads as an empty
        table instead of an error.
        """
        current = self._current(spark)
        if current is None:
            if schema is None:
                raise FileNotFoundError(f"no batches written under {self.path}")
            return spark.createDataFrame([], schema).select(*self.keys, *self.values)
        return current
