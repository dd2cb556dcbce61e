"""Streaming jobs over route files arriving in a folder.

Every job reads new Parquet files with a declared schema (streaming sources
never infer), keeps its progress in a checkpoint folder and can be stopped
and restarted at any time: a restart resumes from the last committed batch,
so no file is read twice and none is skipped. ``trigger="available"``
processes what has arrived and stops, which suits scheduled runs;
``trigger="continuous"`` keeps polling with the given interval.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aeroframe.plans.network import departures_by_carrier_and_source, endpoint_codes
from aeroframe.sources.normalize import normalize_routes
from aeroframe.sources.schemas import ROUTE_RAW_SCHEMA
from aeroframe.streaming.sinks import BatchLog

MOVEMENT_KEYS, MOVEMENT_VALUES = ["code"], ["movements"]
DEPARTURE_KEYS, DEPARTURE_VALUES = ["airline_id", "src_airport"], ["departures"]


def route_stream(spark: SparkSession, input_path: str, schema: T.StructType = ROUTE_RAW_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """Normalised route rows from Parquet files as they arrive under ``input_path`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return normalize_routes(reader.parquet(input_path))


def _trigger(writer, trigger: str, interval: str):
    if trigger == "available":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


@contextmanager
def _state_partitions(spark: SparkSession, n: int | None):
    """Start a stateful query with ``n`` state partitions (default: the cluster's parallelism).

    A streaming query copies the session's settings when it starts and its
    first start fixes the number of state partitions in the checkpoint, so
    the setting is changed only around ``start()`` and restored afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def start_route_ingest(
    spark: SparkSession, input_path: str, output_path: str, checkpoint_path: str,
    trigger: str = "available", interval: str = "1 minute",
) -> StreamingQuery:
    """Append normalised route rows to a Parquet table; the file sink commits each batch exactly once."""
    writer = (
        route_stream(spark, input_path).writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, trigger, interval).start(output_path)


def start_airport_movements(
    spark: SparkSession, input_path: str, log_path: str, checkpoint_path: str,
    trigger: str = "available", interval: str = "1 minute", state_partitions: int | None = None,
) -> StreamingQuery:
    """Running departures-plus-arrivals per code; per-code counts live in the state store."""
    counts = endpoint_codes(route_stream(spark, input_path)).groupBy("code").agg(F.count(F.lit(1)).alias("movements"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(BatchLog(log_path, MOVEMENT_KEYS, MOVEMENT_VALUES))
        .option("checkpointLocation", checkpoint_path)
    )
    with _state_partitions(spark, state_partitions):
        return _trigger(writer, trigger, interval).start()


def airport_movements_table(spark: SparkSession, log_path: str) -> DataFrame:
    """Current movements per code from the update log."""
    return BatchLog(log_path, MOVEMENT_KEYS, MOVEMENT_VALUES).latest(spark, "code string, movements bigint")


def start_frequent_departures(
    spark: SparkSession, input_path: str, log_path: str, checkpoint_path: str,
    more_than: int = 3, trigger: str = "available", interval: str = "1 minute", state_partitions: int | None = None,
) -> StreamingQuery:
    """Running route counts per (carrier id, source); groups are reported once above ``more_than``."""
    counts = departures_by_carrier_and_source(route_stream(spark, input_path))
    writer = (
        counts.where(F.col("departures") > more_than)
        .writeStream.outputMode("update")
        .foreachBatch(BatchLog(log_path, DEPARTURE_KEYS, DEPARTURE_VALUES))
        .option("checkpointLocation", checkpoint_path)
    )
    with _state_partitions(spark, state_partitions):
        return _trigger(writer, trigger, interval).start()


def frequent_departures_table(spark: SparkSession, log_path: str) -> DataFrame:
    """Current (airline_id, src_airport, departures) above the threshold from the update log."""
    return BatchLog(log_path, DEPARTURE_KEYS, DEPARTURE_VALUES).latest(
        spark, "airline_id bigint, src_airport string, departures bigint"
    )
