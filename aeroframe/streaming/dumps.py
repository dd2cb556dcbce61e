"""Streaming extraction of record blocks from exported text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeroframe.operators.blocks import extract_marked_blocks
from aeroframe.plans.dumps import keyed_by_index


def dump_file_stream(
    spark: SparkSession, root: str, index: DataFrame, max_files_per_trigger: int | None = None
) -> DataFrame:
    """(dump_id, text): one row per file arriving anywhere below ``root``, read whole, keyed through ``index`` by its relative path."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(root).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("text"))
    return keyed_by_index(files, root, index)


def start_marked_blocks(
    spark: SparkSession, input_path: str, index: DataFrame, output_path: str, checkpoint_path: str,
    trigger: str = "available", interval: str = "1 minute", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the lines of each arriving file's last record block to a Parquet table.

    Each file is read whole and processed once; the Parquet file sink and the
    checkpoint make every batch's output appear exactly once across restarts.
    """
    files = dump_file_stream(spark, input_path, index, max_files_per_trigger)
    lines = extract_marked_blocks(files, "dump_id", "text", which="last")
    writer = (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    if trigger == "available":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    return writer.start(output_path)
