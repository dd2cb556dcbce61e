"""A corpus in random order, as training shards, by an external shuffle in two passes.

The first pass scatters records over buckets that fit in memory, by seeded
hashes of their id; each bucket belongs to one shard. The second pass loads each
bucket, shuffles it (NumPy's permutation is a Fisher-Yates shuffle) and writes
it. The same seed gives the same order whatever the cluster does.

The shard of a record is the one with the highest hash of (id, shard), so it
depends on the id and the number of shards alone, and one more shard takes
records from all others without moving any between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 32 * 1024 * 1024
_ADDED = ("shard", "bucket", "position")


def shard_of(record_id: Column | str, shards: int, seed: int = 0) -> Column:
    """The shard, from 0, of a record id; NULL ids share one shard."""
    draws = [F.struct(F.xxhash64(record_id, F.lit(seed), F.lit(shard)), F.lit(shard).alias("shard")) for shard in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def record_size(text: Column | str) -> Column:
    """Bytes of a record: its text in UTF-8 and eight for the id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 8


def write_shuffled_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Writes all rows of ``docs`` in random order as Parquet files under ``path``, one folder per shard.

    Returns the written rows: the columns of ``docs``, ``shard``, and ``slot``,
    the row's place in the order of its shard, without gaps from 0. Columns of
    ``docs`` named shard, slot, bucket or position are left out. A single text
    larger than a bucket makes its bucket that much larger. Rows that repeat an
    id share a shard, not a bucket.
    """
    records = docs.drop("slot", *_ADDED)
    total = docs.agg(F.sum(record_size(text_col))).first()[0] or 0
    per_shard = max(1, -(-total // (shards * bucket_bytes)))
    inner = F.pmod(F.xxhash64(id_col, F.crc32(F.coalesce(text_col, F.lit(""))), F.lit(seed), F.lit("bucket")), F.lit(per_shard))
    scattered = records.withColumn("bucket", (shard_of(id_col, shards, seed) * per_shard + inner).cast("int"))
    kinds = [f"`{field.name}` {field.dataType.simpleString()}" for field in records.schema]

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        bucket = TaskContext.get().partitionId()
        # Rows arrive in any order; a fixed one first makes the shuffle repeatable.
        fixed = pc.sort_indices(table, sort_keys=[(id_col, "ascending"), (text_col, "ascending")])
        order = np.random.default_rng([seed, bucket]).permutation(len(table))
        table = table.take(fixed.take(pa.array(order))).drop_columns(["bucket"])
        numbers = {"shard": np.full(len(table), bucket // per_shard), "bucket": np.full(len(table), bucket), "position": np.arange(len(table))}
        for name, values in numbers.items():
            table = table.append_column(name, pa.array(values, pa.int64() if name == "position" else pa.int32()))
        yield from table.to_batches(max_chunksize=2000)

    shuffled = scattered.repartitionById(shards * per_shard, "bucket").mapInArrow(
        shuffle, ", ".join([*kinds, "shard int", "bucket int", "position bigint"])
    )
    shuffled.write.partitionBy("shard").parquet(f"{path}/records")
    written = docs.sparkSession.read.schema(shuffled.schema).parquet(f"{path}/records")
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        written.groupBy("shard", "bucket")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    return written.join(starts, "bucket").select(
        *records.columns, "shard", (F.col("start") + F.col("position")).alias("slot")
    )
