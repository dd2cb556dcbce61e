"""Generic table operators: top-k with ties, per-group numbering, group sizes.

They are written to stay correct and parallel when one group holds a large
share of all rows: ranking over a whole table is a global aggregate (a tree of
partial maxima) plus a filter instead of a single-partition window, and group
sizes are a partial aggregation joined back instead of a window that buffers a
whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aeroframe.session import work_dir

# Rows that one task groups at a time, rows of a lookup that every executor may hold, and rows of a key in one block.
ROWS_PER_TASK = 500_000
BROADCAST_ROWS = 1_500_000
BLOCK_ROWS = 500


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once, store it as Parquet under the shared checkpoint folder, and read it back.

    Used for an intermediate that a plan consumes more than once (an
    aggregate feeding both a maximum and the rows reaching it, the state of
    an iteration): Spark cannot share the shuffle between a scalar subquery
    and the main plan, so without this the large input would be scanned and
    aggregated again for every use. The returned DataFrame starts from the
    stored files, which cuts the lineage and survives the loss of executors.
    Unlike ``DataFrame.checkpoint``, which runs its input once for the action
    and once more to write the files, the input is computed exactly once.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread_rows(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` (all columns by default), about ``ROWS_PER_TASK`` rows to a task.

    Use it before grouping by the same keys when most groups have one row.
    Summing up inside each scan task saves nothing then, and its hash table
    grows with the files; after this shuffle it stays small at any size.
    The rows are counted first, which reads no column of a Parquet table.
    """
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1)
    return df.repartition(tasks, *(keys or df.columns))


def small_side(df: DataFrame) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``BROADCAST_ROWS`` rows, else as it is.

    For narrow lookups (a key and a name) that meet a much larger table: the
    large table is then joined where it is read, without a shuffle. A session
    that turns broadcast joins off (a negative threshold) gets none.
    """
    allowed = not df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return F.broadcast(df) if allowed and df.count() <= BROADCAST_ROWS else df


def pairs_by_key(left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str, how: str = "inner") -> DataFrame:
    """Every pair of a ``left`` and a ``right`` row with equal ``key``: (key, other columns of left, other columns of right).

    For keys with many rows on both sides, where the result is far larger than
    the input. Both sides are packed into blocks of about ``BLOCK_ROWS`` rows
    of one key, blocks are paired, and the pairs of blocks are dealt out evenly
    before they are unfolded, so a key that makes most of the result is shared
    by all tasks. ``left_id`` and ``right_id`` decide the block of a row. The
    columns of ``left`` vary fastest, which stores long results compactly.
    ``how`` is ``inner`` or ``left``; ``left`` keeps left rows without a partner.
    """
    spark = left.sparkSession

    def blocks(df: DataFrame, row_id: str, name: str) -> DataFrame:
        counts = df.groupBy(F.col(key).alias("_key")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("_blocks"))
        values = F.struct(*[c for c in df.columns if c not in (key, row_id)])
        block = F.pmod(F.xxhash64(row_id), F.col("_blocks")).alias(f"{name}_block")
        return df.join(counts, F.col(key).eqNullSafe(F.col("_key"))).groupBy(key, block).agg(F.collect_list(values).alias(name))

    paired = blocks(left, left_id, "_left").join(blocks(right, right_id, "_right"), key, how)
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = paired.repartition(tasks, key, "_left_block", "_right_block")
    unfolded = dealt.select(key, "_left", F.explode_outer("_right").alias("_r")).select(key, "_r", F.explode("_left").alias("_l"))
    return unfolded.select(key, "_l.*", "_r.*")


def top_with_ties(df: DataFrame, measure: str, k: int = 1, reuse: bool = False) -> DataFrame:
    """Every row whose rank by ``measure`` (highest first) is at most ``k``.

    The cut-off is the k-th highest value counting repeats, found by a
    distributed top-k (per-partition heaps merged on the driver, at most k
    values) and applied as a scalar subquery, so no partition ever holds more
    than its own share of the input. NULL measures never qualify.
    ``reuse=True`` materialises ``df`` first, so an expensive input is
    computed once instead of once per use.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if reuse:
        df = materialize(df)
    values = df.select(F.col(measure).alias("_v")).where(F.col("_v").isNotNull())
    if k == 1:
        cutoff = values.select(F.max("_v")).scalar()
    else:
        cutoff = values.orderBy(F.col("_v").desc()).limit(k).select(F.min("_v")).scalar()
    return df.where(F.col(measure) >= cutoff)


def sort_by_measure(df: DataFrame, measure: str, ascending: bool = False, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Rows ordered by ``measure`` (busiest first by default), ties broken by ``tiebreak`` ascending.

    A full sort is a range shuffle of the whole input; use it for final,
    already aggregated results, and ``first_n_rows`` when only the top is
    needed.
    """
    key = F.col(measure).asc() if ascending else F.col(measure).desc()
    return df.orderBy(key, *[F.col(c).asc() for c in tiebreak])


def first_n_rows(df: DataFrame, order: Sequence[str | Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in the given order (a distributed top-n, not a full sort)."""
    return df.orderBy(*_cols(order)).limit(n)


def numbered_first_n(df: DataFrame, order: Sequence[str | Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows in order with their 1-based position.

    The numbering window runs over the at most ``n`` rows that survive the
    top-n, never over the full input.
    """
    top = first_n_rows(df, order, n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*_cols(order))).cast("int"))


def number_within_groups(
    df: DataFrame, keys: Sequence[str], order: str, out: str = "row_no", chunks: int | None = None
) -> DataFrame:
    """Add the 1-based position of each row within its group, ordered by ``order``.

    ``order`` must be unique within a group. A window partitioned by the group
    keys would sort each group inside one task; instead rows are range
    partitioned on (keys, order), so a large group spreads over several
    consecutive chunks. Each chunk is numbered locally, the per-chunk counts
    (one row per group and chunk) give each chunk's starting offset, and the
    offset is added back. The range-partitioned copy is stored once so both
    uses see the same chunks.
    """
    spark = df.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunked = materialize(df.repartitionByRange(n, *keys, order).withColumn("_chunk", F.spark_partition_id()))
    local = chunked.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_chunk", *keys).orderBy(order))
    )
    sizes = chunked.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = [local[k].eqNullSafe(offsets[k]) for k in keys] + [local["_chunk"] == offsets["_chunk"]]
    joined = local.join(offsets, cond, "inner")
    return joined.select(
        *[local[c] for c in df.columns], (offsets["_offset"] + local["_local"]).cast("int").alias(out)
    )


def rows_beyond_nth(df: DataFrame, keys: Sequence[str], order: str, n: int = 3, out: str = "row_no") -> DataFrame:
    """Rows numbered above ``n`` within their group (by ``order``, unique per group), with the number.

    Groups with at most ``n`` rows are dropped first with a partial
    aggregation; the remaining rows are numbered with
    ``number_within_groups``, which never sorts a whole group in one task.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_group_rows")).where(F.col("_group_rows") > n)
    cond = [df[k].eqNullSafe(sizes[k]) for k in keys]
    big = df.join(sizes, cond, "left_semi")
    return number_within_groups(big, keys, order, out).where(F.col(out) > n)


def first_row_per_group(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """One row per group: the row with the smallest ``order`` value.

    A ``min_by`` aggregate with map-side partial aggregation, so a large group
    is reduced in every task before the shuffle.
    """
    packed = F.struct(*[F.col(c) for c in cols])
    picked = df.groupBy(*keys).agg(F.min_by(packed, F.col(order)).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def with_group_size(df: DataFrame, group: str, out: str) -> DataFrame:
    """Every row plus the number of rows sharing its ``group`` value (NULL is one group)."""
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias(out))
    return df.join(sizes, df[group].eqNullSafe(sizes[group]), "inner").drop(sizes[group])


def fill_rate_by_group(
    df: DataFrame, col: str, group: str, filled: str = "filled", with_group: str = "with_group", pct: str = "pct"
) -> DataFrame:
    """Per group: non-NULL count of ``col``, non-NULL count of the group key, and the first as a percentage of the second.

    The percentage is NULL where the denominator is 0 (the NULL group).
    """
    return (
        df.groupBy(group)
        .agg(F.count(col).alias(filled), F.count(group).alias(with_group))
        .withColumn(pct, F.try_divide(F.col(filled) * 100, F.col(with_group)).cast("double"))
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, NULL equal to NULL; the memory of a task does not grow with the table."""
    return spread_rows(df).dropDuplicates()
