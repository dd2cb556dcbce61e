"""Generic table operators against straightforward window or Python formulations."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from aeroframe.operators.tables import (
    first_row_per_group,
    number_within_groups,
    top_with_ties,
    with_group_size,
)


def _skewed(spark):
    # Made-up rows: one group holds most rows, small groups include a NULL key.
    rows = [("hot", "X", i) for i in range(3000)]
    rows += [("g%d" % (i % 7), None if i % 3 == 0 else "Y", 10000 + i) for i in range(200)]
    return spark.createDataFrame(rows, "name string, country string, id long")


def test_numbering_splits_a_hot_group_and_matches_a_window(spark):
    df = _skewed(spark)
    got = number_within_groups(df, ["name", "country"], "id", "rn", chunks=6)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("name", "country").orderBy("id")).cast("int"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_first_row_per_group_takes_smallest_order(spark):
    df = _skewed(spark)
    got = sorted(tuple(r) for r in first_row_per_group(df, ["name", "country"], "id", ["id", "name", "country"]).collect())
    want = sorted(tuple(r) for r in df.groupBy("name", "country").agg(F.min("id").alias("id")).select("id", "name", "country").collect())
    assert got == want


def test_group_size_counts_null_group(spark):
    df = _skewed(spark)
    sizes = {(r["name"], r["country"]): r["n"] for r in with_group_size(df, "country", "n").select("name", "country", "n").distinct().collect()}
    assert sizes[("hot", "X")] == 3000
    assert sizes[("g0", None)] == df.where(F.col("country").isNull()).count()


def test_top_with_ties_for_k_above_one(spark):
    df = spark.createDataFrame([(1, 5), (2, 9), (3, 9), (4, 7), (5, None)], "id int, v int")
    assert sorted(r["id"] for r in top_with_ties(df, "v", 1).collect()) == [2, 3]
    assert sorted(r["id"] for r in top_with_ties(df, "v", 2).collect()) == [2, 3]
    assert sorted(r["id"] for r in top_with_ties(df, "v", 3).collect()) == [2, 3, 4]
    assert sorted(r["id"] for r in top_with_ties(df, "v", 1, reuse=True).collect()) == [2, 3]


def test_sort_by_measure_orders_and_breaks_ties(spark):
    from aeroframe.operators.tables import sort_by_measure

    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "code string, n int")
    assert [r["code"] for r in sort_by_measure(df, "n", tiebreak=["code"]).collect()] == ["c", "a", "b", "d"]
    assert [r["code"] for r in sort_by_measure(df, "n", ascending=True, tiebreak=["code"]).collect()] == ["d", "a", "b", "c"]


def test_summaries_come_largest_first(spark):
    from aeroframe.plans import network
    from aeroframe.sources.tables import AviationTables
    from support import data_dir

    t = AviationTables(spark, data_dir("odd"))
    for df in (network.destination_summary(t.route), network.airline_summary(t.route), network.routes_per_airline(t.route)):
        counts = [r["routes"] for r in df.collect()]
        assert counts == sorted(counts, reverse=True)
