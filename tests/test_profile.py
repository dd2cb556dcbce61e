"""Missing values per column, on a small made-up table."""

from aeroframe.plans.profile import column_profile, missing_value_profile


def test_cells_are_counted_by_the_way_they_are_missing(spark):
    texts = [None, "\\N", "null", "-", "N/A", "", "NULL", " ", "\\N ", "a", "a", "A"]
    numbers = [None, 0.0, -0.0, 1.5, 1.5, None, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0]
    df = spark.createDataFrame(list(zip(texts, numbers, strict=True)), "`a.text` string, number double")
    out = {r[0]: tuple(r[1:]) for r in column_profile(df).collect()}
    assert out == {"a.text": (12, 1, 1, 1, 1, 1, 1, 6, 5), "number": (12, 2, 0, 0, 0, 0, 0, 10, 3)}


def test_empty_table_still_has_its_columns(spark):
    df = spark.createDataFrame([], "a string, b int")
    out = missing_value_profile({"none": df, "again": df}).collect()
    assert sorted(tuple(r) for r in out) == [(t, c, *[0] * 9) for t in ("again", "none") for c in ("a", "b")]
