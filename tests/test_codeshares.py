"""Who flies the pairs that carriers sell as codeshares, on made-up routes."""

from aeroframe.plans.network import codeshare_operators


def test_operators_of_codeshares(spark):
    rows = [
        (1, "A", "B", "Y"), (1, "A", "B", "Y"), (2, "A", "B", None), (2, "A", "B", ""),  # 2 flies for 1
        (1, "B", "A", "Y"), (1, "B", "A", ""), (3, "B", "A", "y"),  # 1 flies itself, and so does 3
        (1, "A", "C", "Y"), (2, "A", "C", "Y"),  # nobody flies
        (4, "a", "B", "Y"), (4, "a", "B", None),  # only 4 itself; codes differ in case
        (5, "C", "A", "Y"), (1, "C", "A", ""), (2, "C", "A", ""), (None, "A", "C", ""),  # two others fly; no carrier, no service
    ]
    route = spark.createDataFrame(rows, "airline_id long, src_airport string, dest_airport string, codeshare string")
    assert sorted(tuple(r) for r in codeshare_operators(route).collect()) == [
        (1, "A", "B", False, 1, 2), (1, "A", "C", False, 0, None), (1, "B", "A", True, 1, 3),
        (2, "A", "C", False, 0, None), (4, "a", "B", True, 0, None), (5, "C", "A", False, 2, None),
    ]
    assert codeshare_operators(route.limit(0)).count() == 0
