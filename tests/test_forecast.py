"""Forecast of services: hand-computed probabilities, and better than a constant on the tables."""

import pytest

from aeroframe.plans import forecast
from aeroframe.sources.tables import AviationTables
from support import data_dir
from test_snapshots import DAYS, archive


def histories(spark, texts):
    rows = [(i, "A", "B", text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "airline_id long, src_airport string, dest_airport string, history string")


def by_service(df):
    return {r["airline_id"]: (r["present"], r["p_last"], r["p_next"]) for r in df.collect()}


def test_histories_have_a_letter_for_each_snapshot(spark):
    # The archive's third snapshot holds only a row without a carrier.
    table = archive(spark, {(1, "A", "B"): [0, 3], (2, "A", "B"): [1], (None, "A", "B"): [2]})
    assert {r["airline_id"]: r["history"] for r in forecast.service_histories(table).collect()} == {1: "1001", 2: "0100"}


def test_probabilities_by_hand(spark):
    out = by_service(forecast.service_forecast(histories(spark, ["111", "110", "101", "001"]), memory=1))
    # Before the last snapshot three services were followed once: two of them were present again.
    base = (2 + 2 * 0.5) / (3 + 2)
    after_1, after_0 = (2 + 2 * base) / (3 + 2), base
    assert out[0][1] == pytest.approx(after_1) and out[1][1] == pytest.approx(after_1)
    assert out[2][1] == pytest.approx(after_0)
    assert out[3][1] is None
    # With the last one there are six cases, four of them present; five followed a presence and three of those stayed.
    base = (4 + 2 * 0.5) / (6 + 2)
    after_1, after_0 = (3 + 2 * base) / (5 + 2), (1 + 2 * base) / (1 + 2)
    assert [out[i][2] for i in range(4)] == pytest.approx([after_1, after_0, after_1, after_1])
    assert [out[i][0] for i in range(4)] == [True, False, True, True]


def test_last_snapshot_does_not_change_its_own_forecast(spark):
    before = by_service(forecast.service_forecast(histories(spark, ["1011", "1100", "0110", "0101"])))
    after = by_service(forecast.service_forecast(histories(spark, ["1010", "1101", "0111", "0100"])))
    assert [before[i][1] for i in range(4)] == [after[i][1] for i in range(4)]


def test_few_snapshots(spark):
    assert by_service(forecast.service_forecast(histories(spark, ["1"]))) == {0: (True, None, None)}
    two = by_service(forecast.service_forecast(histories(spark, ["10", "01"])))
    assert two[0][1] is None and two[1][1] is None
    assert 0 < two[0][2] < 1 and 0 < two[1][2] < 1
    assert forecast.service_forecast(histories(spark, [])).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_better_than_the_constant_share(spark, sf):
    out = forecast.service_forecast(forecast.service_histories(AviationTables(spark, data_dir(sf)).route_snapshots))
    loss = forecast.forecast_loss(out).first()
    assert loss["loss"] < 0.95 * loss["constant_loss"]
    assert out.where("p_next IS NULL OR p_next <= 0 OR p_next >= 1 OR p_last <= 0 OR p_last >= 1").isEmpty()
