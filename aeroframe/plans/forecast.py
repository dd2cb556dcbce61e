"""Which services the next snapshot of the route table will hold, learned from how services came and went.

A service's history is a text with one letter per snapshot, 1 if it was present and 0 if not. How often a
service was present after each ending of its history gives the forecast: the
longest ending counts most, and shorter ones stand in where it is rare. An ending that covers a year tells
seasonal services from those that were dropped.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.plans.snapshots import SERVICE, snapshot_calendar

# Snapshots that a forecast looks back on. A model has at most 2 ** (MEMORY + 1) endings.
MEMORY = 4
# A shorter ending counts as much as this many services with the longer one.
SHORTER_ENDING_WEIGHT = 2.0


def service_histories(snapshots: DataFrame) -> DataFrame:
    """(service, history): one row per service, with a letter for each snapshot in the table in date order."""
    calendar = snapshot_calendar(snapshots)
    present = snapshots.where(F.col("airline_id").isNotNull()).select(*SERVICE, "snapshot_date").distinct()
    # One row per snapshot.
    dated = present.join(F.broadcast(calendar.select("snapshot_date", "number")), "snapshot_date")
    seen = dated.groupBy(*SERVICE).agg(F.collect_set("number").alias("seen"))
    numbers = F.sequence(F.lit(1), F.lit(calendar.count()).cast("int"))
    letters = F.transform(numbers, lambda i: F.when(F.array_contains("seen", i), "1").otherwise("0"))
    return seen.select(*SERVICE, F.array_join(letters, "").alias("history"))


def _ending_counts(histories: DataFrame, memory: int) -> dict[str, tuple[int, int]]:
    """How many services had each ending before some snapshot, and how many of them were present in it.

    Services count from their first presence on. Equal histories are counted before they
    are taken apart, and the result is as small as the model.
    """
    patterns = histories.groupBy("history").agg(F.count(F.lit(1)).alias("services"))
    first, length = F.instr("history", "1"), F.length("history")
    targets = patterns.where(first < length).select("*", F.explode(F.sequence(first + 1, length)).alias("target"))
    lengths = F.explode(F.sequence(F.lit(0), F.least(F.lit(memory), F.col("target") - 1)))
    endings = targets.select("*", lengths.alias("letters"))
    ending = F.substring("history", F.col("target") - F.col("letters"), F.col("letters"))
    present = F.when(F.substring("history", F.col("target"), F.lit(1)) == "1", F.col("services")).otherwise(0)
    counts = endings.groupBy(ending.alias("ending")).agg(F.sum("services").alias("services"), F.sum(present).alias("present"))
    return {row["ending"]: (row["services"], row["present"]) for row in counts.collect()}


def _next_presence(histories: DataFrame, snapshots: int, memory: int) -> F.Column:
    """The probability that a service is present after its ``history``, which has ``snapshots`` letters; NULL below two of them."""
    if snapshots < 2:
        return F.lit(None).cast("double")
    counts = _ending_counts(histories, memory)

    def probability(ending: str) -> float:
        shorter = probability(ending[1:]) if ending else 0.5
        services, present = counts.get(ending, (0, 0))
        return (present + SHORTER_ENDING_WEIGHT * shorter) / (services + SHORTER_ENDING_WEIGHT)

    letters = min(memory, snapshots)
    model = [F.lit(x) for e in product("01", repeat=letters) for x in ("".join(e), probability("".join(e)))]
    return F.try_element_at(F.create_map(*model), F.substring("history", snapshots - letters + 1, letters))


def service_forecast(histories: DataFrame, memory: int = MEMORY) -> DataFrame:
    """Per service: whether the last snapshot has it, the probability of that as seen before, and that of the snapshot to come.

    ``p_last`` uses nothing of the last snapshot and is NULL for services first seen there.
    """
    row = histories.select(F.length("history").alias("n")).first()
    n = row["n"] if row else 1
    earlier = histories.select(F.substring("history", 1, n - 1).alias("history")).where(F.contains("history", F.lit("1")))
    past = histories.select("*", F.substring("history", 1, n - 1).alias("past"))
    p_next = _next_presence(histories, n, memory)
    p_last = _next_presence(earlier, n - 1, memory)
    with_next = past.select(*SERVICE, (F.substring("history", n, 1) == "1").alias("present"), p_next.alias("p_next"), F.col("past").alias("history"))
    known_before = F.when(F.contains("history", F.lit("1")), p_last)
    return with_next.select(*SERVICE, "present", known_before.alias("p_last"), "p_next")


def forecast_loss(forecast: DataFrame) -> DataFrame:
    """One row: services with a ``p_last``, its mean logarithmic loss, and the loss of giving each of them the share present."""
    hit = F.when(F.col("present"), F.col("p_last")).otherwise(1 - F.col("p_last"))
    share = F.avg(F.col("present").cast("int"))
    summary = forecast.where(F.col("p_last").isNotNull()).agg(F.count(F.lit(1)).alias("services"), (-F.avg(F.log(hit))).alias("loss"), share.alias("share"))

    def part(p: F.Column) -> F.Column:
        return F.when(p > 0, -p * F.log(p)).when(p == 0, 0.0)

    return summary.select("services", "loss", (part(F.col("share")) + part(1 - F.col("share"))).alias("constant_loss"))
