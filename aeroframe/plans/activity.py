"""Which carriers are still operating, learned from route activity and an unreliable flag.

The documented activity flag is often wrong, and more often for one kind of
carrier than for the other, but it is wrong whatever a carrier's routes are. So
the flag is learned as a noisy label. A logistic regression (Spark ML) gives
each carrier the probability that one with such routes is flagged Y, always
from a fit that has not seen the carrier itself. These probabilities form two
groups, and the means of the groups show how often operating and dormant
carriers are flagged Y. Stretching the range between the means gives the
probability that a carrier operates. A record is flagged for review where its
documented flag contradicts that with confidence.

Features come from one pass over the routes (per-pair reduction, then per
carrier; partial aggregation absorbs the big carriers) and are stored once,
so fitting and scoring read the per-carrier table, not the routes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.operators.tables import materialize
from aeroframe.plans.network import carrier_route_stats

FEATURES = ["log_own_routes", "log_pairs", "log_airports"]
FOLDS = 3
# Widens the range of probabilities, so that flags unrelated to the routes give 0.5 and not a stretched chance result.
DOUBT = 0.04


def carrier_route_features(airline: DataFrame, route: DataFrame) -> DataFrame:
    """Per carrier: route counts and log-scaled activity features, zeros for carriers without routes."""
    stats = carrier_route_stats(route)
    joined = airline.select("airline_id", "name", "active").join(stats, "airline_id", "left")
    routes = F.coalesce(F.col("routes"), F.lit(0))
    own = routes - F.coalesce(F.col("codeshare_routes"), F.lit(0))
    return joined.select(
        "airline_id",
        "name",
        "active",
        routes.cast("bigint").alias("routes"),
        own.cast("bigint").alias("own_routes"),
        F.log1p(own.cast("double")).alias("log_own_routes"),
        F.log1p(F.coalesce(F.col("pairs"), F.lit(0)).cast("double")).alias("log_pairs"),
        F.log1p(F.coalesce(F.col("airports"), F.lit(0)).cast("double")).alias("log_airports"),
    )


def _flag_probability(carriers: DataFrame, folds: int) -> DataFrame:
    """``carriers`` with ``p_flag``, the probability of the flag Y, from the carriers of all other folds.

    One idle carrier with each flag is added to every fit. So both labels
    always occur, and a table of any size is treated alike.
    """
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(carriers)
    flagged = data.where(F.col("active").isin("Y", "N")).select("fold", "features", (F.col("active") == "Y").cast("double").alias("label"))
    idle = carriers.sparkSession.createDataFrame([(-1, 0.0, 0.0, 0.0, 0.0), (-1, 0.0, 0.0, 0.0, 1.0)], ["fold", *FEATURES, "label"])
    idle = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(idle).select(F.col("fold").cast("int").alias("fold"), "features", "label")
    train = materialize(flagged.unionByName(idle), "flagged-carriers")
    scored = []
    for fold in range(folds):
        model = LogisticRegression(regParam=0.01, maxIter=25).fit(train.where(F.col("fold") != fold))
        scored.append(model.transform(data.where(F.col("fold") == fold)))
    return reduce(DataFrame.unionByName, scored).withColumn("p_flag", vector_to_array("probability")[1])


def _two_means(values: DataFrame, col: str, rounds: int = 20) -> tuple[float, float]:
    """The means of the lower and the upper group of a column's values; both are 0.5 for an empty table."""
    low, high = values.agg(F.min(col), F.max(col)).first()
    if low is None:
        return 0.5, 0.5
    for _ in range(rounds):
        upper = F.col(col) > (low + high) / 2
        means = values.agg(F.avg(F.when(~upper, F.col(col))), F.avg(F.when(upper, F.col(col)))).first()
        if None in means or tuple(means) == (low, high):
            break
        low, high = means
    return low, high


def airline_activity_model(airline: DataFrame, route: DataFrame, confidence: float = 0.9, folds: int = FOLDS) -> DataFrame:
    """Per carrier: activity, the learned probability of operating, the predicted flag and a review flag.

    ``flag_review`` is true where the documented flag is Y but the carrier is
    dormant with probability at least ``confidence``, or the flag is N but it
    operates with probability at least ``confidence``. Carriers with another
    flag or none are scored, but teach nothing.
    """
    fold = F.pmod(F.xxhash64("airline_id"), F.lit(folds)).cast("int")
    carriers = materialize(carrier_route_features(airline, route).withColumn("fold", fold), "carrier-activity")
    scored = materialize(_flag_probability(carriers, folds).select(*carriers.columns, "p_flag"), "flag-probability")
    low, high = _two_means(scored, "p_flag")
    within = F.greatest(F.least("p_flag", F.lit(high)), F.lit(low))
    p = (within - low + DOUBT / 2) / (high - low + DOUBT)
    scored = scored.withColumn("p_operating", p.cast("double"))
    dormant, operating = F.col("p_operating") <= 1 - confidence, F.col("p_operating") >= confidence
    contradicts = ((F.col("active") == "Y") & dormant) | ((F.col("active") == "N") & operating)
    return scored.select(
        "airline_id",
        "name",
        "active",
        "routes",
        "own_routes",
        "fold",
        "p_operating",
        F.when(F.col("p_operating") >= 0.5, F.lit("Y")).otherwise(F.lit("N")).alias("predicted_active"),
        F.coalesce(contradicts, F.lit(False)).alias("flag_review"),
    )
