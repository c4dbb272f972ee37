"""What goes with a tip: odds by kind of trip, and what a driver's earlier fares tell at pickup."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.functions.text import upper_code
from statline.functions.time import hour_floor
from statline.operators.models import NotConverged, fit_logistic, logistic_probability, term_column
from statline.plans.trips import FARE_ORDER, TRIP_FARE_FACTS_SQL, facts
from statline.sources.tables import read_table

ODDS_DDL = "term STRING, odds_ratio DOUBLE, ci_low DOUBLE, ci_high DOUBLE"
MAX_VENDORS = 1000
#: Least curvature of the likelihood, relative to the terms' squares, that counts as a maximum.
FLAT = 1e-9


def clustered_errors(rows: DataFrame, label: str, cluster: str, fitted: list[tuple[int, str, float]]) -> list[float] | None:
    """Standard errors of a logistic fit that allow for rows of one ``cluster`` being alike.

    The gradient is summed by cluster, with partial sums before the shuffle, so a large cluster is
    no large task. None if the likelihood is flat in some direction, so the fit isn't the only one.
    """
    terms = [term for _, term, _ in fitted]
    p, size = logistic_probability(fitted), len(terms)
    data = rows.select(cluster, (F.col(label).cast("double") - p).alias("_error"), (p * (1 - p)).alias("_weight"),
                       *(term_column(t).alias(f"_x{i}") for i, t in enumerate(terms)))
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    x = lambda i: F.col(f"_x{i}")
    own = data.groupBy(cluster).agg(
        *(F.sum(x(i) * F.col("_error")).alias(f"g{i}") for i in range(size)), *(F.sum(x(i) ** 2).alias(f"s{i}") for i in range(size)),
        *(F.sum(x(i) * x(j) * F.col("_weight")).alias(f"h{i}_{j}") for i, j in pairs))
    sums = own.agg(*(F.sum(f"s{i}").alias(f"s{i}") for i in range(size)), *(F.sum(f"h{i}_{j}").alias(f"h{i}_{j}") for i, j in pairs),
                   *(F.sum(F.col(f"g{i}") * F.col(f"g{j}")).alias(f"m{i}_{j}") for i, j in pairs)).first()
    hessian, meat = np.zeros((size, size)), np.zeros((size, size))
    for i, j in pairs:
        hessian[i, j] = hessian[j, i] = sums[f"h{i}_{j}"] or 0.0
        meat[i, j] = meat[j, i] = sums[f"m{i}_{j}"] or 0.0
    scale = np.sqrt([sums[f"s{i}"] or 0.0 for i in range(size)])
    if not scale.all() or np.linalg.eigvalsh(hessian / np.outer(scale, scale))[0] < FLAT:
        return None
    inverse = np.linalg.inv(hessian)
    return np.sqrt(np.diag(inverse @ meat @ inverse)).tolist()


def tip_odds(rows: DataFrame) -> DataFrame:
    """Odds ratios of a tip with 95% bounds: by vendor (beside the first one), mile, night and weekend.

    ``rows`` are trip facts with a known ``tipped``. All values are null if the likelihood has no
    single finite maximum, as when every trip of a vendor was tipped.
    """
    spark = rows.sparkSession
    data = rows.select("medallion", "vendor_id", "trip_distance", "tipped", (F.col("pickup_hour") < 6).cast("int").alias("night"),
                       (F.col("weekday") >= 6).cast("int").alias("weekend"))
    vendors = sorted(r[0] for r in data.select("vendor_id").distinct().limit(MAX_VENDORS + 1).collect())
    if len(vendors) > MAX_VENDORS:
        raise ValueError(f"more than {MAX_VENDORS} vendors")
    terms = ["intercept", *(f"vendor_id={v}" for v in vendors[1:]), "trip_distance", "night", "weekend"]
    errors = None
    if vendors:
        try:
            fitted = fit_logistic(data, "tipped", terms)
            errors = clustered_errors(data, "tipped", "medallion", fitted)
        except NotConverged:
            pass
    names = [t.replace("vendor_id=", "vendor_", 1) for t in terms]
    if errors is None:
        return spark.createDataFrame([(name, None, None, None) for name in names], ODDS_DDL)
    return spark.createDataFrame([(name, *(math.exp(b + z * s) for z in (0, -1.96, 1.96)))
                                  for name, (_, _, b), s in zip(names, fitted, errors)], ODDS_DDL)


def card_tip_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How vendor, distance, night and weekend change the odds of a tip on card payments."""
    return tip_odds(facts(spark, tables_dir).where("payment_type = 'CRD' AND tipped IS NOT NULL"))


KNOWN_DAYS = 30


def known_fare_spans(fares: DataFrame, days: int = KNOWN_DAYS) -> DataFrame:
    """From when to when each fare record is what one knows of a driver's recent trip.

    A record counts after it was made and after the trip's pickup, until a correction replaces it or
    the trip is more than ``days`` days old. Returns ``hack_license, since, until`` and the amounts; a time t
    sees the records with ``since < t <= until``.
    """
    best = fares.withColumn("payment_type", upper_code("payment_type")).groupBy("trip_id", "updated_at").agg(F.max(F.struct(*FARE_ORDER[1:])).alias("r"))
    corrected = F.lead("updated_at").over(Window.partitionBy("trip_id").orderBy("updated_at"))
    old = F.col("r.pickup_datetime") + F.make_dt_interval(F.lit(days))
    return (best.withColumn("corrected", corrected)
            .select("r.hack_license", F.greatest("updated_at", "r.pickup_datetime").alias("since"), F.least("corrected", old).alias("until"),
                    "r.fare_amount", "r.tip_amount").where("since < until"))


def features_at_pickup(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Number, share of tips and mean of a driver's fares of the last 30 days, as known at each pickup.

    Each record adds to its driver's sums when it becomes known and is taken off when it no longer
    counts, so a trip's features are the sums of all changes before its pickup. They are added up within each hour
    of a driver and then over the hours: no task gets a whole driver, and no pair of trip and fare is built.
    """
    spans = known_fare_spans(fares)
    tip, ten_thousandths = F.col("tip_amount"), F.expr("CAST(round(fare_amount * 10000) AS BIGINT)")  # whole numbers cancel out exactly
    amounts = {"n": F.lit(1), "with_tip": tip.isNotNull().cast("int"), "tips": F.coalesce(tip > 0, F.lit(False)).cast("int"), "fares": ten_thousandths}
    change = lambda time, sign: spans.select(
        "hack_license", F.col(time).alias("time"), F.lit(None).cast("bigint").alias("trip_id"), F.lit(None).cast("boolean").alias("tipped"),
        *((sign * value).cast("bigint").alias(name) for name, value in amounts.items()))
    asked = trips.select("hack_license", F.col("pickup_datetime").alias("time"), "trip_id", "tipped", *(F.lit(0).cast("bigint").alias(c) for c in amounts))
    rows = asked.unionByName(change("since", 1)).unionByName(change("until", -1)).withColumn("hour", hour_floor("time"))
    hours = rows.groupBy("hack_license", "hour").agg(*(F.sum(c).alias(c) for c in amounts))
    earlier = Window.partitionBy("hack_license").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("hack_license", "hour", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in amounts))
    # At equal times trips come first: they see only what was known before.
    within = Window.partitionBy("hack_license", "hour").orderBy("time", F.col("trip_id").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = (rows.select("*", *(F.sum(c).over(within).alias(f"{c}_within") for c in amounts)).where("trip_id IS NOT NULL")
             .join(before, ["hack_license", "hour"]))
    total = {c: F.col(f"{c}_before") + F.col(f"{c}_within") for c in amounts}
    share = lambda part, whole: total[part] / F.when(total[whole] > 0, total[whole])
    return known.select("trip_id", "tipped", total["n"].alias("n_known"), share("tips", "with_tip").alias("known_tip_share"),
                        (share("fares", "n") / 10000).alias("known_mean_fare"))


def tip_features_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows for a tip model, with features that later corrections can't leak into."""
    trips = facts(spark, tables_dir).where("tipped IS NOT NULL").select("trip_id", "hack_license", "pickup_datetime", "tipped")
    return features_at_pickup(trips, read_table(spark, tables_dir, "taxi_fares"))


TIP_FEATURES_AS_KNOWN_SQL = f"""
WITH t AS ({TRIP_FARE_FACTS_SQL}),
v AS (SELECT *, lead(updated_at) OVER (PARTITION BY trip_id ORDER BY updated_at) AS corrected
      FROM (SELECT DISTINCT ON (trip_id, updated_at) * FROM taxi_fares
            ORDER BY trip_id, updated_at, total_amount DESC, fare_amount DESC, tip_amount DESC NULLS LAST))
SELECT t.trip_id, t.tipped, count(v.trip_id) AS n_known, avg((v.tip_amount > 0)::INT) AS known_tip_share, avg(v.fare_amount) AS known_mean_fare
FROM t LEFT JOIN v ON v.hack_license = t.hack_license AND v.pickup_datetime < t.pickup_datetime AND v.updated_at < t.pickup_datetime
  AND v.pickup_datetime >= t.pickup_datetime - INTERVAL 30 DAY AND (corrected IS NULL OR corrected >= t.pickup_datetime)
WHERE t.tipped IS NOT NULL GROUP BY ALL
"""
