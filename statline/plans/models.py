"""Model jobs on the trip facts: the tip classifier (train, store, score, evaluate,
cross-validate, tune, calibrate), the fare model, trees, clustering and a demand
forecast. Models are stored as rows; scoring reads them back from storage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.time import iso_weekday
from statline.operators.models import (
    MODEL_COLUMNS, fit_logistic, fit_logistic_many, indicator_terms, kmeans_fit, linear_predictor, load_terms,
    logistic_probability, model_frame, new_model_id, newest_model_id, read_model_table, term_column,
    write_model)
from statline.operators.regression import ols_fit
from statline.plans.taxi import hourly_trip_counts
from statline.plans.trips import FACTS_DDL, clean_trips, facts, gap_filled_weather, month_start
from statline.session import new_run_dir, stored
from statline.sources.sinks import write_partitioned
from statline.sources.tables import read_table
from statline.streaming.state_tables import commit_version, next_version, read_state

TIP_NUMERIC = ["trip_distance", "minutes", "pickup_hour", "weekday", "passenger_count"]
TIP_KIND = "logistic"
TEST_FOLD = 0


def tip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with a known tip outcome, with ``fold`` = trip_id mod 5 (fold 0 is the test set)."""
    return (facts(spark, tables_dir).where(F.col("tipped").isNotNull())
            .withColumn("fold", F.pmod(F.col("trip_id"), F.lit(5)).cast("int")))


def tip_terms(train: DataFrame) -> list[str]:
    """Model terms: numeric features plus indicators of payment type and vendor levels."""
    return ["intercept", *TIP_NUMERIC, *indicator_terms(train, "payment_type"),
            *indicator_terms(train, "vendor_id")]


TIP_REG = 1e-4


def fit_tip_model(train: DataFrame, reg_param: float = TIP_REG) -> list[tuple[int, str, float]]:
    return fit_logistic(train, "tipped", tip_terms(train), reg_param=reg_param)


def train_tip_model_to(spark: SparkSession, tables_dir: str, model_path: str) -> str:
    """Fit on the training folds and append the model rows under a new model_id."""
    train = tip_rows(spark, tables_dir).where(F.col("fold") != TEST_FOLD)
    terms = fit_tip_model(train)
    model_id = new_model_id("tip")
    write_model(model_frame(spark, model_id, TIP_KIND, terms), model_path, mode="append")
    return model_id


def train_tip_classifier(spark: SparkSession, tables_dir: str, models: str | None = None) -> DataFrame:
    """Fit the tip classifier and append it to the model table in folder ``models`` (a fresh one by
    default), which keeps all earlier models; returns the new model's rows."""
    path = models or new_run_dir(spark, "tip_models") + "/models"
    model_id = train_tip_model_to(spark, tables_dir, path)
    return read_model_table(spark, path).where(F.col("model_id") == model_id).select(*MODEL_COLUMNS)


def score_with_stored(spark: SparkSession, rows: DataFrame, model_path: str,
                      model_id: str) -> DataFrame:
    """Adds ``probability`` from the model read back from ``model_path``."""
    terms = load_terms(spark, model_path, model_id)
    return rows.withColumn("probability", logistic_probability(terms))


def _test_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_run_dir(spark, "tip_models") + "/models"
    model_id = train_tip_model_to(spark, tables_dir, path)
    test = tip_rows(spark, tables_dir).where(F.col("fold") == TEST_FOLD)
    return score_with_stored(spark, test, path, newest_model_id(spark, path, TIP_KIND))


def score_tip_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip probability of every held-out trip, scored with the stored model."""
    return _test_scores(spark, tables_dir).select("trip_id", "tipped", "probability")


THRESHOLDS = [round(0.05 * i, 2) for i in range(21)]


def roc_points(scored: DataFrame, label: str = "tipped", score: str = "probability") -> DataFrame:
    """True and false positive rates at fixed thresholds, from one aggregate pass."""
    pos, neg = F.col(label), ~F.col(label)
    aggs = [F.count(F.when(pos, 1)).alias("np"), F.count(F.when(neg, 1)).alias("nn")]
    for i, t in enumerate(THRESHOLDS):
        hit = F.col(score) >= F.lit(t)
        aggs += [F.count(F.when(hit & pos, 1)).alias(f"tp{i}"),
                 F.count(F.when(hit & neg, 1)).alias(f"fp{i}")]
    a = scored.agg(*aggs)
    pts = [F.struct(F.lit(t).alias("threshold"),
                    (F.col(f"tp{i}") / F.col("np")).alias("tpr"),
                    (F.col(f"fp{i}") / F.col("nn")).alias("fpr"),
                    (F.col(f"tp{i}") + F.col(f"fp{i}")).alias("n_flagged"))
           for i, t in enumerate(THRESHOLDS)]
    return a.select(F.explode(F.array(*pts)).alias("p")).select("p.*")


def tip_model_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of the tip classifier on the test trips at thresholds 0, 0.05, ..., 1."""
    return roc_points(_test_scores(spark, tables_dir))


def tip_model_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean predicted probability against observed tip share, per tenth of probability."""
    s = _test_scores(spark, tables_dir)
    band = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    return s.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("probability").alias("mean_probability"),
        F.avg(F.col("tipped").cast("double")).alias("tip_share"))


def auc(scored: DataFrame, label: str = "tipped", score: str = "probability") -> float:
    """Exact area under the ROC curve (MLlib's distributed sort, no down-sampling)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    d = scored.select(F.col(label).cast("double").alias("_l"), F.col(score).alias("_s"))
    return float(BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_l",
                                               metricName="areaUnderROC", numBins=0).evaluate(d))


def _score_inline(rows: DataFrame, terms) -> DataFrame:
    return rows.withColumn("probability", logistic_probability(terms))


def cross_validate_tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validation (fold = trip_id mod 5): held-out size, positives and AUC.

    The five fits share their data passes (one Newton pass fits all folds).
    """
    rows = tip_rows(spark, tables_dir).persist()
    terms = tip_terms(rows)
    fits = fit_logistic_many(rows, "tipped", terms,
                             [(F.col("fold") != f, TIP_REG) for f in range(5)])
    counts = {r["fold"]: r for r in rows.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("tipped"), 1)).alias("p")).collect()}
    out = []
    for fold in range(5):
        test = rows.where(F.col("fold") == fold)
        out.append((fold, int(counts[fold]["n"]), int(counts[fold]["p"]),
                    auc(_score_inline(test, fits[fold]))))
    rows.unpersist()
    return spark.createDataFrame(out, "fold int, n_test bigint, n_positive bigint, auc double")


REG_SETTINGS = [1e-4, 1e-3, 1e-2, 1e-1]


def tune_tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick the L2 strength by 3-fold cross-validation on the training rows
    (fold = trip_id mod 3), then refit on all training rows and test.
    All settings and folds are fitted together in shared data passes."""
    rows = tip_rows(spark, tables_dir).persist()
    train = rows.where(F.col("fold") != TEST_FOLD).withColumn(
        "cv", F.pmod(F.col("trip_id"), F.lit(3)).cast("int"))
    terms = tip_terms(train)
    grid = [(reg, k) for reg in REG_SETTINGS for k in range(3)]
    fits = fit_logistic_many(train, "tipped", terms, [(F.col("cv") != k, reg) for reg, k in grid])
    results = []
    for i, reg in enumerate(REG_SETTINGS):
        aucs = [auc(_score_inline(train.where(F.col("cv") == k), fits[i * 3 + k])) for k in range(3)]
        results.append((f"regParam={reg:g}", sum(aucs) / 3.0))
    best = max(range(len(results)), key=lambda i: (results[i][1], -i))
    final = fit_logistic_many(train, "tipped", terms, [(F.lit(True), REG_SETTINGS[best])])[0]
    test_auc = auc(_score_inline(rows.where(F.col("fold") == TEST_FOLD), final))
    rows.unpersist()
    out = [(s, a, i == best, test_auc if i == best else None) for i, (s, a) in enumerate(results)]
    return spark.createDataFrame(out, "setting string, mean_auc double, chosen boolean, test_auc double")


SCORE_DDL = "trip_id BIGINT, probability DOUBLE, pickup_month DATE"


def batch_score_trips(spark: SparkSession, tables_dir: str, models: str | None = None,
                      scores: str | None = None) -> DataFrame:
    """Score every fact row with the newest tip model of the model table in folder ``models``.

    The scores go to the folder ``scores``, partitioned by pickup month. Each run commits a new
    version of the model's scores, which replaces the one before. Without ``models`` a model is
    trained first, and without ``scores`` the folder is a fresh one.
    """
    if models is None:
        models = new_run_dir(spark, "tip_models") + "/models"
        train_tip_model_to(spark, tables_dir, models)
    model_id = newest_model_id(spark, models, TIP_KIND)
    f = facts(spark, tables_dir)
    scored = score_with_stored(spark, f, models, model_id).select(
        "trip_id", F.lit(model_id).alias("model_id"), "probability",
        month_start("pickup_datetime").alias("pickup_month"))
    store = f"{scores or new_run_dir(spark, 'tip_scores')}/model_id={model_id}"
    version = next_version(spark, store)
    write_partitioned(scored.drop("model_id"), f"{store}/scores/v={version}", "pickup_month", "trip_id")
    commit_version(spark, store, version)
    return (read_state(spark, store, {"scores": SCORE_DDL})["scores"]
            .select("trip_id", F.lit(model_id).alias("model_id"), "probability"))


# ---------------------------------------------------------------------------
# Fare model
# ---------------------------------------------------------------------------

def _fare_rows(spark, d) -> DataFrame:
    return facts(spark, d).where((F.col("rate_code") == 1) & (F.col("minutes") <= 180))


def fit_fare_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of standard-tariff fare on distance and minutes, with R^2."""
    res = ols_fit(_fare_rows(spark, tables_dir), "fare_amount", ["trip_distance", "minutes"])
    rows = [(t, c, res.n_rows, res.r2) for t, c in zip(res.terms, res.coefficients)]
    return spark.createDataFrame(rows, "term string, estimate double, n_rows bigint, r2 double")


def fare_residual_outliers(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Standard-tariff trips whose fare is more than three residual deviations off the model."""
    rows = _fare_rows(spark, tables_dir)
    res = ols_fit(rows, "fare_amount", ["trip_distance", "minutes"])
    terms = [(0, t, c) for t, c in zip(res.terms, res.coefficients)]
    r = rows.select("trip_id", "fare_amount", linear_predictor(terms).alias("expected_fare")) \
        .withColumn("residual", F.col("fare_amount") - F.col("expected_fare"))
    s = r.agg(F.stddev_samp("residual")).first()[0]
    if s is None:
        return r.limit(0).withColumn("z", F.lit(None).cast("double"))
    return (r.where(F.abs("residual") > k * s)
            .withColumn("z", F.col("residual") / F.lit(s)))


# ---------------------------------------------------------------------------
# Trees, clustering, forecast
# ---------------------------------------------------------------------------

TIP_CLASSES = ["none", "low", "mid", "high", "top"]


def tip_class(c) -> F.Column:
    t = F.col(c)
    return (F.when(t <= 0, "none").when(t <= 2, "low").when(t <= 5, "mid")
            .when(t <= 10, "high").otherwise("top"))


def _assemble(df: DataFrame, terms: list[str]) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    cols = [term_column(t).alias(f"_f{i}") for i, t in enumerate(terms)]
    d = df.select("*", *cols)
    return VectorAssembler(inputCols=[f"_f{i}" for i in range(len(terms))],
                           outputCol="features", handleInvalid="keep").transform(d)


def tip_class_tree(spark: SparkSession, tables_dir: str, max_depth: int = 8) -> DataFrame:
    """Decision tree of the tip size class; true and predicted class of each test trip."""
    from pyspark.ml.classification import DecisionTreeClassifier

    f = (facts(spark, tables_dir).where(F.col("tip_amount").isNotNull())
         .withColumn("tip_class", tip_class("tip_amount"))
         .withColumn("label", F.array_position(F.array(*[F.lit(c) for c in TIP_CLASSES]),
                                               F.col("tip_class")).cast("double") - 1)
         .withColumn("fold", F.pmod("trip_id", F.lit(5))))
    train = f.where(F.col("fold") != 0)
    terms = ["trip_distance", "minutes", "pickup_hour", "weekday",
             *indicator_terms(train, "payment_type", 1000),
             *indicator_terms(train, "vendor_id", 1000)]
    model = DecisionTreeClassifier(maxDepth=max_depth, labelCol="label", featuresCol="features",
                                   seed=5).fit(_assemble(train, terms))
    pred = model.transform(_assemble(f.where(F.col("fold") == 0), terms))
    names = F.array(*[F.lit(c) for c in TIP_CLASSES])
    return pred.select("trip_id", "tip_class",
                       F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_class"))


def trip_duration_forest(spark: SparkSession, tables_dir: str, trees: int = 30) -> DataFrame:
    """Random forest of trip duration on distance, hour, weekday and zones; test-trip predictions."""
    from pyspark.ml.regression import RandomForestRegressor

    t = (clean_trips(read_table(spark, tables_dir, "taxi_trips"))
         .withColumn("hour", F.hour("pickup_datetime"))
         .withColumn("weekday", iso_weekday("pickup_datetime"))
         .withColumn("pz", F.coalesce("pickup_zone", F.lit(-1)))
         .withColumn("dz", F.coalesce("dropoff_zone", F.lit(-1)))
         .withColumn("fold", F.pmod("trip_id", F.lit(5))))
    terms = ["trip_distance", "hour", "weekday", "pz", "dz"]
    train = _assemble(t.where(F.col("fold") != 0), terms)
    model = RandomForestRegressor(numTrees=trees, maxDepth=10, labelCol="trip_time_in_secs",
                                  featuresCol="features", seed=13).fit(
        train.withColumn("trip_time_in_secs", F.col("trip_time_in_secs").cast("double")))
    pred = model.transform(_assemble(t.where(F.col("fold") == 0), terms))
    return pred.select("trip_id", F.col("trip_time_in_secs").alias("actual_secs"),
                       F.greatest(F.col("prediction"), F.lit(1.0)).alias("predicted_secs"))


def kmeans_pickup_hotspots(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Four pickup hotspots: converged k-means centroids of clean pickup positions."""
    t = clean_trips(read_table(spark, tables_dir, "taxi_trips"))
    pts = t.select(F.array(F.col("pickup_latitude"), F.col("pickup_longitude")).alias("p"))
    centers, assigned = kmeans_fit(pts, "p", 2, k, seed=3)
    counts = {r["cluster"]: r["n"] for r in
              assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(i, float(centers[i, 0]), float(centers[i, 1]), int(counts.get(i, 0))) for i in range(k)]
    return spark.createDataFrame(rows, "cluster int, centroid_lat double, centroid_lon double, n_points bigint")


WEATHER = ["temp_c", "precip_mm", "snow_cm", "wind_kph"]
FORECAST_DDL = "hour TIMESTAMP_NTZ, trips BIGINT, forecast DOUBLE, baseline DOUBLE"


def forecast_hours(known: DataFrame, days: int, recent_days: int = 28) -> DataFrame:
    """Trips expected in each hour of the ``days`` after the last hour of ``known``.

    ``known`` has one row per hour: ``hour``, ``trips`` and the weather. The model is least squares
    on the mean of the hour of the week and the weather. Weather to come isn't known, so each hour
    of the day gets its mean of the last ``recent_days``. Returns ``hour``, ``forecast`` and
    ``baseline``, the mean of the hour of the week alone.
    """
    week_hour = ((iso_weekday("hour") - 1) * 24 + F.hour("hour")).alias("week_hour")
    profile = known.groupBy(week_hour).agg(F.avg("trips").alias("seasonal"))
    fit = ols_fit(known.select("*", week_hour).join(profile, "week_hour").dropna(subset=WEATHER), "trips", ["seasonal", *WEATHER])
    terms = [(0, t, c) for t, c in zip(fit.terms, fit.coefficients)]
    last = known.agg(F.max("hour").alias("last"))
    recent = (known.join(last, F.col("hour") > F.col("last") - F.make_dt_interval(F.lit(recent_days)))
              .groupBy(F.hour("hour").alias("day_hour")).agg(*(F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in WEATHER)))
    ahead = last.select(F.explode(F.expr(f"sequence(last + INTERVAL 1 HOUR, last + INTERVAL {days} DAY, INTERVAL 1 HOUR)")).alias("hour"))
    return (ahead.select("hour", week_hour, F.hour("hour").alias("day_hour"))
            .join(profile, "week_hour", "left").join(recent, "day_hour", "left").fillna(0.0, ["seasonal", *WEATHER])
            .select("hour", F.greatest(linear_predictor(terms), F.lit(0.0)).alias("forecast"), F.col("seasonal").alias("baseline")))


def demand_forecast_hourly(spark: SparkSession, tables_dir: str, days: int = 14, station: int = 101) -> DataFrame:
    """Forecast trips per hour for the ``days`` after the data, and for the last ``days`` in it.

    The second part is forecast from earlier hours only, so its actual ``trips`` show how good the
    forecast is; hours to come have null there. Without trips the result is empty.
    """
    weather = (gap_filled_weather(read_table(spark, tables_dir, "weather_hourly").where(F.col("station_id") == station))
               .select(F.col("obs_hour").alias("hour"), *WEATHER))
    known = stored(hourly_trip_counts(spark, tables_dir).join(weather, "hour", "left"), "hourly_demand")
    last = known.agg(F.max("hour")).first()[0]
    if last is None:
        return spark.createDataFrame([], FORECAST_DDL)
    earlier = known.where(F.col("hour") <= F.lit((last - dt.timedelta(days=days)).isoformat(" ")).cast("timestamp_ntz"))
    both = forecast_hours(earlier, days).unionByName(forecast_hours(known, days))
    return both.join(known.select("hour", F.col("trips").cast("bigint").alias("trips")), "hour", "left").select(
        "hour", "trips", "forecast", "baseline")
