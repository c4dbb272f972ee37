"""The tip model over time: how well a fitted one does on new trips, and monthly retraining.

Trips count from their arrival in the database, since a model can only learn from what has arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.time import month_start, week_monday
from statline.operators.models import fit_logistic_many, load_terms, logistic_probability, model_frame, new_model_id, write_model
from statline.operators.ranking import grouped_auc
from statline.plans.models import TIP_KIND, TIP_REG, fit_tip_model, score_with_stored, tip_terms
from statline.plans.trips import facts
from statline.session import new_run_dir, stored
from statline.sources.marks import read_marks

CUT_OFF = dt.datetime(2025, 6, 30)
BANDS = 10
REGISTER_DDL = ("month DATE, model_id STRING, n_train BIGINT, n_test BIGINT, auc_new DOUBLE, auc_in_use DOUBLE, "
                "promoted BOOLEAN, in_use_id STRING")


def arrived_tip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with a known tip outcome and their time of arrival."""
    return facts(spark, tables_dir, also=["ingested_at"]).where("tipped IS NOT NULL")


def weekly_drift(scored: DataFrame) -> DataFrame:
    """Per week of arrival: trips, tip share, mean probability, AUC and calibration error.

    The calibration error is the mean distance between tip share and mean probability over tenths
    of probability, weighted by trips.
    """
    rows = scored.select(week_monday("ingested_at").alias("week"), "tipped", "probability")
    tipped, n = F.sum(F.col("tipped").cast("bigint")), F.count(F.lit(1))
    bands = (rows.groupBy("week", F.least(F.floor(F.col("probability") * BANDS), F.lit(BANDS - 1)).alias("band"))
             .agg(n.alias("n"), tipped.alias("tipped"), F.sum("probability").alias("expected")))
    total = F.sum("n")
    weeks = bands.groupBy("week").agg(
        total.alias("n_trips"), (F.sum("tipped") / total).alias("tip_share"), (F.sum("expected") / total).alias("mean_probability"),
        (F.sum(F.abs(F.col("expected") - F.col("tipped"))) / total).alias("calibration_error"))
    return weeks.join(grouped_auc(rows, ["week"], "tipped", "probability"), "week").select(
        "week", "n_trips", "tip_share", "mean_probability", "auc", "calibration_error")


def tip_model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the tip model on what arrived before the cut-off and follow it on the weeks after."""
    rows = stored(arrived_tip_rows(spark, tables_dir), "drift_rows")
    cut = F.lit(CUT_OFF.isoformat(" ")).cast("timestamp_ntz")
    path, model_id = new_run_dir(spark, "drift_models") + "/models", new_model_id("tip")
    write_model(model_frame(spark, model_id, TIP_KIND, fit_tip_model(rows.where(F.col("ingested_at") < cut))), path)
    return weekly_drift(score_with_stored(spark, rows.where(F.col("ingested_at") >= cut), path, model_id))


def retrain_monthly(rows: DataFrame, store: str) -> DataFrame:
    """Fit a model for each month that has none yet, and promote it if it beats the one in use.

    Months are those of arrival that have rows; the last one has no next month to test on and
    waits. A month's model learns from all rows up to its end and is tested on the next month, beside
    the model in use. All models of a run are fitted in shared passes over the rows, appended
    to the model table in ``store`` and tested as read back from there. The register in ``store``
    says which model is in use; a later run goes on from it. Returns the whole register.
    """
    spark, models, register = rows.sparkSession, f"{store}/models", f"{store}/register"
    rows = stored(rows.withColumn("month", month_start("ingested_at")), "retrain_rows")
    months = [(r["month"], r["count"]) for r in rows.groupBy("month").count().orderBy("month").collect()]
    known = spark.read.schema(REGISTER_DDL).parquet(register).orderBy("month").collect() if read_marks(spark, register) else []
    in_use = known[-1]["in_use_id"] if known else None
    pending = [i for i, (month, _) in enumerate(months[:-1]) if not known or month > known[-1]["month"]]
    if pending:
        fits = fit_logistic_many(rows, "tipped", tip_terms(rows), [(F.col("month") <= F.lit(months[i][0]), TIP_REG) for i in pending])
        ids = {i: f"{new_model_id('tip')}-{months[i][0]:%Y%m}" for i in pending}
        for i, terms in zip(pending, fits):
            write_model(model_frame(spark, ids[i], TIP_KIND, terms), models)
        # Each test month is scored by all models that may be in use by then.
        rivals = {months[i + 1][0]: [*([in_use] if in_use else []), *(ids[k] for k in pending if k <= i)] for i in pending}
        chance = {m: logistic_probability(load_terms(spark, models, m)) for m in {m for own in rivals.values() for m in own}}
        scores = F.array(*(F.struct(F.lit(m).alias("model_id"), F.when(F.col("month").isin([t for t, own in rivals.items() if m in own]), p).alias("p"))
                           for m, p in chance.items()))
        scored = rows.where(F.col("month").isin(list(rivals))).select("month", "tipped", F.explode(scores).alias("s")).where("s.p IS NOT NULL")
        aucs = {(r["month"], r["model_id"]): r["auc"] for r in grouped_auc(
            scored.select("month", "tipped", "s.model_id", "s.p"), ["month", "model_id"], "tipped", "p").collect()}
        decided = []
        for i in pending:
            test, n_test = months[i + 1]
            new, old = aucs.get((test, ids[i])), aucs.get((test, in_use))
            promoted = in_use is None or (new is not None and old is not None and new > old)
            in_use = ids[i] if promoted else in_use
            decided.append((months[i][0], ids[i], sum(n for _, n in months[:i + 1]), n_test, new, old, promoted, in_use))
        spark.createDataFrame(decided, REGISTER_DDL).coalesce(1).write.mode("append").parquet(register)
    return spark.read.schema(REGISTER_DDL).parquet(register) if known or pending else spark.createDataFrame([], REGISTER_DDL)


def tip_model_monthly_retrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain the tip model for every month of arrivals."""
    return retrain_monthly(arrived_tip_rows(spark, tables_dir), new_run_dir(spark, "tip_retraining"))
