"""The demand forecast: hours beyond the data, and a known pattern that it must continue."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statline.plans import models


def test_forecast_continues_a_weekly_pattern(spark):
    start = dt.datetime(2025, 3, 3)
    hours = [start + dt.timedelta(hours=i) for i in range(24 * 7 * 6)]
    demand = lambda h: 10 + 3 * h.hour + (40 if h.weekday() >= 5 else 0)
    rows = [(h, demand(h), 10.0 + i * 7 % 11, float(i * 5 % 3), float(i * 3 % 7 == 0), float(i * 11 % 13)) for i, h in enumerate(hours)]
    known = spark.createDataFrame(rows, "hour TIMESTAMP_NTZ, trips BIGINT, temp_c DOUBLE, precip_mm DOUBLE, snow_cm DOUBLE, wind_kph DOUBLE")
    got = models.forecast_hours(known, 7).orderBy("hour").collect()
    assert [r["hour"] for r in got] == [hours[-1] + dt.timedelta(hours=i) for i in range(1, 169)]
    assert all(r["forecast"] == pytest.approx(demand(r["hour"]), abs=0.01) for r in got)


def test_forecast_covers_held_out_and_coming_hours(spark, sf001):
    got = models.demand_forecast_hourly(spark, sf001)
    n, ahead, least = got.agg(F.count("*"), F.count_if(F.col("trips").isNull()), F.min("forecast")).first()
    assert (n, ahead) == (2 * 14 * 24, 14 * 24) and least >= 0
    known = got.where("trips IS NOT NULL")
    error = lambda c: known.agg(F.sqrt(F.avg((F.col(c) - F.col("trips")) ** 2))).first()[0]
    assert error("forecast") < 1.05 * error("baseline")
    assert known.agg(F.max("hour")).first()[0] < got.where("trips IS NULL").agg(F.min("hour")).first()[0]
