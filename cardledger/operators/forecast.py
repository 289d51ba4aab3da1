"""Price forecasts for the coming week, by a model that is chosen and judged on past weeks.

A forecast lies between a printing's last price and its recent mean. How far it
leans towards the mean is decided by what would have been best in the week
before, over all printings, so prices that wander freely keep their last value
and prices that swing around a level are drawn back to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.prices import valid_iso_date
from cardledger.operators.prices import retail_series

HORIZON = 7
#: Latest prices that count towards a printing's recent mean.
RECENT = 14
LEANINGS = [i / 10 for i in range(11)]


def dated_prices(feed: DataFrame) -> DataFrame:
    """``uuid, points``: every printing's dated retail prices in order of time, from one feed file."""
    entries = F.transform(F.map_entries("series"), lambda e: F.struct(valid_iso_date(e["key"]).alias("day"), e["value"].alias("price")))
    points = F.array_sort(F.filter(entries, lambda p: p["day"].isNotNull() & p["price"].isNotNull()))
    return retail_series(feed).select("uuid", points.alias("points"))


def _until(cutoff: Column) -> Column:
    return F.filter("points", lambda p: p["day"] <= cutoff)


def _base(points: DataFrame, cutoff: Column) -> DataFrame:
    """Printings with a price by the cutoff: the last one, and the recent mean."""
    recent = F.slice("known", -F.least(F.size("known"), F.lit(RECENT)), F.least(F.size("known"), F.lit(RECENT)))
    mean = F.aggregate(recent, F.lit(0.0), lambda total, p: total + p["price"]) / F.size(recent)
    return points.withColumn("known", _until(cutoff)).where(F.size("known") > 0).select(
        "uuid", "points", F.element_at("known", -1)["price"].alias("last_price"), mean.alias("mean")
    )


def best_leaning(points: DataFrame, cutoff: Column) -> float:
    """The leaning with the smallest error in the week up to the cutoff; 0 when that week has no prices.

    One row of error sums reaches the driver.
    """
    week = F.filter("points", lambda p: (p["day"] > F.date_sub(cutoff, HORIZON)) & (p["day"] <= cutoff))
    past = _base(points, F.date_sub(cutoff, HORIZON)).select("last_price", "mean", F.explode(week).alias("point"))
    errors = past.agg(*(
        F.sum(F.abs(F.col("last_price") + leaning * (F.col("mean") - F.col("last_price")) - F.col("point.price"))).alias(str(i))
        for i, leaning in enumerate(LEANINGS)
    )).first()
    return min(zip((e if e is not None else 0.0 for e in errors), LEANINGS))[1]


def forecast_prices(points: DataFrame, cutoff: Column) -> DataFrame:
    """``uuid, price_date, last_price, actual, forecast`` for the week after the cutoff.

    Only prices up to the cutoff have a say. ``actual`` is null on days without a price.
    """
    leaning = best_leaning(points, cutoff)
    forecast = F.greatest(F.lit(0.0), F.col("last_price") + F.lit(leaning) * (F.col("mean") - F.col("last_price")))
    day = F.explode(F.sequence(F.date_add(cutoff, 1), F.date_add(cutoff, HORIZON)))
    that_day = F.filter("points", lambda p: p["day"] == F.col("price_date"))
    return _base(points, cutoff).withColumn("price_date", day).select(
        "uuid", "price_date", "last_price", F.get(that_day, F.lit(0))["price"].alias("actual"), forecast.alias("forecast")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: days with a price, and the mean absolute errors of the forecast and of simply keeping the last price."""
    seen = forecasts.where("actual is not null")
    return seen.agg(
        F.count("*").alias("days"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("last_price") - F.col("actual"))).alias("last_price_error"),
    )
