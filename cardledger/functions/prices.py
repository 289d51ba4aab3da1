"""Column expressions over price series (map of ISO date -> price)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_mean(series: Column) -> Column:
    """Unweighted mean of the non-null values of a price series.

    Every key counts, dated or not; zeros count. A null or empty series, or
    one whose values are all null, gives null. Runs per row with no shuffle.
    """
    values = F.filter(F.map_values(series), lambda v: v.isNotNull())
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return F.try_divide(total, F.size(values).cast("double"))


def valid_iso_date(key: Column) -> Column:
    """The key as a date when it is a valid yyyy-mm-dd date, else null.

    Impossible dates such as 2026-02-30 and free text give null.
    """
    shaped = key.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    parsed = F.try_to_date(key, "yyyy-MM-dd")
    return F.when(shaped, parsed)
