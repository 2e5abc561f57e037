"""Versioned rows month by month, in UTC whatever the session's time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_of(moment: str) -> Column:
    """The first day of a timestamp's calendar month in UTC."""
    days = F.floor(F.unix_seconds(moment) / 86_400).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "MM")


def monthly_versions(df: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """(key, month, columns..., is_first, until): the latest version of each key in every month that has one.

    The version is the key's current one from the next month up to and including ``until``, the month of its next
    version (NULL: to this day). ``is_first`` marks a key's first month. So one aggregate and one window over the few
    months of a key give the state before any month: ``month < m AND (until IS NULL OR until >= m)``.
    """
    latest = (df.groupBy(key, month_of(order).alias("month")).agg(F.max(F.struct(order, *columns)).alias("_v"))
              .select(key, "month", *[F.col("_v")[c].alias(c) for c in columns]))
    months = Window.partitionBy(key).orderBy("month")
    return latest.withColumns({"is_first": F.row_number().over(months) == 1, "until": F.lead("month").over(months)})
