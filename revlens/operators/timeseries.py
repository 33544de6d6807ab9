"""Monthly calendars and the alignment of several series on one of them.

A calendar steps over month *starts* and then takes ``last_day``; stepping over month ends
directly would drift (28 February plus one month is 28 March). Series are kept long while
they are computed and pivoted to the wide form only at the end, with explicit pivot values so
the pivot needs no extra pass to discover them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_COUNTRY_ORDER = ("USA", "UK", "CAN", "DEU")


def month_calendar(bounds: DataFrame, keys: Sequence[str], first: str, last: str) -> DataFrame:
    """One row per key and month end from ``first`` to ``last`` inclusive."""
    starts = F.sequence(
        F.trunc(F.col(first), "month"), F.trunc(F.col(last), "month"), F.expr("INTERVAL 1 MONTH")
    )
    return bounds.select(*keys, F.explode(F.transform(starts, F.last_day)).alias("month"))


def gap_fill(series: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Give every series a row for each month between its own first and last month.

    Missing months take 0 in every value column.
    """
    keys = list(keys)
    bounds = series.groupBy(*keys).agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    cal = month_calendar(bounds, keys, "_first", "_last")
    filled = cal.join(series, keys + ["month"], "left")
    return filled.select(
        *keys, "month", *[F.coalesce(F.col(v), F.lit(0).cast(series.schema[v].dataType)).alias(v) for v in values]
    )


def country_order(countries: Sequence[str], preferred: Sequence[str] = DEFAULT_COUNTRY_ORDER) -> list[str]:
    """The countries in the preferred order first, then any others alphabetically."""
    present = set(countries)
    head = [c for c in preferred if c in present]
    return head + sorted(present - set(head))


def align(
    series: DataFrame,
    frame_keys: Sequence[str],
    pivot_col: str,
    pivot_values: Sequence,
    value_col: str,
    column_names: Sequence[str],
    fill_type: str,
) -> DataFrame:
    """Lay long-form series side by side on one gap-free monthly calendar per frame.

    ``series`` holds ``frame_keys``, ``month``, ``pivot_col`` and ``value_col``. For each frame
    (for example each source) the calendar runs from the earliest to the latest month of that
    frame's rows. Each pivot value becomes one column, 0 where the series has no row.
    """
    frame_keys = list(frame_keys)
    if frame_keys:
        bounds = series.groupBy(*frame_keys).agg(
            F.min("month").alias("_first"), F.max("month").alias("_last")
        )
    else:
        bounds = series.agg(F.min("month").alias("_first"), F.max("month").alias("_last")).where(
            F.col("_first").isNotNull()
        )
    cal = month_calendar(bounds, frame_keys, "_first", "_last")
    wide = (
        series.groupBy(*frame_keys, "month")
        .pivot(pivot_col, list(pivot_values))
        .agg(F.first(value_col))
    )
    out = cal.join(wide, frame_keys + ["month"], "left")
    zero = F.lit(0).cast(fill_type)
    return out.select(
        *frame_keys,
        "month",
        *[
            F.coalesce(F.col(f"`{v}`"), zero).cast(fill_type).alias(name)
            for v, name in zip(pivot_values, column_names, strict=True)
        ],
    )
