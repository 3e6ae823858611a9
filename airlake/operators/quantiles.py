"""Approximate per-group quantiles with a stated rank error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions import nan_to_null

# percentile_approx's accuracy: the rank error is at most n / accuracy.
DEFAULT_ACCURACY = 10_000


def delay_quartiles(flights: DataFrame, value: str = "arrival_delay", group: str = "airline",
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """n and approximate p25, p50, p75 and p90 of ``value`` per ``group``.

    Each group's quantile sketch is built map-side and merged, so a carrier
    with an eighth of all rows is summarised in every task, not gathered.
    The returned values are observed values whose rank is within
    n / accuracy of the exact one.
    """
    v = nan_to_null(value)
    rows = flights.select(F.col(group), v.alias("_v")).where(F.col("_v").isNotNull())
    q = F.percentile_approx("_v", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(group, "n", *[F.col("_q")[i].alias(name) for i, name in
                                    enumerate(["p25", "p50", "p75", "p90"])])
