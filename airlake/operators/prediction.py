"""Expected arrival delay of a flight at the moment it leaves the ground."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions import nan_to_null
from airlake.operators.joins import is_bounded
from airlake.operators.regression import ols_fit

# What is known at wheels-off and may be used, beside the carrier.
KNOWN = ["departure_delay", "taxi_out", "scheduled_time", "distance"]
REPORTED = ["year", "month", "day", "airline", "flight_number", "origin_airport", "destination_airport",
            "departure_delay", "arrival_delay"]


def predict_arrival_delay(flights: DataFrame, year: int = 2015, month: int = 10,
                          carrier_weight: float = 500.0) -> DataFrame:
    """Learn from flights before the given month and predict the arrival delay of all later ones.

    What a flight gains or loses after departure is a linear function of ``KNOWN`` plus an effect of
    its carrier: the mean of what the function misses, over ``carrier_weight`` flights more than
    there are, so that carriers with few flights hardly have one.  Missing times and distances count
    as the mean of earlier flights.  Without earlier flights the departure delay is the prediction.

    Cancelled flights, and those without a departure delay or taxi time, take no part.  Nothing that
    is recorded after wheels-off enters a prediction.
    """
    rows = flights.where("cancelled = 0").select(
        *REPORTED[:7], *[nan_to_null(c).alias(c) for c in [*KNOWN, "arrival_delay"]]).where(
        "departure_delay IS NOT NULL AND taxi_out IS NOT NULL")
    later = F.struct("year", "month") >= F.struct(F.lit(year), F.lit(month))
    earlier = rows.where(~later & F.col("arrival_delay").isNotNull())
    usual = earlier.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in KNOWN]).first().asDict()

    def filled(df: DataFrame) -> DataFrame:
        return df.withColumns({f"known_{c}": F.coalesce(c, F.lit(usual[c])) for c in KNOWN})

    past = filled(earlier).withColumn("gained", F.col("arrival_delay") - F.col("departure_delay"))
    fit = ols_fit(past, [f"known_{c}" for c in KNOWN], "gained")
    carriers = past.groupBy("airline").agg(
        (F.sum(F.col("gained") - fit.fitted()) / (F.count("*") + carrier_weight)).alias("effect"))
    if is_bounded(carriers):
        carriers = F.broadcast(carriers)
    predicted = F.col("departure_delay") + fit.fitted() + F.coalesce("effect", F.lit(0.0))
    return filled(rows.where(later)).join(carriers, "airline", "left").select(
        *REPORTED, predicted.alias("predicted_delay"))
