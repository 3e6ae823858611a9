"""Ranking, breakdown and period-over-period reports over flights.

Rankings aggregate first (map-side combined) and sort only the small
aggregate.  Per-group top-k uses a ranking window with a limit, which Spark
pre-filters in every task before the shuffle.  The per-carrier maximum is a
grouped aggregate joined back, so no carrier's rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions import (clock_value, decode_reason, exact_decimal,
                               exact_round_ratio, nan_to_null, route_label)
from airlake.operators.joins import is_bounded, with_carrier


def top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest directed routes, cancelled flights and repeats included."""
    counts = flights.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("total_vuelos"))
    top = counts.orderBy(F.desc("total_vuelos"), F.asc_nulls_first("origin_airport"),
                         F.asc_nulls_first("destination_airport")).limit(k)
    return top.select("origin_airport", "destination_airport",
                      route_label("origin_airport", "destination_airport").alias("ruta"),
                      "total_vuelos")


TOP_ROUTES_SQL = """
SELECT origin_airport, destination_airport,
       origin_airport || ' -> ' || destination_airport AS ruta,
       count(*) AS total_vuelos
FROM flights
GROUP BY origin_airport, destination_airport
ORDER BY total_vuelos DESC, origin_airport NULLS FIRST, destination_airport NULLS FIRST
LIMIT 10
"""


def top_cancellation_rates(flights: DataFrame, airlines: DataFrame, k: int = 5) -> DataFrame:
    """The k carriers with the highest cancelled share, ranked after rounding to 2 places."""
    per_code = flights.groupBy("airline").agg(F.count(F.lit(1)).alias("vuelos"),
                                              F.sum("cancelled").alias("cancelaciones"))
    per = with_carrier(per_code, airlines).groupBy("airline", "airline_name").agg(
        F.sum("vuelos").alias("total_vuelos"),
        F.sum("cancelaciones").alias("total_cancelaciones"))
    pct = exact_round_ratio(F.col("total_cancelaciones") * F.lit(100), F.col("total_vuelos"))
    ranked = per.withColumn("pct_cancelados", pct)
    return (ranked.orderBy(F.desc_nulls_last("pct_cancelados"), F.asc("airline"),
                           F.asc_nulls_first("airline_name"))
            .limit(k)
            .select("airline", "airline_name", "total_vuelos",
                    F.col("total_cancelaciones").cast("bigint").alias("total_cancelaciones"),
                    "pct_cancelados"))


TOP_CANCELLATION_RATES_SQL = """
WITH per AS (
  SELECT f.airline, a.airline AS airline_name, count(*) AS total_vuelos,
         CAST(sum(f.cancelled) AS BIGINT) AS total_cancelaciones
  FROM flights f JOIN airlines a ON f.airline = a.iata_code
  GROUP BY f.airline, a.airline
)
SELECT airline, airline_name, total_vuelos, total_cancelaciones,
       CAST(sign(total_cancelaciones) *
            ((2 * 10000 * abs(CAST(total_cancelaciones AS HUGEINT)) + total_vuelos)
             // (2 * total_vuelos)) AS DOUBLE) / 100.0 AS pct_cancelados
FROM per
ORDER BY pct_cancelados DESC, airline, airline_name NULLS FIRST
LIMIT 5
"""


def cancellations_by_reason(flights: DataFrame) -> DataFrame:
    """Rows per non-NULL cancellation reason code (case-sensitive), with its label."""
    counts = (flights.where(F.col("cancellation_reason").isNotNull())
              .groupBy("cancellation_reason")
              .agg(F.count(F.lit(1)).alias("total_cancelados")))
    return (counts.select("cancellation_reason",
                          decode_reason("cancellation_reason").alias("causa"),
                          "total_cancelados")
            .orderBy(F.desc("total_cancelados"), F.asc("cancellation_reason")))


CANCELLATIONS_BY_REASON_SQL = """
SELECT cancellation_reason,
       CASE cancellation_reason WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
            WHEN 'C' THEN 'NAS' WHEN 'D' THEN 'Security' END AS causa,
       count(*) AS total_cancelados
FROM flights
WHERE cancellation_reason IS NOT NULL
GROUP BY cancellation_reason
ORDER BY total_cancelados DESC, cancellation_reason
"""


def monthly_departure_delay(flights: DataFrame) -> DataFrame:
    """Mean positive departure delay of flights not cancelled, per month (years merged).

    The mean is rounded to 2 places, halves away from zero, from an exact
    decimal sum, so the rounding never depends on binary representation.
    """
    dep = nan_to_null("departure_delay")
    rows = flights.where((F.col("cancelled") == 0) & (dep > 0)).select(
        "month", nan_to_null("departure_delay").alias("dep"))
    per = rows.groupBy("month").agg(F.sum(exact_decimal("dep")).alias("s"),
                                    F.count("dep").alias("n"))
    return (per.select("month", exact_round_ratio("s", "n").alias("avg_departure_delay"))
            .orderBy(F.asc_nulls_first("month")))


MONTHLY_DEPARTURE_DELAY_SQL = """
WITH r AS (
  SELECT month, CASE WHEN isnan(departure_delay) THEN NULL ELSE departure_delay END AS dep
  FROM flights WHERE cancelled = 0
), per AS (
  SELECT month, sum(CAST(round(dep * 1000000) AS HUGEINT)) AS s, count(*) AS n
  FROM r WHERE dep > 0 GROUP BY month
)
SELECT month,
       CAST(sign(s) * ((2 * 100 * abs(s) + n * 1000000) // (2 * n * 1000000)) AS DOUBLE) / 100.0
         AS avg_departure_delay
FROM per
ORDER BY month NULLS FIRST
"""


def top_weather_airports(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k origins with the most weather-delay minutes (rounded, halves to even)."""
    weather = nan_to_null("weather_delay")
    per = (flights.where(weather.isNotNull())
           .groupBy("origin_airport")
           .agg(F.sum(exact_decimal(weather)).alias("total")))
    rounded = per.select("origin_airport",
                         F.bround("total", 0).cast("double").alias("total_weather_delay_min"))
    return rounded.orderBy(F.desc("total_weather_delay_min"),
                           F.asc_nulls_first("origin_airport")).limit(k)


TOP_WEATHER_AIRPORTS_SQL = """
SELECT origin_airport,
       CAST(round_even(sum(CAST(weather_delay AS DECIMAL(24,6))), 0) AS DOUBLE)
         AS total_weather_delay_min
FROM flights
WHERE weather_delay IS NOT NULL AND NOT isnan(weather_delay)
GROUP BY origin_airport
ORDER BY total_weather_delay_min DESC, origin_airport NULLS FIRST
LIMIT 10
"""


def worst_arrival_per_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per carrier, every matched flight with its largest arrival delay, ties kept.

    A carrier whose delays are all NULL keeps all its rows.  The maximum is a
    grouped aggregate (one row per carrier code, at most the dimension's
    size), broadcast back to the matched flights: no window gathers a
    carrier's rows into one task.
    """
    bounded = is_bounded(airlines)
    cols = flights.select("airline", "flight_number", "origin_airport", "destination_airport",
                          nan_to_null("arrival_delay").alias("arrival_delay"))
    matched = with_carrier(cols, airlines, broadcastable=bounded)
    worst = matched.groupBy(F.col("airline").alias("_w_airline")).agg(
        F.max("arrival_delay").alias("_worst"))
    if bounded:
        worst = F.broadcast(worst)
    joined = matched.join(worst, matched["airline"] == worst["_w_airline"], "inner")
    keep = F.col("_worst").isNull() | (F.col("arrival_delay") == F.col("_worst"))
    return joined.where(keep).select("airline", "airline_name", "flight_number",
                                     "origin_airport", "destination_airport", "arrival_delay")


WORST_ARRIVAL_PER_AIRLINE_SQL = """
WITH m AS (
  SELECT f.airline, a.airline AS airline_name, f.flight_number, f.origin_airport,
         f.destination_airport,
         CASE WHEN isnan(f.arrival_delay) THEN NULL ELSE f.arrival_delay END AS arrival_delay
  FROM flights f JOIN airlines a ON f.airline = a.iata_code
), w AS (SELECT airline, max(arrival_delay) AS worst FROM m GROUP BY airline)
SELECT m.airline, m.airline_name, m.flight_number, m.origin_airport, m.destination_airport,
       m.arrival_delay
FROM m JOIN w ON m.airline = w.airline
WHERE w.worst IS NULL OR m.arrival_delay = w.worst
"""


def monthly_totals(monthly: DataFrame) -> DataFrame:
    """Flights per month across carriers, re-aggregated from the monthly rollup."""
    return (monthly.groupBy("month").agg(F.sum("total_flights").alias("total_flights"))
            .orderBy(F.asc_nulls_first("month")))


MONTHLY_TOTALS_SQL = """
SELECT month, count(*) AS total_flights FROM flights GROUP BY month ORDER BY month NULLS FIRST
"""


def _change(totals: DataFrame, series: list[str], period: str, value: str) -> DataFrame:
    """Change of ``value`` from the previous present period, per series."""
    w = Window.partitionBy(*series).orderBy(F.asc_nulls_first(period))
    prev = F.lag(value).over(w)
    with_prev = totals.select(*series, period, F.col(value).alias("total_vuelos"),
                              prev.alias("vuelos_mes_anterior"))
    diff = F.col("total_vuelos") - F.col("vuelos_mes_anterior")
    return with_prev.select(
        *series, period, "total_vuelos", "vuelos_mes_anterior",
        diff.alias("variacion_absoluta"),
        exact_round_ratio(diff * F.lit(100), F.col("vuelos_mes_anterior")).alias("variacion_pct"))


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Change in total flights from the previous month present (gaps skipped).

    Runs on the per-month totals (at most 13 rows), so the unpartitioned
    window is cheap.
    """
    totals = monthly_totals(monthly)
    return _change(totals, [], "month", "total_flights").orderBy(F.asc_nulls_first("month"))


MONTH_OVER_MONTH_SQL = """
WITH t AS (SELECT month, count(*) AS total_vuelos FROM flights GROUP BY month),
l AS (SELECT month, total_vuelos,
             lag(total_vuelos) OVER (ORDER BY month NULLS FIRST) AS vuelos_mes_anterior
      FROM t)
SELECT month, total_vuelos, vuelos_mes_anterior,
       total_vuelos - vuelos_mes_anterior AS variacion_absoluta,
       CASE WHEN vuelos_mes_anterior > 0 THEN
         CAST(sign(total_vuelos - vuelos_mes_anterior) *
              ((2 * 100 * 100 * abs(total_vuelos - vuelos_mes_anterior) + vuelos_mes_anterior)
               // (2 * vuelos_mes_anterior)) AS DOUBLE) / 100.0 END AS variacion_pct
FROM l ORDER BY month NULLS FIRST
"""


def month_over_month_by_airline(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of every carrier's own flight counts."""
    totals = monthly.select("airline", "month", "total_flights")
    return _change(totals, ["airline"], "month", "total_flights").orderBy(
        F.asc_nulls_first("airline"), F.asc_nulls_first("month"))


MONTH_OVER_MONTH_BY_AIRLINE_SQL = """
WITH t AS (SELECT airline, month, count(*) AS total_vuelos FROM flights GROUP BY airline, month),
l AS (SELECT airline, month, total_vuelos,
             lag(total_vuelos) OVER (PARTITION BY airline ORDER BY month NULLS FIRST)
               AS vuelos_mes_anterior
      FROM t)
SELECT airline, month, total_vuelos, vuelos_mes_anterior,
       total_vuelos - vuelos_mes_anterior AS variacion_absoluta,
       CASE WHEN vuelos_mes_anterior > 0 THEN
         CAST(sign(total_vuelos - vuelos_mes_anterior) *
              ((2 * 100 * 100 * abs(total_vuelos - vuelos_mes_anterior) + vuelos_mes_anterior)
               // (2 * vuelos_mes_anterior)) AS DOUBLE) / 100.0 END AS variacion_pct
FROM l ORDER BY airline NULLS FIRST, month NULLS FIRST
"""


def _departure_order() -> list:
    return [F.asc_nulls_last(clock_value("scheduled_departure")), F.asc_nulls_first("airline"),
            F.asc_nulls_first("flight_number"), F.asc_nulls_first("destination_airport"),
            F.asc_nulls_first("scheduled_departure")]


def first_departures_all(flights: DataFrame, k: int = 5) -> DataFrame:
    """The first k flights not cancelled of every (day, origin), by scheduled clock time.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a hub airport sends at most k rows per task and day.
    """
    groups = ["year", "month", "day", "origin_airport"]
    w = Window.partitionBy(*groups).orderBy(*_departure_order())
    live = flights.where(F.col("cancelled") == 0).select(
        *groups, "flight_number", "airline", "destination_airport", "scheduled_departure")
    ranked = live.withColumn("rn", F.row_number().over(w))
    return ranked.where(F.col("rn") <= k).select(
        *groups, "flight_number", "airline", "destination_airport", "scheduled_departure", "rn")


def first_departures(flights: DataFrame, origin: str = "LAX", year: int = 2015,
                     month: int = 1, day: int = 1, k: int = 5) -> DataFrame:
    """The first k flights not cancelled leaving ``origin`` on one day."""
    one_day = flights.where((F.col("origin_airport") == origin) & (F.col("year") == year)
                            & (F.col("month") == month) & (F.col("day") == day))
    return (first_departures_all(one_day, k)
            .select("flight_number", "airline", "destination_airport", "scheduled_departure", "rn")
            .orderBy("rn"))


def _departures_sql(where: str, select: str) -> str:
    return f"""
WITH r AS (
  SELECT *, row_number() OVER (
      PARTITION BY year, month, day, origin_airport
      ORDER BY CASE WHEN regexp_full_match(trim(scheduled_departure), '[0-9]{{1,9}}')
                    THEN CAST(trim(scheduled_departure) AS INTEGER) END NULLS LAST,
               airline NULLS FIRST, flight_number NULLS FIRST,
               destination_airport NULLS FIRST, scheduled_departure NULLS FIRST) AS rn
  FROM flights WHERE cancelled = 0 {where}
)
SELECT {select} FROM r WHERE rn <= 5
"""


FIRST_DEPARTURES_SQL = _departures_sql(
    "AND origin_airport = 'LAX' AND year = 2015 AND month = 1 AND day = 1",
    "flight_number, airline, destination_airport, scheduled_departure, CAST(rn AS INTEGER) AS rn")

FIRST_DEPARTURES_ALL_SQL = _departures_sql(
    "", "year, month, day, origin_airport, flight_number, airline, destination_airport, "
        "scheduled_departure, CAST(rn AS INTEGER) AS rn")


DELAY_CAUSES = ["air_system_delay", "security_delay", "airline_delay", "late_aircraft_delay",
                "weather_delay"]


def delay_cause_shares(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per carrier code: delayed flights, minutes by cause, and each cause's share of the minutes.

    Only flights with a cause breakdown count (the feed sets the causes when
    the arrival delay is at least 15 minutes).  NaN counts as NULL, a NULL
    cause as 0 minutes; shares are NULL when a carrier has no cause minutes.
    The carrier name comes from a left join, so unknown codes keep their row.
    """
    causes = [F.coalesce(nan_to_null(c), F.lit(0.0)) for c in DELAY_CAUSES]
    has_breakdown = None
    for c in DELAY_CAUSES:
        present = nan_to_null(c).isNotNull()
        has_breakdown = present if has_breakdown is None else has_breakdown | present
    rows = flights.where(has_breakdown).select(
        "airline", *[v.alias(c) for v, c in zip(causes, DELAY_CAUSES)])
    per = rows.groupBy("airline").agg(
        F.count(F.lit(1)).alias("delayed_flights"),
        *[F.sum(c).alias(f"{c}_min") for c in DELAY_CAUSES])
    total = sum((F.col(f"{c}_min") for c in DELAY_CAUSES[1:]), F.col(f"{DELAY_CAUSES[0]}_min"))
    shares = [F.when(total > 0, F.col(f"{c}_min") * F.lit(100.0) / total).alias(f"{c}_pct")
              for c in DELAY_CAUSES]
    named = with_carrier(per.select("airline", "delayed_flights",
                                    *[f"{c}_min" for c in DELAY_CAUSES],
                                    total.alias("total_cause_min"), *shares),
                         airlines, how="left")
    return named.select("airline", "airline_name", "delayed_flights",
                        *[f"{c}_min" for c in DELAY_CAUSES], "total_cause_min",
                        *[f"{c}_pct" for c in DELAY_CAUSES])


def _cause(c: str) -> str:
    return f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, 0)"


DELAY_CAUSE_SHARES_SQL = (
    "WITH r AS (SELECT airline, " + ", ".join(f"{_cause(c)} AS {c}" for c in DELAY_CAUSES)
    + " FROM flights WHERE " + " OR ".join(
        f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) IS NOT NULL" for c in DELAY_CAUSES)
    + "), p AS (SELECT airline, count(*) AS delayed_flights, "
    + ", ".join(f"sum({c}) AS {c}_min" for c in DELAY_CAUSES)
    + " FROM r GROUP BY airline), t AS (SELECT *, "
    + " + ".join(f"{c}_min" for c in DELAY_CAUSES) + " AS total_cause_min FROM p) "
    "SELECT t.airline, a.airline AS airline_name, delayed_flights, "
    + ", ".join(f"{c}_min" for c in DELAY_CAUSES) + ", total_cause_min, "
    + ", ".join(f"CASE WHEN total_cause_min > 0 THEN {c}_min * 100.0 / total_cause_min END "
                f"AS {c}_pct" for c in DELAY_CAUSES)
    + " FROM t LEFT JOIN airlines a ON t.airline = a.iata_code")


def route_punctuality(flights: DataFrame) -> DataFrame:
    """Per directed route: flights, cancelled, on-time share and mean arrival delay.

    on_time_pct counts arrivals at most 15 minutes late over all the route's
    flights (a NULL delay is not on time, cancelled flights stay in the
    denominator); the mean arrival delay is over flights not cancelled.
    """
    arr = nan_to_null("arrival_delay")
    kept = F.coalesce(F.col("cancelled"), F.lit(0)) != 1
    per = flights.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled"),
        F.count_if(arr <= 15).alias("_on_time"),
        F.avg(F.when(kept, arr)).alias("avg_arrival_delay"))
    return per.select("origin_airport", "destination_airport",
                      route_label("origin_airport", "destination_airport").alias("ruta"),
                      "flights", "cancelled",
                      (F.col("_on_time") * F.lit(100.0) / F.col("flights")).alias("on_time_pct"),
                      "avg_arrival_delay")


ROUTE_PUNCTUALITY_SQL = """
SELECT origin_airport, destination_airport,
       origin_airport || ' -> ' || destination_airport AS ruta,
       count(*) AS flights, count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       100.0 * count(*) FILTER (WHERE (CASE WHEN isnan(arrival_delay) THEN NULL
                                            ELSE arrival_delay END) <= 15) / count(*) AS on_time_pct,
       avg(CASE WHEN coalesce(cancelled, 0) <> 1 AND NOT isnan(arrival_delay)
                THEN arrival_delay END) AS avg_arrival_delay
FROM flights GROUP BY origin_airport, destination_airport
"""


def hub_daily_departures(flights: DataFrame, late_minutes: float = 15.0) -> DataFrame:
    """Per origin and calendar day: departures, those leaving more than 15 minutes late, and their share."""
    dep = nan_to_null("departure_delay")
    per = flights.groupBy("year", "month", "day", "origin_airport").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(dep > late_minutes).alias("late_departures"))
    return per.select("year", "month", "day", "origin_airport", "departures", "late_departures",
                      (F.col("late_departures") * F.lit(100.0) / F.col("departures"))
                      .alias("late_pct"))


HUB_DAILY_DEPARTURES_SQL = """
SELECT year, month, day, origin_airport, count(*) AS departures,
       count(*) FILTER (WHERE (CASE WHEN isnan(departure_delay) THEN NULL
                                    ELSE departure_delay END) > 15) AS late_departures,
       100.0 * count(*) FILTER (WHERE (CASE WHEN isnan(departure_delay) THEN NULL
                                            ELSE departure_delay END) > 15) / count(*) AS late_pct
FROM flights GROUP BY year, month, day, origin_airport
"""
