"""Airports behind numeric codes, recognised by the distances flown between them.

Some flights name their airports by numbers that the airport table does not know.  Their distances
tell which airports they are: a code with many partners fits one airport only, and every airport that
is recognised narrows down its partners.  Flights are reduced to the distances between pairs of codes
by Spark; what is left is bounded by the number of airports, whatever the number of flights.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.functions import nan_to_null
from airlake.operators.joins import is_bounded

EARTH_RADIUS_MILES, SHORTEST_MILES = 3958.8, 31
ROUNDING = 0.51         # recorded distances are whole miles
CLEAR_LEAD = 5          # partners by which a first airport must fit better than any other


def is_numeric(code: str) -> Column:
    return F.col(code).rlike("^[0-9]+$")


def code_distances(flights: DataFrame) -> DataFrame:
    """``code``, ``partner`` and ``distance`` of all pairs of numeric codes flown, in both directions."""
    pairs = flights.where(is_numeric("origin_airport") & is_numeric("destination_airport")
                          & (F.col("origin_airport") != F.col("destination_airport"))).select(
        "origin_airport", "destination_airport", nan_to_null("distance").alias("distance")).where(
        "distance IS NOT NULL").distinct()
    back = pairs.select("destination_airport", "origin_airport", "distance")
    return pairs.union(back).distinct().toDF("code", "partner", "distance")


def usable_airports(airports: DataFrame) -> DataFrame:
    """Code and coordinates of every airport that has exactly one complete pair of them."""
    place = F.struct(nan_to_null("latitude").alias("latitude"), nan_to_null("longitude").alias("longitude"))
    places = airports.groupBy("iata_code").agg(F.collect_set(place).alias("places"))
    return places.where(F.size("places") == 1).select("iata_code", F.col("places")[0].alias("p")).select(
        "iata_code", "p.*").dropna()


def great_circle_miles(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Distances between all airports, no two of them shorter than the shortest that is recorded."""
    lat, lon = np.radians(latitude), np.radians(longitude)
    half = (np.sin((lat[:, None] - lat) / 2) ** 2
            + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2)
    return np.maximum(2 * EARTH_RADIUS_MILES * np.arcsin(np.sqrt(np.minimum(half, 1))), SHORTEST_MILES)


def recognise(code: np.ndarray, partner: np.ndarray, distance: np.ndarray, miles: np.ndarray) -> np.ndarray:
    """The row of ``miles`` that each code stands for, or -1.

    Codes are numbers from 0.  First come the codes that one airport fits clearly better than any
    other, going by whether there is any airport at each partner's distance.  Then codes follow for
    which only one free airport is at the right distance from all recognised partners, those with
    most such partners first.
    """
    codes, airports = int(code.max(initial=-1)) + 1, len(miles)
    airport = np.full(codes, -1)
    if not codes or airports < 2:
        return airport
    wanted, which = np.unique(distance, return_inverse=True)
    near = np.stack([(np.abs(miles - d) <= ROUNDING).any(1) for d in wanted])
    fitting = np.zeros((codes, airports), int)
    np.add.at(fitting, code, near[which])
    best = np.sort(fitting, 1)
    clear = best[:, -1] - best[:, -2] >= CLEAR_LEAD
    new = np.where(clear, fitting.argmax(1), -1)
    trust = np.zeros(codes, int)
    while (new >= 0).any():
        chosen, times = np.unique(new[new >= 0], return_counts=True)
        accepted = np.isin(new, chosen[times == 1])
        airport[accepted] = new[accepted]
        known = airport[partner] >= 0
        fits = np.ones((codes, airports), bool)
        at = np.abs(miles[airport[partner[known]]] - distance[known, None]) <= ROUNDING
        np.logical_and.at(fits, code[known], at)
        fits[:, airport[airport >= 0]] = False
        partners = np.bincount(code[known], minlength=codes)
        single = (fits.sum(1) == 1) & (airport < 0) & (partners > 0)
        rank = np.minimum(partners, 3)
        single &= rank == rank[single].max(initial=0)
        trust[airport < 0] = partners[airport < 0]
        new = np.where(single, fits.argmax(1), -1)
        if accepted.sum() == 0:
            break
    # Of two recognised codes that contradict each other, the one that rested on fewer partners goes.
    both = (airport[code] >= 0) & (airport[partner] >= 0)
    wrong = both & (np.abs(miles[airport[code], airport[partner]] - distance) > ROUNDING)
    airport[code[wrong & (trust[code] <= trust[partner])]] = -1
    return airport


def match_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``numeric_code``, number of ``partners`` and ``iata_code`` of every numeric code in ``flights``.

    Partners are other numeric codes that share a flight with a known distance.  ``iata_code`` is
    NULL where no airport or more than one fits.  No airport is given to two codes.
    """
    spark = flights.sparkSession
    links = code_distances(flights).toPandas()
    places = usable_airports(airports).orderBy("iata_code").toPandas()
    names, code = np.unique(links["code"].to_numpy(str), return_inverse=True)
    found = recognise(code, np.searchsorted(names, links["partner"].to_numpy(str)),
                      links["distance"].to_numpy(float),
                      great_circle_miles(places["latitude"].to_numpy(float), places["longitude"].to_numpy(float)))
    partners = links.groupby("code")["partner"].nunique()
    rows = [(str(n), int(partners[n]), places["iata_code"][a] if a >= 0 else None) for n, a in zip(names, found)]
    matches = spark.createDataFrame(rows, "numeric_code string, partners bigint, iata_code string")
    codes = flights.select(F.explode(F.array("origin_airport", "destination_airport")).alias(
        "numeric_code")).where(is_numeric("numeric_code")).distinct()
    return codes.join(F.broadcast(matches), "numeric_code", "left").select(
        "numeric_code", F.coalesce("partners", F.lit(0)).alias("partners"), "iata_code")


def with_airport_codes(flights: DataFrame, matches: DataFrame) -> DataFrame:
    """Flights with every matched numeric code replaced; all else stays as it is."""
    known = matches.where("iata_code IS NOT NULL").select("numeric_code", "iata_code")
    if is_bounded(known):
        known = F.broadcast(known)
    for column in ("origin_airport", "destination_airport"):
        code = known.toDF(column, "_iata_code")
        flights = flights.join(code, column, "left").select(
            *[F.coalesce("_iata_code", column).alias(column) if c == column else F.col(c)
              for c in flights.columns])
    return flights
