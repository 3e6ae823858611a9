"""Column expressions: parsing, NaN handling, labels and exact rounding."""

from __future__ import annotations

from pyspark.sql import functions as F

from airlake import functions as fx


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_double_and_whole_int(spark):
    texts = ["12", " -3.5 ", "1.5e1", "NaN", "abc", "-", "1d", "Infinity", ".5", "3.0", "1.5", None]
    rows = [(t,) for t in texts]
    d = _one(spark, rows, "t string", fx.parse_double(F.col("t")))
    assert d == [12.0, -3.5, 15.0, None, None, None, None, None, 0.5, 3.0, 1.5, None]
    i = _one(spark, rows, "t string", fx.parse_whole_int(F.col("t")))
    assert i == [12, None, 15, None, None, None, None, None, None, 3, None, None]
    big = _one(spark, [("3000000000",)], "t string", fx.parse_whole_int(F.col("t")))
    assert big == [None]


def test_null_tokens_and_trim(spark):
    texts = ["", "NA", "n/a", "NULL", " x ", "\tA\r"]
    got = _one(spark, [(t,) for t in texts], "t string", fx.null_token_to_null(F.col("t")))
    assert got == [None, None, None, None, "x", "A"]


def test_nan_to_null(spark):
    got = _one(spark, [(float("nan"),), (1.0,), (None,)], "x double", fx.nan_to_null("x"))
    assert got == [None, 1.0, None]


def test_labels(spark):
    months = _one(spark, [(m,) for m in (1, 8, 12, 13, None)], "m int", fx.month_label("m"))
    assert months == ["Ene", "Ago", "Dic", None, None]
    reasons = _one(spark, [(c,) for c in ("A", "B", "C", "D", "E", "b", None)], "c string",
                   fx.decode_reason("c"))
    assert reasons == ["Carrier", "Weather", "NAS", "Security", None, None, None]
    routes = spark.createDataFrame([("A", "B"), ("A", None)], "o string, d string")
    assert [r[0] for r in routes.select(fx.route_label("o", "d")).collect()] == ["A -> B", None]


def test_exact_round_ratio_halves_away_from_zero(spark):
    rows = [(29, 200), (1, 8), (-1, 8), (2, 3), (0, 5), (1, 0)]
    got = _one(spark, rows, "n long, d long",
               fx.exact_round_ratio(F.col("n"), F.col("d")))
    assert got == [0.15, 0.13, -0.13, 0.67, 0.0, None]
    dec = spark.createDataFrame([(0.145,)], "x double").select(
        fx.exact_round_ratio(fx.exact_decimal("x"), F.lit(1))).first()[0]
    assert dec == 0.15


def test_clock_value(spark):
    got = _one(spark, [("0605",), ("605.0",), ("12345678901",), ("ab",), (None,)], "t string",
               fx.clock_value("t"))
    assert got == [605, 605, 12345678901, None, None]
