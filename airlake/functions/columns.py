"""Column expressions shared by the operators.

Everything here builds Catalyst expressions, so it stays inside whole-stage
code generation; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that mean "no value" in landed CSV files.
NULL_TOKENS = ("", "NA", "NaN", "N/A", "n/a", "null", "NULL")

# A decimal number, optionally signed, with an optional exponent (1.5e1 is 15).
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Labels of the cancellation reason codes.
REASON_LABELS = {"A": "Carrier", "B": "Weather", "C": "NAS", "D": "Security"}

# Short month names, January first, as the reports print them.
MONTH_LABELS = ["Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct",
                "Nov", "Dic"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that NaN is never compared, summed or averaged."""
    c = col(c)
    return F.when(~F.isnan(c), c)


# Characters stripped from both ends of a landed field.
BLANKS = " \t\r\n"


def trim_field(c: str | Column) -> Column:
    """Strip leading and trailing blanks (space, tab, CR, LF) of a text field."""
    return F.btrim(col(c), F.lit(BLANKS))


def null_token_to_null(c: str | Column, tokens=NULL_TOKENS) -> Column:
    """Trimmed text, or NULL when it is a missing-value token."""
    t = trim_field(c)
    return F.when(~t.isin(*tokens), t)


def parse_double(c: str | Column, trimmed: bool = False) -> Column:
    """Strict decimal parse: anything that is not a plain number gives NULL."""
    t = col(c) if trimmed else trim_field(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_whole_int(c: str | Column, trimmed: bool = False) -> Column:
    """Integer parse through double: 3.0 gives 3; 1.5 or an out-of-range value gives NULL."""
    d = parse_double(c, trimmed)
    in_range = d.between(-2147483648.0, 2147483647.0)
    return F.when(in_range, F.when(d % 1 == 0, d.cast("int")))


def clock_value(c: str | Column) -> Column:
    """Whole value of an HHMM clock text (605 and 605.0 equal 0605); NULL when not a number."""
    t = trim_field(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,6)").cast("decimal(32,0)"))


def route_label(origin: str | Column, destination: str | Column) -> Column:
    """``origin -> destination``; NULL when either code is NULL."""
    return F.concat(col(origin), F.lit(" -> "), col(destination))


def decode_reason(c: str | Column) -> Column:
    """Cancellation reason label; any code other than A-D gives NULL."""
    c = col(c)
    expr = None
    for code, label in REASON_LABELS.items():
        expr = (F.when(c == code, F.lit(label)) if expr is None
                else expr.when(c == code, F.lit(label)))
    return expr


def month_label(c: str | Column) -> Column:
    """Short month name for 1-12, NULL otherwise."""
    c = col(c)
    names = F.array(*[F.lit(m) for m in MONTH_LABELS])
    return F.when(c.between(1, 12), F.element_at(names, c))


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of the month as a DATE; NULL for an impossible month or year."""
    y, m = col(year), col(month)
    return F.when(m.between(1, 12) & y.between(1, 9999), F.make_date(y, m, F.lit(1)))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL on a zero or NULL denominator."""
    return F.try_divide(col(num), col(den))


def clip_lower(c: str | Column, low: float = 0.0) -> Column:
    """Positive part of a value; NULL gives ``low``."""
    return F.greatest(F.coalesce(col(c), F.lit(low)), F.lit(low))


def exact_round_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """round(num / den, places) with halves away from zero, on the exact quotient.

    ``num`` must be an exact number (integer or decimal) and ``den`` a
    positive integer.  The rounding is done in integer arithmetic:
    floor(|num| * 10^p / den + 1/2), so a quotient that sits exactly on a
    half is never misrounded by binary floating point.  A zero or NULL
    denominator gives NULL.
    """
    num, den = col(num), col(den)
    scale = 10 ** places
    twice = F.abs(num) * F.lit(2 * scale)
    quotient = F.call_function("div", twice + den, den * F.lit(2))
    signed = F.when(num < 0, -quotient).otherwise(quotient)
    return F.when(den > 0, signed.cast("double") / F.lit(float(scale)))


def exact_decimal(c: str | Column) -> Column:
    """A double as an exact decimal for sums that are rounded afterwards."""
    return col(c).cast("decimal(24,6)")
