"""Scalar column functions shared by every plan.

All of them build JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rounding slack for values that should land on whole numbers but carry
# binary floating-point error (e.g. 103.4496 * 40 * 12).
FLOOR_EPSILON = 1e-9


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(a, b, fallback=None, keep_null: bool = True) -> Column:
    """``a / b``, with ``fallback`` when ``b`` is null or 0.

    With ``keep_null`` a null numerator stays null once the denominator is
    usable; otherwise it takes the fallback too.
    """
    a, b = _col(a), _col(b)
    fb = F.lit(fallback).cast("double") if fallback is not None else F.lit(None).cast("double")
    quotient = F.try_divide(a.cast("double"), b.cast("double"))
    if not keep_null:
        quotient = F.coalesce(quotient, fb)
    return F.when(b.isNull() | (b == 0), fb).otherwise(quotient)


def ratio_or_null(a, b) -> Column:
    """``a / b``; null when either side is null or ``b`` is 0."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def add_nullable(*cols, all_null: str = "null") -> Column:
    """Add columns treating null as 0.

    ``all_null="zero"`` gives 0 when every term is null; ``"null"`` keeps null.
    """
    terms = [_col(c) for c in cols]
    total = reduce(lambda x, y: x + y, [F.coalesce(t, F.lit(0)) for t in terms])
    if all_null == "zero":
        return total
    any_set = reduce(lambda x, y: x | y, [t.isNotNull() for t in terms])
    return F.when(any_set, total)


def to_whole(x, mode: str = "half_up") -> Column:
    """Round to a whole number: ``half_up`` (away from zero), ``half_even`` or ``floor``."""
    x = _col(x)
    if mode == "half_up":
        return F.round(x, 0)
    if mode == "half_even":
        return F.bround(x, 0)
    if mode == "floor":
        return F.floor(x + F.lit(FLOOR_EPSILON))
    raise ValueError(f"unknown rounding mode {mode!r}")


def week_ending(d) -> Column:
    """The Saturday on or after date ``d`` (weeks end on Saturday)."""
    d = _col(d)
    return F.date_add(d, (F.lit(7) - F.dayofweek(d)) % 7)


def week_number(d) -> Column:
    """Week of year with weeks starting on Sunday and week 1 holding 1 January."""
    d = _col(d)
    jan1 = F.trunc(d, "year")
    return (F.floor((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7) + 1).cast("long")


def period_label(week) -> Column:
    """Upper-case calendar month of the week-ending date, such as ``FEB``."""
    return F.upper(F.date_format(_col(week), "MMM"))


def clean_name(s, suffix: str | None = None) -> Column:
    """Drop ``suffix``, keep letters, digits and spaces, trim the right end."""
    s = _col(s)
    if suffix:
        s = F.regexp_replace(s, F.lit(_regex_escape(suffix)), F.lit(""))
    return F.rtrim(F.regexp_replace(s, r"[^\p{L}\p{Nd} ]", ""))


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def _round_half_up_decimal(x: Column, scale: int) -> Column:
    # Decimal rounding so that 0.045 becomes 0.05 exactly, as a reader expects.
    return F.round(x.cast("decimal(38,10)"), scale)


def format_thousands(x, decimals: int = 0) -> Column:
    """Number text with comma thousands separators, rounded half away from zero."""
    x = _col(x)
    rounded = _round_half_up_decimal(x, decimals)
    return F.when(x.isNotNull(), F.format_number(rounded, decimals))


def format_percent(x, decimals: int = 1) -> Column:
    """``x`` as a percent with ``decimals`` places and a ``%`` sign; null stays null."""
    x = _col(x)
    rounded = _round_half_up_decimal(x * 100, decimals)
    return F.when(x.isNotNull(), F.concat(F.format_number(rounded, decimals), F.lit("%")))


def format_metric(x, style: str = "thousands", decimals: int = 0) -> Column:
    """Display text: ``thousands``, ``percent`` or ``currency`` (a leading ``$``)."""
    if style == "thousands":
        return format_thousands(x, decimals)
    if style == "percent":
        return format_percent(x, decimals)
    if style == "currency":
        text = format_thousands(F.abs(_col(x)), decimals)
        return F.when(_col(x) < 0, F.concat(F.lit("-$"), text)).otherwise(F.concat(F.lit("$"), text))
    raise ValueError(f"unknown style {style!r}")


def _number(text: Column) -> Column:
    """Text as a double with all its digits; null when it is not a plain number."""
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def parse_number(s) -> Column:
    """Parse display text (thousands separators, spaces) to double; null when it is not a number."""
    cleaned = F.regexp_replace(F.trim(_col(s)), ",", "")
    return _number(cleaned)


def parse_rate(s) -> Column:
    """Parse a rate held as text: ``9.5%`` is 0.095, ``0.095`` stays; blank or bad text is null."""
    t = F.trim(_col(s))
    is_pct = t.endswith("%")
    body = F.trim(F.substring_index(t, "%", 1))
    value = _number(F.when(is_pct, body).otherwise(t))
    return F.when(is_pct, value / 100).otherwise(value)


def parse_sheet_number(s) -> Column:
    """A sheet cell as a decimal number; ``-``, empty and unparsable text become null."""
    return _number(F.trim(_col(s)))


def parse_sheet_date(s) -> Column:
    """The leading ``yyyy-MM-dd`` of a sheet cell as a date, or null."""
    head = F.regexp_extract(F.trim(_col(s)), r"^(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_date(F.nullif(head, F.lit("")), "yyyy-MM-dd")


def trimmed(c) -> Column:
    return F.trim(_col(c))
