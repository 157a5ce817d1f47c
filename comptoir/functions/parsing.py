"""Typing rules for dirty text values: dates, amounts, ids and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.functions.text import nullif_empty, strip_whitespace

MONEY = "decimal(18,2)"
RATE = "decimal(9,4)"


def digits_int(c: Column) -> Column:
    """The integer value of an all-digit string, NULL otherwise."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.cast("int"))


def parse_date_fallback(raw: Column, min_year: int = 2020, max_year: int = 2035) -> tuple[Column, Column]:
    """Read an 8-character date written ``yyyyMMdd`` or, failing that, ``ddMMyyyy``.

    ``yyyyMMdd`` applies when characters 5-6 are a month and characters 1-4 a
    year in ``[min_year, max_year]``; otherwise ``ddMMyyyy`` applies when
    characters 3-4 are a month; otherwise the date is NULL.  Impossible
    calendar dates are NULL.  Returns ``(date, derived_format_flag)`` where
    the flag is true whenever the first test fails.
    """
    year = digits_int(F.substring(raw, 1, 4))
    month_iso = digits_int(F.substring(raw, 5, 2))
    month_fr = digits_int(F.substring(raw, 3, 2))
    iso = (month_iso.between(1, 12) & year.between(min_year, max_year))
    iso = F.coalesce(iso, F.lit(False))
    fr = F.coalesce(month_fr.between(1, 12), F.lit(False))
    value = (
        F.when(iso, F.try_to_date(raw, "yyyyMMdd"))
        .when(fr, F.try_to_date(raw, "ddMMyyyy"))
    )
    return value, ~iso


def cents_to_amount(raw: Column) -> Column:
    """Zero-padded integer cents to an exact two-decimal amount."""
    return (F.trim(raw).try_cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def parse_locale_amount(raw: Column, scale: str = MONEY) -> Column:
    """Amount text in French or plain form: spaces removed, comma to point.

    ``1 234,56`` and ``1234.56`` agree; ``1,234.56`` is not a number and gives
    NULL.
    """
    cleaned = F.translate(strip_whitespace(raw), ",", ".")
    return F.when(cleaned.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), cleaned.try_cast(scale))


def parse_rate(raw: Column) -> Column:
    """A rate such as ``20,0``: trimmed, comma turned into a point."""
    cleaned = F.translate(F.trim(raw), ",", ".")
    return cleaned.try_cast(RATE)


def guarded_numeric(raw: Column, scale: str = RATE) -> tuple[Column, Column]:
    """Cast only text that is a plain number; returns ``(valid, value)``.

    A broken spreadsheet formula such as ``#REF!`` is flagged invalid and
    gives NULL; a NULL input is invalid.
    """
    valid = F.coalesce(raw.rlike(r"^-?[0-9]+\.?[0-9]*\z"), F.lit(False))
    return valid, F.when(valid, raw.cast(scale))


def normalize_company_id(raw: Column) -> Column:
    """SIREN with all white space removed; empty becomes NULL."""
    return nullif_empty(strip_whitespace(raw))


def company_id_valid(normalized: Column) -> Column:
    """True for exactly nine ASCII digits, NULL when the id is missing."""
    return F.when(normalized.isNotNull(), normalized.rlike(r"^[0-9]{9}\z"))
