"""Cleaning rules on generated odd strings against plain-Python statements."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comptoir.functions.parsing import company_id_valid, normalize_company_id, parse_date_fallback, parse_locale_amount
from comptoir.functions.text import match_key

DIGITS = st.text(alphabet="0123456789", min_size=8, max_size=8)
ODD = st.text(alphabet="0123456789 ,.-+aAéÉ\t", max_size=12)
SETTINGS = settings(max_examples=6, deadline=None)


def _date(s):
    def num(t):
        return int(t) if re.fullmatch(r"[0-9]+", t) else None

    y, m5, m3 = num(s[0:4]), num(s[4:6]), num(s[2:4])
    iso = m5 is not None and 1 <= m5 <= 12 and y is not None and 2020 <= y <= 2035
    try:
        if iso:
            return dt.date(int(s[0:4]), int(s[4:6]), int(s[6:8])), False
        if m3 is not None and 1 <= m3 <= 12 and re.fullmatch(r"[0-9]{8}", s):
            return dt.date(int(s[4:8]), int(s[2:4]), int(s[0:2])), True
    except ValueError:
        return None, not iso
    return None, not iso


def _amount(s):
    t = re.sub(r"\s", "", s).replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    return Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@SETTINGS
@given(st.lists(DIGITS | st.sampled_from(["20260231", "25032026", "00000000", "2026031X"]), min_size=1, max_size=60))
def test_date_fallback(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    d, flag = parse_date_fallback(F.col("v"))
    got = [tuple(r) for r in df.select(d, flag).collect()]
    assert got == [_date(v) for v in values]


@SETTINGS
@given(st.lists(ODD, min_size=1, max_size=60))
def test_locale_amount(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_locale_amount(F.col("v"))).collect()]
    assert got == [_amount(v) for v in values]


@SETTINGS
@given(st.lists(st.none() | ODD, min_size=1, max_size=60))
def test_company_id_and_match_key(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    n = normalize_company_id(F.col("v"))
    got = [tuple(r) for r in df.select(n, company_id_valid(n), match_key(F.col("v"))).collect()]
    for v, (norm, valid, key) in zip(values, got):
        exp = None if v is None else (re.sub(r"\s", "", v) or None)
        assert norm == exp
        assert valid == (None if exp is None else bool(re.fullmatch(r"[0-9]{9}", exp)))
        assert key == (None if v is None else re.sub(r"[^A-Za-z0-9]", "", v).upper())
