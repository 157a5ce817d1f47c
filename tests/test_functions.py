"""Cleaning rules on small hand-written rows, including odd values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from comptoir.functions.parsing import (
    company_id_valid,
    guarded_numeric,
    normalize_company_id,
    parse_date_fallback,
    parse_locale_amount,
)
from comptoir.functions.rules import ORDER_STATUS_RULES, SEND_STATUS_RULES, prefix_rules
from comptoir.functions.similarity import similarity
from comptoir.functions.text import decode_cp1252, match_key, normalize_bank_label, normalize_email
from comptoir.sources.csv_files import sanitize_name


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_date_fallback(spark):
    df = one_col(spark, ["25032026", "20260315", "99999999", "31022026", "2026AB01", None])
    d, flag = parse_date_fallback(F.col("v"))
    got = [tuple(r) for r in df.select(d, flag).collect()]
    assert got == [
        (dt.date(2026, 3, 25), True),
        (dt.date(2026, 3, 15), False),
        (None, True),
        (None, True),
        (None, True),
        (None, True),
    ]


def test_company_id(spark):
    df = one_col(spark, ["200 524 117", "12A45", None, "  ", "???"])
    n = normalize_company_id(F.col("v"))
    got = [tuple(r) for r in df.select(n, company_id_valid(n)).collect()]
    assert got == [("200524117", True), ("12A45", False), (None, None), (None, None), ("???", False)]


def test_email_and_mojibake(spark):
    df = one_col(spark, ["  Jean.Dupont@Example.com"])
    assert df.select(normalize_email(F.col("v"))).first()[0] == "jean.dupont@example.com"
    names = one_col(spark, ["DUPONT", "Ã‰lÃ©onore", None])
    assert [r[0] for r in names.select(F.col("v").contains("Ã")).collect()] == [False, True, None]


def test_locale_amounts(spark):
    df = one_col(spark, ["-1 234,56", "1234.56", "1,234.56", "", None, "12,5"])
    got = [r[0] for r in df.select(parse_locale_amount(F.col("v"))).collect()]
    assert got == [Decimal("-1234.56"), Decimal("1234.56"), None, None, None, Decimal("12.50")]


def test_guarded_numeric(spark):
    df = one_col(spark, ["12.5", "=Grille2026!B99", "#REF!", "N/A", "7,5", None, "-3", "10."])
    valid, value = guarded_numeric(F.col("v"))
    got = [tuple(r) for r in df.select(valid, value).collect()]
    assert [g[0] for g in got] == [True, False, False, False, False, False, True, True]
    assert got[0][1] == Decimal("12.5000") and got[6][1] == Decimal("-3.0000")


def test_status_rules(spark):
    sends = one_col(spark, ["Sent", "sent_ok", None, " ouvert ", "Click", "UNSUB", "opened", "bounce"])
    got = [r[0] for r in sends.select(prefix_rules(F.col("v"), SEND_STATUS_RULES, "INCONNU")).collect()]
    assert got == ["ENVOYE", "INCONNU", "INCONNU", "OUVERT", "CLIQUE", "DESABONNE", "OUVERT", "INCONNU"]
    orders = one_col(spark, ["val", "LIV.", "Livré", "annul", "ATT", "", "??"])
    got = [r[0] for r in orders.select(prefix_rules(F.col("v"), ORDER_STATUS_RULES, "INCONNU")).collect()]
    assert got == ["VALIDEE", "LIVREE", "LIVREE", "ANNULEE", "INCONNU", "INCONNU", "INCONNU"]


def test_match_key_and_bank_label(spark):
    df = one_col(spark, ["Lefèvre Sarl", "VIR  ÉPICERIE T", "PRLV CAVE NÉLAUX", "VIREMENT X"])
    got = [tuple(r) for r in df.select(match_key(F.col("v")), normalize_bank_label(F.col("v"))).collect()]
    assert got[0][0] == "LEFVRESARL"
    assert got[1][1] == "PICERIET"
    assert got[2][1] == "CAVENLAUX"
    assert got[3][1] == "VIREMENTX"


def test_trigram_similarity_known_pairs(spark):
    df = spark.createDataFrame(
        [("Legendre SARL", "Lefèvre Sarl"), ("Lesage S.A.R.L.", "Lefèvre Sarl"), ("abc", ""), ("", "")],
        "a string, b string",
    )
    # Names are compared through their match keys, which delete accented letters.
    got = [r[0] for r in df.select(similarity(match_key(F.col("a")), match_key(F.col("b")))).collect()]
    assert abs(got[0] - 7 / 17) < 1e-12
    assert abs(got[1] - 6 / 15) < 1e-12
    assert got[2] == 0.0 and got[3] == 0.0


def test_cp1252_decoding(spark):
    # Bytes made up for the test: the euro sign and the oe ligature in Windows-1252.
    df = spark.createDataFrame([(bytearray(b"\x80 \x9c caf\xe9"),)], "b binary")
    assert df.select(decode_cp1252(F.col("b"))).first()[0] == "€ œ café"


def test_sanitize_name():
    assert sanitize_name("Date operation") == "Date_operation"
    assert sanitize_name("Remise (%)") == "Remise"
    assert sanitize_name("_id") == "id"
    assert sanitize_name("%%") == "col"


def test_ticket_delay_whole_days(spark):
    from comptoir.plans.support import build_ticket_fact

    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 23), dt.datetime(2026, 1, 3, 1)), (dt.datetime(2026, 1, 1), None)],
        "date_creation timestamp_ntz, date_derniere_maj timestamp_ntz",
    ).withColumn("sujet", F.lit("x"))
    assert [r[0] for r in build_ticket_fact(df).select("delai_resolution_jours").collect()] == [1, None]
