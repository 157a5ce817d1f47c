"""Row-multiset comparison of a Spark result with an embedded-SQL result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, decimal.Decimal):
        return ("n", f"{v:.6f}")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", f"{round(v, 9):.9f}")
    if isinstance(v, int):
        return ("n", f"{decimal.Decimal(v):.6f}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def normalized(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(base: str, sql: str, tables):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


RAW_TABLES = [
    "ventes_clients", "ventes_commandes", "ventes_remises", "fournisseurs_cdc", "finance_ecritures",
    "fichiers_entrants", "marketing_contacts", "marketing_campagnes", "marketing_envois",
    "support_tickets", "stock_articles", "stock_mouvements",
]


def assert_same(spark_df, base: str, sql: str) -> None:
    cols, expected = duck_rows(base, sql, RAW_TABLES)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalized(got), normalized(expected)
    if a != b:
        missing = [r for r in b if r not in a][:5]
        extra = [r for r in a if r not in b][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; extra {extra}; missing {missing}")
