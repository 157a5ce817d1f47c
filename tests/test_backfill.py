"""A warehouse built from monthly deliveries equals one built at once."""

from collections import Counter

from pyspark.sql import functions as F

from comptoir.plans.backfill import ARRIVAL, arrival_months, arrived_in, backfill, load_delivery, stored_tables
from comptoir.plans.finance import Finance
from comptoir.plans.marketing import WEB_FACT_COLUMNS, Marketing
from comptoir.plans.sales import Sales, customer_versions, month_of
from comptoir.tables import Tables

# What other tables say about an order may stay as it was at its first load.
LOOKED_UP = ("client_connu", "remise_pct", "montant_net_eur")


def _rows(df, leave_out=()):
    columns = sorted(set(df.columns) - set(leave_out))
    return Counter(map(tuple, df.select(*columns).collect()))


def _at_once(tables):
    sales, finance = Sales(tables), Finance(tables)
    return {
        "sales_fact": sales.sales_fact,
        "customer_history": customer_versions(tables["ventes_clients"]),
        "stg_invoices": finance.stg_invoices,
        "stg_bank_lines": finance.stg_bank_lines,
        "web_events_fact": Marketing(tables).web_events_fact().select(*WEB_FACT_COLUMNS),
    }


def test_monthly_deliveries_equal_one_load(spark, data_dir, scratch):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    # Four months are enough: two of them bring a customer export.
    for name, when in ARRIVAL.items():
        tables.put(name, tables[name].where(month_of(F.col(when)).isin("2026-02", "2026-03", "2026-08", "2026-09")))
    report = {(r.mois, r.nom_table): r for r in backfill(tables, scratch).collect()}
    stored, months = stored_tables(spark, scratch), arrival_months(tables)
    assert len(report) == 5 * len(months)
    for name, expected in _at_once(tables).items():
        assert _rows(stored[name], LOOKED_UP) == _rows(expected, LOOKED_UP), name
        before = 0
        for month in months:
            r = report[month, name]
            assert r.lignes == before + r.lignes_ajoutees - r.lignes_retirees
            assert min(r.lignes_ajoutees, r.lignes_retirees) >= 0
            before = r.lignes
        assert before == stored[name].count()
    assert sum(r.lignes_retirees for r in report.values()) == sum(r.lignes_retirees for (_, n), r in report.items() if n == "sales_fact") > 0


def test_repeated_and_empty_deliveries_change_nothing(spark, data_dir, scratch):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    march, none = arrived_in(tables, "2026-03"), arrived_in(tables, "1999-12")
    assert none["ventes_commandes"].isEmpty()
    load_delivery(none, scratch)
    assert all(df.isEmpty() for df in stored_tables(spark, scratch).values())
    load_delivery(march, scratch)
    first = {name: _rows(df) for name, df in stored_tables(spark, scratch).items()}
    assert all(first.values())
    for again in (march, none):
        load_delivery(again, scratch)
        assert {name: _rows(df) for name, df in stored_tables(spark, scratch).items()} == first


def test_december_ends_with_the_year(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    times = [f"{day} 23:59:59" for day in ("2025-11-30", "2025-12-01", "2025-12-31", "2026-01-01")]
    tables.put("fichiers_entrants", spark.createDataFrame([(t,) for t in times], "t string").select(F.to_timestamp("t").alias("recu_le")))
    assert arrived_in(tables, "2025-12")["fichiers_entrants"].count() == 2
