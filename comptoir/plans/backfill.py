"""Build the stored warehouse from arrivals, one delivery after another.

A delivery holds only what has newly arrived.  Everything else comes from the
tables that earlier deliveries left in the store, so the source may forget what
it sent, and a delivery that comes again changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators.commits import TableSet
from comptoir.plans.finance import Finance
from comptoir.plans.marketing import WEB_FACT_COLUMNS, Marketing, split_late_events
from comptoir.plans.sales import Sales, load_customer_history, load_sales_fact, month_of, type_orders
from comptoir.session import new_store
from comptoir.tables import Tables

# The column that tells when a row or file arrived.
ARRIVAL = {"ventes_clients": "_ingested_at", "ventes_commandes": "_ingested_at", "fichiers_entrants": "recu_le"}
BANK_LINE = ["date_operation", "libelle", "montant_eur"]


def arrival_months(tables: Tables) -> list[str]:
    """Months (``yyyy-MM``) in which anything arrived, in order."""
    parts = [tables[name].select(month_of(F.col(when)).alias("mois")).distinct() for name, when in ARRIVAL.items()]
    return sorted(r["mois"] for r in parts[0].union(parts[1]).union(parts[2]).distinct().collect() if r["mois"])


def arrived_in(tables: Tables, month: str) -> Tables:
    """The same tables, holding of each feed only what arrived in ``month``."""
    year, number = map(int, month.split("-"))
    start, end = date(year, number, 1), date(year + number // 12, number % 12 + 1, 1)
    out = Tables(tables.spark, tables.base)
    for name in ("ventes_remises", "marketing_contacts"):
        out.put(name, tables[name])
    for name, when in ARRIVAL.items():
        inside = (F.col(when) >= F.lit(start).cast("timestamp")) & (F.col(when) < F.lit(end).cast("timestamp"))
        out.put(name, tables[name].where(inside))
    return out


def load_customers(arrived: Tables, store: str) -> DataFrame:
    """Add new exports to the customer history; returns the customer dimension.

    The dimension follows the latest export and is built again only for a
    newer one.  Before the first export it is empty.
    """
    exports = arrived["ventes_clients"]
    load_customer_history(TableSet(arrived.spark, f"{store}/customer_history"), exports)
    tables = TableSet(arrived.spark, f"{store}/customer_dimension")
    latest, stored = exports.agg(F.max("_source_file")).first()[0], tables.note("export")
    if not tables.commits() or (latest is not None and (stored is None or latest > stored)):
        with tables.load() as load:
            load.note("export", latest)
            load.replace("rows", Sales(arrived).customer_dimension)
    return tables.read("rows")


def load_files(arrived: Tables, store: str) -> None:
    """Add the invoices, bank lines and web events of files not loaded before.

    The paths of loaded files are stored in the same commit as their rows.  A
    bank line that an earlier file brought is left out.  Events that are not
    later than all stored ones go to the table ``late_events``.
    """
    tables = TableSet(arrived.spark, f"{store}/files")
    files, loaded = arrived["fichiers_entrants"], tables.read("loaded")
    if loaded is not None:
        files = files.join(loaded.select("path"), "path", "left_anti")
        if files.isEmpty():
            return
    new = Tables(arrived.spark, arrived.base)
    new.put("fichiers_entrants", files)
    new.put("marketing_contacts", arrived["marketing_contacts"])
    finance, lines = Finance(new), Finance(new).stg_bank_lines
    known, events = tables.read("stg_bank_lines"), tables.read("web_events_fact")
    if known is not None:
        k = known.select(*[F.col(c).alias(f"known_{c}") for c in BANK_LINE])
        same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in BANK_LINE]
        lines = lines.join(k, same[0] & same[1] & same[2], "left_anti")
    newest = None if events is None else events.select(F.max("horodatage")).scalar()
    kept, late = split_late_events(Marketing(new).stg_web_events, newest)
    with tables.load() as load:
        load.add("stg_invoices", finance.stg_invoices)
        load.add("stg_bank_lines", lines)
        load.add("web_events_fact", kept.select(*WEB_FACT_COLUMNS))
        load.add("late_events", late.select(*WEB_FACT_COLUMNS, "_source_file"))
        load.add("loaded", files.select("path", "recu_le"))


def load_delivery(arrived: Tables, store: str) -> None:
    """Bring all stored tables up to date with one delivery.

    Deliveries must come in the order of their arrival times.  Each table is
    safe to load again, so a delivery that stopped half-way is simply repeated.
    Files and orders don't need each other and load at the same time.
    """
    with ThreadPoolExecutor(1) as beside:
        files = beside.submit(load_files, arrived, store)
        dimension = load_customers(arrived, store)
        load_sales_fact(TableSet(arrived.spark, f"{store}/sales_fact"), type_orders(arrived["ventes_commandes"]), dimension)
        files.result()


def stored_tables(spark: SparkSession, store: str) -> dict[str, DataFrame | None]:
    """The five tables that deliveries build, by name; None before the first."""
    files, history = TableSet(spark, f"{store}/files"), TableSet(spark, f"{store}/customer_history")
    closed, current = history.read("closed"), history.read("open")
    return {
        "sales_fact": TableSet(spark, f"{store}/sales_fact").read("sales_fact"),
        "customer_history": current if closed is None else closed.unionByName(current),
        **{name: files.read(name) for name in ("stg_invoices", "stg_bank_lines", "web_events_fact")},
    }


def backfill(tables: Tables, store: str, deliveries: int = 2) -> DataFrame:
    """Load every month of arrivals into ``store``; report each table after each.

    A month is delivered ``deliveries`` times, as sources do that send again
    when in doubt.  Per month and table the report gives the rows now stored
    (``lignes``), those that the month added (``lignes_ajoutees``) and those
    of earlier months that it replaced (``lignes_retirees``), which happens to
    orders that come again with a new status.
    """
    report, before = [], {}
    for month in arrival_months(tables):
        arrived = arrived_in(tables, month)
        for _ in range(deliveries):
            load_delivery(arrived, store)
        for name, rows in stored_tables(tables.spark, store).items():
            now, earlier = rows.count(), before.get(name, 0)
            added = rows.where(month_of(F.col("_ingested_at")) == month).count() if name == "sales_fact" else now - earlier
            report.append((month, name, now, added, earlier + added - now))
            before[name] = now
    columns = "mois string, nom_table string, lignes bigint, lignes_ajoutees bigint, lignes_retirees bigint"
    return tables.spark.createDataFrame(report, columns)


def warehouse_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Size and changes of the stored tables, month by month of arrivals."""
    return backfill(Tables(spark, base), new_store(spark, "backfill"))
