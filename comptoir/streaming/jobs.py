"""The four arrival-driven jobs: invoices, change feed, web events, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.parsing import RATE
from comptoir.operators.commits import TableSet
from comptoir.operators.loads import keep
from comptoir.plans.finance import (
    apply_supplier_changes,
    current_suppliers,
    normalized_changes,
    stage_invoices,
)
from comptoir.plans.marketing import WEB_FACT_COLUMNS, split_late_events, stage_web_events
from comptoir.session import new_store
from comptoir.sources.api_pages import assemble_pages, parse_pages
from comptoir.sources.invoices import scan_invoice_text, scan_invoice_xml
from comptoir.streaming.common import matching, read_batches, run_until_caught_up, table_stream, write_batch


def _split(path: str) -> tuple[str, str]:
    folder, _, name = path.rstrip("/").rpartition("/")
    return folder, name


# ---- invoices ---------------------------------------------------------------

def ingest_invoices(spark: SparkSession, landing: str, glob: str, store: str, max_files: int | None = None) -> DataFrame:
    """Land invoice files of both channels as they arrive; returns the table.

    Each micro-batch parses its XML and text files and appends the typed
    invoices.  The files landed are listed in the same commit, so a file that
    is delivered again, in whatever input file, adds no row.
    """
    tables = TableSet(spark, store)

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.note("batch", -1):
            return
        new = batch.dropDuplicates(["path"])
        if (landed := tables.read("files")) is not None:
            new = new.join(landed.select("path"), "path", "left_anti")
        new = keep(new, "invoice-files")
        xml = scan_invoice_xml(new.where(F.col("flux") == "facturx"))
        txt = scan_invoice_text(new.where(F.col("flux") == "factures_scan"))
        with tables.load() as load:
            load.note("batch", batch_id)
            if not new.isEmpty():
                load.add("invoices", stage_invoices(xml, txt))
                load.add("files", new.select("path", "recu_le"))

    stream = table_stream(spark, landing, glob, max_files).where(F.col("flux").isin("facturx", "factures_scan"))
    run_until_caught_up(stream, process, f"{store}/_checkpoint")
    return tables.read("invoices", _invoice_schema(spark))


def _invoice_schema(spark: SparkSession):
    empty = spark.createDataFrame([], "path string, flux string, recu_le timestamp, taille bigint, contenu binary")
    return stage_invoices(scan_invoice_xml(empty), scan_invoice_text(empty)).schema


# ---- change feed --------------------------------------------------------------

def apply_change_stream(spark: SparkSession, landing: str, glob: str, store: str, max_files: int | None = None, buckets: int = 64) -> DataFrame:
    """Keep the current supplier table up to date from the change feed.

    The state table holds the winning change per supplier, delete markers
    and positions included, so replayed or re-delivered older changes never
    overwrite newer ones.  It is stored in ``buckets`` of suppliers, and a
    batch writes only those it has changes for, together with its position.
    """
    tables = TableSet(spark, store)
    bucket = F.expr(f"cast(pmod(xxhash64(FournisseurID), {buckets}) as string)")

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.note("batch", -1):
            return
        changes = normalized_changes(batch)
        touched = [r["b"] for r in changes.select(bucket.alias("b")).distinct().collect()]
        old = tables.read("state", parts=touched)
        top = changes.agg(F.max("cdc_lsn")).first()[0]
        with tables.load() as load:
            load.note("batch", batch_id)
            load.note("cdc_lsn", max(filter(None, (top, tables.note("cdc_lsn"))), default=None))
            if touched:
                load.replace("state", apply_supplier_changes(changes if old is None else old.unionByName(changes)), bucket, touched)

    run_until_caught_up(table_stream(spark, landing, glob, max_files), process, f"{store}/_checkpoint")
    empty = apply_supplier_changes(normalized_changes(spark.read.parquet(matching(landing, glob)))).schema
    return current_suppliers(tables.read("state", empty))


# ---- web events ----------------------------------------------------------------

def ingest_web_events(
    spark: SparkSession,
    landing: str,
    glob: str,
    contacts: DataFrame,
    store: str,
    max_files: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Clean and append web events as files arrive; late events go aside.

    Within a batch, files apply in (arrival, path) order; across batches the
    stored maximum carries over.  Each batch stores its own maximum, and a
    batch reads only those of earlier ones, so a batch replayed after a crash
    gives the same rows again.  Returns ``(fact, late)``.
    """
    fact_path, late_path, newest_path = f"{store}/fact", f"{store}/late", f"{store}/newest"

    def process(batch: DataFrame, batch_id: int) -> None:
        events = stage_web_events(batch.where(F.col("flux") == "evenements_web"), contacts)
        newest = read_batches(spark, newest_path, "horodatage timestamp, lot bigint").where(F.col("lot") < batch_id)
        floor = F.lit(newest.agg(F.max("horodatage").cast("string")).first()[0]).cast("timestamp")
        kept, late = split_late_events(events, floor)
        write_batch(kept.select(*WEB_FACT_COLUMNS), fact_path, batch_id)
        write_batch(late.select(*WEB_FACT_COLUMNS, "_source_file"), late_path, batch_id)
        written = spark.read.parquet(f"{fact_path}/batch={batch_id}")
        write_batch(written.agg(F.max("horodatage").cast("timestamp").alias("horodatage"), F.lit(batch_id).cast("bigint").alias("lot")), newest_path, batch_id)

    stream = table_stream(spark, landing, glob, max_files).where(F.col("flux") == "evenements_web")
    run_until_caught_up(stream, process, f"{store}/_checkpoint")
    schema = _web_schema(spark, contacts)
    late_schema = _web_schema(spark, contacts).add("_source_file", "string")
    return read_batches(spark, fact_path, schema), read_batches(spark, late_path, late_schema)


def _web_schema(spark: SparkSession, contacts: DataFrame):
    empty = spark.createDataFrame([], "path string, flux string, recu_le timestamp, taille bigint, contenu binary")
    return stage_web_events(empty, contacts).select(*WEB_FACT_COLUMNS).schema


# ---- vendor statistics ------------------------------------------------------------

STATS_COLUMNS = ["campagne_id", "nom", "envoyes", "ouverts", "clics", "desabonnements", "taux_ouverture", "taux_clic"]


def latest_stats_per_campaign(rows: DataFrame) -> DataFrame:
    """Per campaign, its row in the complete fetch of latest arrival."""
    best = F.max_by(F.struct("lot", "recu_le", *STATS_COLUMNS), F.struct("recu_le", "lot"))
    return rows.groupBy("campagne_id").agg(best.alias("w")).select("w.*")


def refresh_stats(spark: SparkSession, landing: str, glob: str, store: str, max_files: int | None = None) -> DataFrame:
    """Replace stored campaign statistics whenever a fetch completes.

    A page is parsed once, on arrival.  Pages of fetches that still lack some
    wait in the table ``waiting``; a complete fetch is listed in ``complete``
    and changes the statistics of its campaigns, unless newer ones are stored.
    So an incomplete or empty fetch changes nothing.
    """
    tables = TableSet(spark, store)

    def typed(rows: DataFrame) -> DataFrame:
        rates = {c: F.col(c).try_cast(RATE) for c in ("taux_ouverture", "taux_clic")}
        return rows.withColumns(rates).select("lot", "recu_le", *STATS_COLUMNS)

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.note("batch", -1):
            return
        pages = parse_pages(batch)
        if (waiting := tables.read("waiting")) is not None:
            pages = pages.unionByName(waiting)
        if (complete := tables.read("complete")) is not None:
            pages = pages.join(complete, "lot", "left_anti")
        pages = keep(pages, "stats-pages")
        rows, status = assemble_pages(pages)
        done = status.where("complet").select("lot")
        fresh, stored = typed(rows), tables.read("stats")
        with tables.load() as load:
            load.note("batch", batch_id)
            load.replace("waiting", pages.join(done, "lot", "left_anti"))
            if not done.isEmpty():
                load.add("complete", done)
                load.replace("stats", latest_stats_per_campaign(fresh if stored is None else fresh.unionByName(stored)))

    stream = table_stream(spark, landing, glob, max_files).where(F.col("flux") == "stats_saas")
    run_until_caught_up(stream, process, f"{store}/_checkpoint")
    files = spark.createDataFrame([], "path string, flux string, recu_le timestamp, taille bigint, contenu binary")
    return tables.read("stats", typed(assemble_pages(parse_pages(files))[0]).schema).select(*STATS_COLUMNS)


# ---- registered queries ---------------------------------------------------------------

def stream_invoice_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Invoices landed by the streaming job over the landed-files table."""
    folder = base.rstrip("/")
    return ingest_invoices(spark, folder, "fichiers_entrants.parquet", new_store(spark, "stream_invoices"))


def stream_cdc_apply(spark: SparkSession, base: str) -> DataFrame:
    """Current suppliers maintained by the streaming change-feed job."""
    return apply_change_stream(spark, base.rstrip("/"), "fournisseurs_cdc.parquet", new_store(spark, "stream_cdc"))


def stream_web_events(spark: SparkSession, base: str) -> DataFrame:
    """Web events fact maintained by the streaming job."""
    contacts = spark.read.parquet(f"{base.rstrip('/')}/marketing_contacts.parquet")
    fact, _ = ingest_web_events(spark, base.rstrip("/"), "fichiers_entrants.parquet", contacts, new_store(spark, "stream_web"))
    return fact


def stream_stats_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Vendor statistics refreshed by the streaming job."""
    return refresh_stats(spark, base.rstrip("/"), "fichiers_entrants.parquet", new_store(spark, "stream_stats"))
