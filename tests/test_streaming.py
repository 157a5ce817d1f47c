"""Streams over landed files equal the batch models across stops and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from comptoir.plans.finance import Finance
from comptoir.plans.marketing import Marketing
from comptoir.streaming import jobs
from comptoir.streaming.jobs import apply_change_stream, ingest_invoices, ingest_web_events, refresh_stats
from comptoir.tables import Tables
from tests.compare import normalized


def _land_in_parts(spark, df, order_cols, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in arrival order; returns their names."""
    rows = df.orderBy(*order_cols).collect()
    size = max(1, -(-len(rows) // parts))
    names = []
    for i in range(0, len(rows), size):
        name = f"part-{i // size:04d}.parquet"
        spark.createDataFrame(rows[i:i + size], df.schema).coalesce(1).write.parquet(f"{folder}/_w{i}")
        src = [f for f in os.listdir(f"{folder}/_w{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/_w{i}/{src}", f"{folder}/{name}")
        names.append(name)
    return names


def test_web_event_stream_equals_batch_across_restart(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    files = t.landed("evenements_web")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land_in_parts(spark, files, ["recu_le", "path"], landing, 3)
    store = f"{scratch}/store"
    contacts = t["marketing_contacts"]
    ingest_web_events(spark, landing, "part-*.parquet", contacts, store, max_files=1)
    # A restart over the same checkpoint processes nothing twice.
    fact, late = ingest_web_events(spark, landing, "part-*.parquet", contacts, store, max_files=1)
    expected = Marketing(t).web_events_fact()
    assert normalized(map(tuple, fact.collect())) == normalized(map(tuple, expected.collect()))
    assert fact.count() + late.count() == Marketing(t).stg_web_events.count()


def test_web_event_batch_replayed_after_a_crash(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    os.makedirs(landing)
    _land_in_parts(spark, t.landed("evenements_web"), ["recu_le", "path"], landing, 3)
    run = lambda: [normalized(map(tuple, x.collect())) for x in ingest_web_events(spark, landing, "part-*.parquet", t["marketing_contacts"], store, max_files=1)]
    before = run()
    # Without its commit, the last batch counts as cut off after its writes.
    commits = f"{store}/_checkpoint/commits"
    last = max(int(x) for x in os.listdir(commits) if x.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    assert run() == before
    assert before[0]


def test_invoice_stream_equals_batch(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land_in_parts(spark, t["fichiers_entrants"], ["recu_le", "path"], landing, 4)
    store = f"{scratch}/store"
    ingest_invoices(spark, landing, "part-*.parquet", store, max_files=2)
    got = ingest_invoices(spark, landing, "part-*.parquet", store, max_files=2)
    expected = Finance(t).stg_invoices
    assert normalized(map(tuple, got.collect())) == normalized(map(tuple, expected.collect()))


def test_invoice_files_delivered_again_add_no_row(spark, data_dir, scratch):
    files = Tables(spark, f"{data_dir}/sf0.001")["fichiers_entrants"].where("flux in ('facturx', 'factures_scan')")
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    files.coalesce(1).write.parquet(landing)
    run = lambda: normalized(map(tuple, ingest_invoices(spark, landing, "part-*.parquet", store).collect()))
    once = run()
    # The same files come in two further parts, with one file twice in a part.
    files.union(files.limit(1)).repartition(2).write.mode("append").parquet(landing)
    assert run() == once and once


def test_change_stream_equals_batch_with_replay(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    feed = t["fournisseurs_cdc"]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    names = _land_in_parts(spark, feed, ["cdc_lsn", "cdc_seqval"], landing, 3)
    # Re-deliver the first part under a new name after the others.
    spark.read.parquet(f"{landing}/{names[0]}").coalesce(1).write.parquet(f"{scratch}/again")
    got = apply_change_stream(spark, landing, "part-*.parquet", f"{scratch}/store", max_files=1)
    src = [f for f in os.listdir(f"{scratch}/again") if f.endswith(".parquet")][0]
    os.rename(f"{scratch}/again/{src}", f"{landing}/part-9999.parquet")
    got = apply_change_stream(spark, landing, "part-*.parquet", f"{scratch}/store", max_files=1)
    expected = Finance(t).supplier_cdc_apply
    assert normalized(map(tuple, got.collect())) == normalized(map(tuple, expected.collect()))


def test_stats_stream_keeps_complete_fetches(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land_in_parts(spark, t.landed("stats_saas"), ["recu_le", "path"], landing, 2)
    got = refresh_stats(spark, landing, "part-*.parquet", f"{scratch}/store", max_files=1)
    vendor = Marketing(t).vendor_campaign_stats
    assert {r.campagne_id for r in got.collect()} == {r.campagne_id for r in vendor.collect()}
    assert got.where(F.col("campagne_id").isNull()).count() == 0


# Made up for the tests: one file of each feed that the streams read.
LANDED = {
    "stats_saas": ("saas/lot_00/page_0001.json", '{"page": 1, "a_page_suivante": false, "resultats": [{"campagne_id": 7, "nom": "Promo", "envoyes": 9}]}'),
    "evenements_web": ("web/a.json", '[{"session_id": 1, "contact_id": 3, "type": "click", "horodatage": "2026-01-02T20:59:01", "contexte": {"page": "/"}}]'),
    "facturx": ("factures/a.xml", "<Invoices><Invoice><InvoiceNumber>F1</InvoiceNumber><IssueDate>2026-01-01</IssueDate></Invoice></Invoices>"),
}


def _in_part_files(spark, scratch):
    """Tables that are each stored as a folder of two part files."""
    now = dt.datetime(2026, 4, 1)
    files = [(path, flux, now, len(text), text.encode()) for flux, (path, text) in LANDED.items()]
    changes = [("01", "01", 2, 1, "A", None, None), ("02", "01", 2, 2, "B", None, None), ("03", "01", 1, 2, "B", None, None)]
    for name, rows, schema in (
        ("fichiers_entrants", files, "path string, flux string, recu_le timestamp, taille bigint, contenu binary"),
        ("fournisseurs_cdc", changes, "cdc_lsn string, cdc_seqval string, cdc_operation int, FournisseurID bigint, RaisonSociale string, SIREN string, IBAN string"),
        ("marketing_contacts", [(3, "a@example.com", "A", "B", now.date())], "id bigint, email string, prenom string, nom string, date_creation date"),
    ):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{scratch}/{name}.parquet")


def test_change_stream_reads_a_table_of_part_files(spark, scratch):
    _in_part_files(spark, scratch)
    assert [(r.FournisseurID, r.RaisonSociale) for r in jobs.stream_cdc_apply(spark, scratch).collect()] == [(1, "A")]


def test_stats_stream_reads_a_table_of_part_files(spark, scratch):
    _in_part_files(spark, scratch)
    assert [(r.campagne_id, r.envoyes) for r in jobs.stream_stats_refresh(spark, scratch).collect()] == [(7, 9)]


def test_web_event_stream_reads_a_table_of_part_files(spark, scratch):
    _in_part_files(spark, scratch)
    assert [(r.session_id, r.contact_connu) for r in jobs.stream_web_events(spark, scratch).collect()] == [(1, True)]


def test_invoice_stream_reads_a_table_of_part_files(spark, scratch):
    _in_part_files(spark, scratch)
    assert [r.numero_facture for r in jobs.stream_invoice_ingest(spark, scratch).collect()] == ["F1"]
