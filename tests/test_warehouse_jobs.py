"""Jobs that join domains or run as a whole, on hand-written rows and small tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

from comptoir.operators.components import connected_components
from comptoir.operators.export import count_contacts
from comptoir.operators.loads import StoredTable
from comptoir.plans.analysis import Warehouse, refresh_warehouse
from comptoir.plans.finance import ZERO_LSN, load_supplier_feed, match_bank_lines
from comptoir.plans.marketing import Marketing, deliver_segment, erase_subject, run_erasures
from comptoir.plans.sales import firms_of_codes
from comptoir.tables import Tables


def test_components_equal_a_plain_search(spark):
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)] + [(7, 7)]
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {x: r for x, r in root.items() if x != r}


def test_bank_label_names_one_supplier_or_none(spark):
    lines = spark.createDataFrame(
        [("a", "DUPONTM"), ("b", "DUPONT"), ("c", "LEFVRE"), ("d", ""), ("e", None), ("f", "DUPONTMARTINETFILS")],
        "libelle string, libelle_normalise string",
    ).selectExpr("date'2026-01-01' date_operation", "libelle", "libelle_normalise", "1.00BD montant_eur", "'EUR' devise")
    suppliers = spark.createDataFrame(
        [(1, "Dupont-Martin"), (2, "Dupont & Fils"), (3, "Lefèvre"), (4, None), (5, "é")], "fournisseur_id long, raison_sociale string"
    )
    found = {r.libelle: (r.nb_fournisseurs, r.fournisseur_id, r.raison_sociale) for r in match_bank_lines(lines, suppliers).collect()}
    none = (0, None, None)
    assert found == {"a": (1, 1, "Dupont-Martin"), "b": (2, None, None), "c": (1, 3, "Lefèvre"), "d": none, "e": none, "f": none}


def test_codes_tied_by_a_chain_are_one_firm(spark):
    rows = [
        ("C3", "ACME", "Lyon"), ("C2", "ACME", "Lyon"),
        ("C2", "ACMESARL", "Lyon"), ("C1", "ACMESARL", "Lyon"),
        ("C4", "ACME", "Nice"), ("C5", None, "Nice"), ("C6", None, "Nice"),
    ]
    firms = firms_of_codes(spark.createDataFrame(rows, "clicod string, clinom_normalise string, clivil string"))
    assert dict(map(tuple, firms.collect())) == {"C1": "C1", "C2": "C1", "C3": "C1", "C4": "C4", "C5": "C5", "C6": "C5"}


def test_delivery_reports_sizes_and_fails_on_a_loss(spark, scratch):
    segment = spark.range(25).select(F.lit("s").alias("segment"), F.col("id").alias("contact_id"))
    assert tuple(deliver_segment(segment, f"{scratch}/a", batch_size=4).first())[1:] == (25, 25, True)
    assert StoredTable(spark, f"{scratch}/a/answers").read().agg(F.max("taille")).first()[0] <= 4
    assert tuple(deliver_segment(segment.limit(0), f"{scratch}/b").first())[1:] == (0, 0, True)
    with pytest.raises(ValueError):
        deliver_segment(segment, f"{scratch}/c", send=lambda body: count_contacts(body) - 1)


def test_erasures_hold_after_a_reload(spark, scratch):
    # Made-up people.
    contacts = spark.createDataFrame(
        [(1, "Ann@x.test", "Ann", "A"), (2, "ann@x.test", "Ann", "B"), (3, " bob@x.test", "Bob", "C"), (4, None, "D", "D")],
        "id long, email string, prenom string, nom string",
    ).withColumn("date_creation", F.lit("2026-01-01").cast("date"))
    requests = spark.createDataFrame([("ann@x.test",), ("bob@x.test",)], "email string")
    report = {tuple(r) for r in run_erasures(spark, contacts, requests, scratch).collect()}
    assert report == {("ann@x.test", 2, "ok", 0), ("bob@x.test", 0, "echec", 0)}
    history = StoredTable(spark, f"{scratch}/contact_history").read()
    assert history.count() == 4
    assert {r.id for r in history.where("nom = 'ANONYMISE'").collect()} == {1, 2}


def test_supplier_loads_resume_from_the_cursor(spark, scratch):
    rows = [(ZERO_LSN, "0", 2, 1, "A"), (ZERO_LSN, "0", 2, 2, "B"), ("0" * 19 + "A", "1", 3, 1, "A"), ("0" * 19 + "A", "2", 4, 1, "A2"), ("0" * 19 + "b", "1", 1, 2, "B")]
    feed = spark.createDataFrame(rows, "cdc_lsn string, cdc_seqval string, cdc_operation int, FournisseurID long, RaisonSociale string")
    feed = feed.withColumns({"SIREN": F.lit("1"), "IBAN": F.lit("I")})
    for seen in (feed.where(F.col("cdc_lsn") == ZERO_LSN), feed, feed):
        load_supplier_feed(spark, scratch, seen)
    top = "0" * 19 + "b"
    log = sorted(map(tuple, StoredTable(spark, f"{scratch}/loads").read().collect()))
    assert log == [(1, None, 2, ZERO_LSN, 2), (2, ZERO_LSN, 2, top, 1), (3, top, 0, top, 1)]
    assert {r["_chargement"] for r in StoredTable(spark, f"{scratch}/state").read().collect()} == {2}


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.001"))


def test_campaign_traffic_equals_a_plain_count(small):
    marketing = Marketing(small)
    events = {tuple(r)[:9] for r in marketing.stg_web_events.select(
        "utm_campaign", "session_id", "contact_id", "type_evenement", "horodatage", "utm_source_normalise", "utm_medium_normalise", "page", "contact_connu"
    ).collect()}
    sends = {(r.campagne_id, r.contact_id) for r in marketing.send_fact.collect()}
    expected = set()
    for c in small["marketing_campagnes"].collect():
        mine = [e for e in events if e[0] is not None and e[0] == c.utm_campaign]
        people = {e[2] for e in mine} - {None}
        expected.add((c.id, c.nom, len(mine), len({e[1] for e in mine} - {None}), len(people),
                      sum(e[3] == "form_submit" for e in mine), sum((c.id, p) in sends for p in people)))
    assert {tuple(r) for r in marketing.campaign_web_traffic().collect()} == expected


def test_ticket_orders_equal_a_plain_lookup(small):
    warehouse = Warehouse(small)
    orders = {}
    for r in warehouse.sales.sales_fact.collect():
        orders.setdefault(r.cmdnum, []).append(r)
    expected = set()
    for t in warehouse.support.ticket_fact.where("numero_commande is not null").collect():
        lines = orders.get(t.numero_commande, [])
        nets = [r.montant_net_eur for r in lines if r.montant_net_eur is not None]
        first = min((r.date_commande for r in lines if r.date_commande), default=None)
        days = (t.date_creation.date() - first).days if first and t.date_creation else None
        expected.add((t.ticket_id, t.numero_commande, t.categorie, t.statut, bool(lines), len(lines), sum(nets) if nets else None, days))
    assert {tuple(r) for r in warehouse.ticket_order_link().collect()} == expected


def test_merged_sales_count_every_known_code_once(small):
    sales = Warehouse(small).sales
    known = sales.sales_fact.where("statut <> 'ANNULEE'").join(sales.stg_customers.select("clicod").distinct(), "clicod", "left_semi")
    want = known.agg(F.count(F.lit(1)), F.sum("montant_ht_eur"), F.sum("montant_net_eur")).first()
    got = sales.merged_customer_sales().agg(F.sum("nb_lignes"), F.sum("ca_ht"), F.sum("ca_net")).first()
    assert tuple(got) == tuple(want)


def test_refreshing_again_changes_nothing(spark, small, scratch):
    sizes = [dict(map(tuple, refresh_warehouse(Warehouse(small), scratch).collect())) for _ in range(2)]
    direct = {name: df.count() for name, df in Warehouse(small).governed_marts().items()}
    assert sizes[0] == sizes[1] == direct
    assert StoredTable(spark, f"{scratch}/failed_tests").exists()


def test_erased_people_stay_erased_after_a_refresh(spark, small, scratch):
    refresh_warehouse(Warehouse(small), scratch)
    someone = small["marketing_contacts"].where("email is not null").orderBy("id").first()
    erase_subject(spark, small["marketing_contacts"], spark.createDataFrame([(someone.email.upper(),)], "email string"), store=scratch)
    again = Warehouse(Tables(spark, small.base))
    refresh_warehouse(again, scratch, "2026-10-01 00:00:00")
    history = StoredTable(spark, f"{scratch}/contact_history").read().where(F.col("id") == someone.id)
    mart = StoredTable(spark, f"{scratch}/stg_contacts").read().where(F.col("contact_id") == someone.id)
    for rows in (history.collect(), mart.collect()):
        assert {r.nom for r in rows} == {"ANONYMISE"}
