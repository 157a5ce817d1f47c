"""Measures, checks and loads on a few hand-written rows, with literal results.

All rows are made up for the tests.  Models take their inputs from the frames
set on them, so each test states everything that its result depends on.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from comptoir.operators.loads import StoredTable, enforce_contract, land_raw, refuse_schema_change, require_rows
from comptoir.operators.quality import duplicate_values, freshness
from comptoir.plans.analysis import Warehouse
from comptoir.plans.finance import LEDGER_FACT_CONTRACT, Finance, land_bank_rows, load_ledger_fact
from comptoir.plans.marketing import Marketing, erase_subject, export_segment, load_contact_history, load_vendor_stats, suppression_list
from comptoir.plans.sales import Sales, land_order_files, run_daily_order_load
from comptoir.sources.calendar import calendar_dimension
from comptoir.sources.csv_files import scan_delimited
from comptoir.tables import Tables


class Raw(dict):
    """Raw tables given as frames."""

    def landed(self, flux):
        return self["fichiers_entrants"].where(f"flux = '{flux}'")


def table(spark, columns, *rows):
    names = ", ".join(c.split()[0] for c in columns.split(", "))
    casts = ", ".join("CAST({0} AS {1}) AS {0}".format(*c.split()) for c in columns.split(", "))
    return spark.sql(f"SELECT {casts} FROM VALUES {', '.join(rows)} AS t({names})")


def files(spark, *landed):
    rows = [(path, flux, when, len(body), bytearray(body)) for path, flux, when, body in landed]
    return spark.createDataFrame(rows, "path string, flux string, recu_le timestamp, taille bigint, contenu binary")


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def sales(spark):
    s = Sales(Raw())
    s.sales_fact = table(
        spark, "clicod string, statut string, date_commande date, montant_ht_eur decimal(18,2), montant_net_eur decimal(18,2)",
        "('A', 'VALIDEE', '2026-01-05', 100, 90)", "('A', 'ANNULEE', '2026-01-06', 40, 40)",
        "('B', 'INCONNU', '2026-02-01', 60, 60)", "('B', 'LIVREE', NULL, 10, 10)",
    )
    return s


def test_sales_measures(spark, sales):
    assert found(sales.sales_kpis()) == [(D("210.00"), D("200.00"), 3, 200 / 3, 0.25)]
    days = calendar_dimension(spark, "2026-01-01", "2026-02-28")
    assert set(found(sales.sales_by_calendar(days))) == {
        (None, None, None, D("160.00"), D("150.00"), 2), (2026, None, None, D("160.00"), D("150.00"), 2),
        (2026, 1, None, D("160.00"), D("150.00"), 2), (2026, 1, 1, D("100.00"), D("90.00"), 1), (2026, 1, 2, D("60.00"), D("60.00"), 1),
    }


def test_a_code_with_two_names_counts_its_sales_once(spark, sales):
    sales.customer_dimension = table(spark, "clicod string, clinom string", "('A', 'Zed')", "('A', 'Abel')", "('B', 'Bo')")
    assert found(sales.top_customers()) == [(1, "Abel", D("140.00"), 1), (2, "Bo", D("70.00"), 2)]


def test_customer_match_measures(spark):
    s = Sales(Raw())
    s.customer_dimension = table(spark, "est_doublon_probable boolean, remise_pct decimal(9,4)", "(true, 5)", "(true, NULL)", "(false, NULL)", "(false, NULL)")
    s.stg_discounts = table(spark, "remise_valide boolean", "(true)", "(true)", "(false)")
    assert found(s.customer_match_kpis()) == [(4, 2, 1, 2, 0.5, 0.25, 0.5)]


def test_calendar_days(spark):
    days = {r.date_jour.isoformat(): r for r in calendar_dimension(spark, "2026-02-27", "2026-03-01").collect()}
    assert sorted(days) == ["2026-02-27", "2026-02-28", "2026-03-01"]
    assert tuple(days["2026-03-01"])[1:] == (2026, 3, "March", 1, 7, True, "2026-03", "Mar")
    assert not days["2026-02-27"].est_weekend


def test_payables_measures(spark):
    f = Finance(Raw())
    f.stg_ledger = table(spark, "montant_ht_eur decimal(18,2), montant_ttc_eur decimal(18,2), fournisseur_connu boolean", "(10, 12, true)", "(20, 24, false)")
    f.stg_suppliers = table(spark, "siren_valide boolean", "(true)", "(false)", "(NULL)", "(true)")
    f.invoice_reconciliation = table(spark, "canal string, rapprochee boolean, ecart_jours int", "('xml', true, 2)", "('xml', false, NULL)", "('scan', true, 5)")
    both = (D("30.00"), D("36.00"))
    assert set(found(f.payables_kpis())) == {
        ("xml", *both, 2, 1, 0.5, 2.0, 0.5, 0.5), ("scan", *both, 1, 1, 1.0, 5.0, 0.5, 0.5), (None, *both, 3, 2, 2 / 3, 3.5, 0.5, 0.5),
    }


@pytest.fixture()
def marketing(spark):
    m = Marketing(Raw())
    m.send_fact = table(
        spark, "campagne_id bigint, contact_id bigint, statut string, contact_connu boolean",
        "(1, 1, 'CLIQUE', true)", "(1, 2, 'OUVERT', true)", "(1, 3, 'ENVOYE', false)", "(2, 1, 'ENVOYE', true)",
    )
    m.stg_contacts = table(spark, "contact_doublon_probable boolean", "(true)", "(false)", "(false)", "(false)")
    m.vendor_campaign_stats = table(spark, "lot string, campagne_id bigint, nom string, envoyes bigint", "('l', 1, 'Un', 3)", "('l', 2, 'Deux', 9)", "('l', 3, 'Trois', 1)")
    return m


def test_vendor_figures_next_to_our_own(marketing):
    assert set(found(marketing.campaign_performance)) == {
        (1, "Un", 3, 3, 2, 1, True), (2, "Deux", 9, 1, 0, 0, False), (3, "Trois", 1, None, None, None, None),
    }
    assert found(marketing.stats_agreement_check()) == [(2, "Deux", 9, 1)]


def test_campaign_funnel(marketing):
    assert dict(found(marketing.campaign_funnel())) == {
        "envoyes": 4.0, "ouverts": 2.0, "clics": 1.0, "taux_ouverture": 0.5, "taux_clic": 0.25, "taux_clic_ouverture": 0.5,
        "pct_envois_contact_inconnu": 0.25, "pct_campagnes_coherentes": 1 / 3, "pct_contacts_doublons": 0.25,
        "envois_CLIQUE": 1.0, "envois_OUVERT": 1.0, "envois_ENVOYE": 2.0,
    }


def test_weekly_digest(spark, sales, marketing):
    w = Warehouse(Raw())
    w.sales, w.marketing = sales, marketing
    w.finance.invoice_reconciliation = table(spark, "canal string, rapprochee boolean", "('xml', true)", "('xml', false)")
    assert set(found(w.weekly_digest())) == {("ca_net_validees", D("90.00"), None), ("rapprochement_xml", D("1.00"), 2), ("campagnes_coherentes", D("1.00"), 3)}


def test_freshness_limits(spark):
    one = lambda day: table(spark, "t timestamp", f"('{day}')")
    got = freshness(
        [("ok", one("2026-09-01 12:00:00"), "t", 1, 2), ("late", one("2026-08-31 12:00:00"), "t", 1, 2),
         ("old", one("2026-08-30 00:00:00"), "t", 1, 2), ("none", one("2026-09-01").where("false"), "t", 1, 2)], "2026-09-02 00:00:00")
    assert {r.source: (r.age_heures, r.statut) for r in got.collect()} == {"ok": (12.0, "pass"), "late": (36.0, "warn"), "old": (72.0, "error"), "none": (None, "error")}


def _witnesses(spark, web_day):
    noon = dt.datetime(2026, 9, 1, 12)
    return Raw(
        ventes_commandes=table(spark, "_ingested_at timestamp", "('2026-09-01 03:00:00')"),
        fichiers_entrants=files(spark, ("a", "facturx", noon, b""), ("b", "evenements_web", dt.datetime(2026, 9, web_day), b"")),
        support_tickets=table(spark, "_source_file string", "('tickets_20260901.json')"),
        stock_mouvements=table(spark, "DATE_MVT date", "('2026-08-31')"),
    )


def test_readiness_needs_every_domain(spark):
    assert all(r.pret for r in Warehouse(_witnesses(spark, 1)).readiness_gate("2026-09-01").collect())
    late = {r.domaine: r.pret for r in Warehouse(_witnesses(spark, 2)).readiness_gate("2026-09-01").collect()}
    assert late == {"ventes": True, "finance": True, "marketing": False, "support": True, "stock": True, "tous": False}


def test_repeated_values_of_unique_columns(spark):
    df = table(spark, "k string", "('a')", "('a')", "('A')", "(NULL)", "(NULL)")
    assert found(duplicate_values([("t", df, "k")])) == [("t", "k", "a", 2)]


def test_contract_mismatch_stops_the_write(spark):
    df = table(spark, "id int, extra string", "(1, 'x')")
    with pytest.raises(ValueError, match="bigint"):
        enforce_contract(df, "t", [("id", "bigint"), ("gone", "date")])
    with pytest.raises(ValueError, match="changed schema"):
        refuse_schema_change(df, "t", [("id", "int")])
    enforce_contract(df, "t", [("extra", "string"), ("ID", "int")])


def test_an_empty_load_is_an_error(spark):
    with pytest.raises(ValueError, match="customers: no row"):
        require_rows(spark.range(0), "customers")


def test_raw_landing_is_text_with_lineage(spark):
    df = table(spark, "id bigint, day date, note string", "(7, '2026-01-02', NULL)")
    assert found(land_raw(df, "src", "2026-09-01 03:00:00")) == [("7", "2026-01-02", None, "src", dt.datetime(2026, 9, 1, 3))]


def test_ledger_loads_add_higher_ids_only(spark, scratch):
    schema = ", ".join(f"{name} {kind}" for name, kind in LEDGER_FACT_CONTRACT)
    row = lambda i, ref: spark.createDataFrame([{"ecriture_id": i, "numero_facture": ref}], schema)
    stored = StoredTable(spark, f"{scratch}/ledger")
    load_ledger_fact(spark, stored, row(1, "F1").union(row(3, "F3")))
    first = stored.folders()
    got = load_ledger_fact(spark, stored, row(1, "revised").union(row(2, "late id")).union(row(4, "F4")))
    assert sorted((r.ecriture_id, r.numero_facture) for r in got.collect()) == [(1, "F1"), (3, "F3"), (4, "F4")]
    assert stored.folders()[:-1] == first


NOON = dt.datetime(2026, 9, 1, 12)


def test_delimited_fields_follow_header_and_quotes(spark, scratch):
    a = 'Libelle;"Date operation";Montant;Devise\r\n"two\r\nlines; ""here""";01/02/2026;1,5;\r\n\r\n5" pipe;02/02/2026;"2";EUR\r\n'
    b = "Date operation;Libelle;Montant;Devise\n03/02/2026;x;3;EUR\n"
    landed = files(spark, ("in/a.csv", "releve_bancaire", NOON, a.encode("cp1252")), ("in/b.csv", "releve_bancaire", NOON, b.encode()),
                   ("in/empty.csv", "releve_bancaire", NOON, b"Date operation;Libelle;Montant;Devise\n"))
    expected = [
        ("01/02/2026", 'two\r\nlines; "here"', "1,5", "", "a.csv"), ("02/02/2026", '5" pipe', "2", "EUR", "a.csv"), ("03/02/2026", "x", "3", "EUR", "b.csv")]
    columns = ["Date_operation", "Libelle", "Montant", "Devise", "_source_file"]
    assert found(scan_delimited(landed, sep=";", encoding="cp1252").select(columns)) == expected
    got = land_bank_rows(spark, landed, f"{scratch}/raw", f"{scratch}/manifest")
    assert found(got.select(columns)) == expected
    assert found(spark.read.parquet(f"{scratch}/manifest").select("source_file")) == [("a.csv",), ("b.csv",)]
    assert land_bank_rows(spark, landed, f"{scratch}/raw", f"{scratch}/manifest").isEmpty()


def test_order_files_of_a_wrong_width_are_listed(spark, scratch):
    line = b"C0000001" + b"N000000001" + b"20260105" + b"A00001" + b"00002" + b"0000000100" + b"000000000200" + b"VALIDE"
    landed = files(spark, ("in/ok.txt", "commandes_as400", NOON, line + b"\r\n"), ("in/bad.txt", "commandes_as400", NOON, line + b"\r\nshort\r\n"))
    assert [r.CMDNUM for r in land_order_files(spark, landed, scratch).collect()] == ["N000000001"]
    listed = StoredTable(spark, f"{scratch}/rejected").read().collect()
    assert len(listed) == 1 and "bad.txt" in str(listed[0])


def test_daily_load_refreshes_the_mart_only_when_ready(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    fact, ready = run_daily_order_load(spark, base, scratch)
    again, _ = run_daily_order_load(spark, base, scratch)
    assert found(again) == found(fact)
    assert ready == Warehouse(Tables(spark, base)).readiness_gate().where("domaine = 'tous'").first().pret
    assert StoredTable(spark, f"{scratch}/budget_variance").exists() == ready


def test_incomplete_fetches_are_listed_and_change_nothing(spark, scratch):
    page = lambda n, more: ('{"page": %d, "a_page_suivante": %s, "resultats": [{"campagne_id": %d, "nom": "N"}]}' % (n, more, n)).encode()
    m = Marketing(Raw(fichiers_entrants=files(spark, ("s/1/p1", "stats_saas", NOON, page(1, "false")), ("s/2/p2", "stats_saas", NOON, page(2, "false")))))
    m.t.spark = spark
    assert [(r.lot, r.campagne_id) for r in load_vendor_stats(m, scratch).collect()] == [("s/1", 1)]
    assert found(StoredTable(spark, f"{scratch}/incomplete").read()) == [("s/2", [1])]


def test_segment_is_sent_whole(spark, scratch):
    segment = spark.range(1, 26).selectExpr("'s' AS segment", "id AS contact_id")
    assert export_segment(segment, scratch, batch_size=10).count() == 25
    sizes = [r.taille for r in spark.read.json(f"{scratch}/outbox").collect()]
    assert sum(sizes) == 25 and max(sizes) <= 10


def test_erased_people_stay_erased(spark, scratch):
    contacts = table(spark, "id bigint, email string, prenom string, nom string, date_creation date", "(1, 'Ann@x.test', 'Ann', 'Lee', NULL)", "(2, 'bo@x.test', 'Bo', 'Ray', NULL)")
    history = StoredTable(spark, f"{scratch}/contact_history")
    load_contact_history(history, contacts, "2026-01-01 00:00:00")
    request = lambda *mails: spark.createDataFrame([(m,) for m in mails], "email string")
    erase_subject(spark, contacts, request("ann@x.test", "no@x.test"), store=scratch)
    report = StoredTable(spark, f"{scratch}/report").read()
    assert found(report) == [("ann@x.test", 1, False), ("no@x.test", 0, True)]
    names = lambda df: {(r.id, r.nom) for r in df.collect()}
    assert names(history.read()) == {(1, "ANONYMISE"), (2, "Ray")}
    # The source still holds the person and is loaded again.
    again = load_contact_history(history, contacts, "2026-02-01 00:00:00", suppression_list(spark, scratch))
    assert names(again) == {(1, "ANONYMISE"), (2, "Ray")} and again.count() == 2
    with pytest.raises(ValueError, match="no contact matches"):
        erase_subject(spark, contacts, request("no@x.test"), store=scratch)
