"""File parsers on real landed files against plain-Python readings."""

import json
import xml.etree.ElementTree as ET
from collections import defaultdict
from decimal import Decimal

from comptoir.plans.finance import Finance
from comptoir.plans.marketing import Marketing
from comptoir.sources.invoices import scan_invoice_text
from comptoir.tables import Tables
from tests.compare import normalized


def _files(spark, base, flux):
    return Tables(spark, base).landed(flux).select("path", "recu_le", "contenu").collect()


def test_invoice_xml(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        base = f"{data_dir}/{scale}"
        expected = []
        for f in _files(spark, base, "facturx"):
            root = ET.fromstring(bytes(f.contenu))
            for inv in root.findall("Invoice"):
                def text(p):
                    el = inv.find(p)
                    return None if el is None else (el.text or "")
                siren = text("Seller/SIREN")
                expected.append((text("InvoiceNumber"), text("IssueDate"), text("Seller/Name"), siren or None,
                                 text("TaxableAmount"), text("TaxAmount"), text("GrandTotalAmount"),
                                 "facturx", f.path, f.recu_le))
        got = [tuple(r) for r in Finance(Tables(spark, base)).scan_invoice_xml.collect()]
        assert normalized(got) == normalized(expected), scale


def test_invoice_text(spark):
    # Made-up scans: a full invoice, one with bare labels, one unreadable, a blank end.
    text = (
        "FACTURE N. F-1\nFournisseur: Dupont et Fils\nSIREN: 200524117\nDate: 03/02/2026\nMontant TTC: 120,50 EUR"
        "\n\n---\n\nFACTURE N. F-2\nFournisseur:\nSIREN:\nDate: 2026-02-04\nMontant TTC: 9.00 EUR"
        "\n\n---\n\nFACTURE N. F-3\nFournisseur: Ets Rey\nDate: hier\nMontant TTC: 1?4,X0 EUR\n\n---\n\n \n"
    )
    files = spark.createDataFrame([("in/a.txt", None, bytearray(text.encode()))], "path string, recu_le timestamp, contenu binary")
    got = scan_invoice_text(files).select("numero_facture", "fournisseur_nom", "fournisseur_siren", "date_facture", "montant_ttc").collect()
    assert sorted(map(tuple, got)) == [
        ("F-1", "Dupont et Fils", "200524117", "03/02/2026", "120,50"),
        ("F-2", None, None, "2026-02-04", "9.00"),
        ("F-3", "Ets Rey", None, "hier", None),
    ]


def test_vendor_pages(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        base = f"{data_dir}/{scale}"
        pages = defaultdict(dict)
        for f in sorted(_files(spark, base, "stats_saas"), key=lambda f: f.path):
            body = json.loads(bytes(f.contenu))
            lot = f.path.rsplit("/", 1)[0]
            pages[lot].setdefault(body.get("page"), body)
        expected = []
        for lot, by_page in pages.items():
            stops = sorted(p for p, b in by_page.items() if p is not None and b.get("a_page_suivante") is False)
            if not stops or any(p not in by_page for p in range(1, stops[0] + 1)):
                continue
            for p in range(1, stops[0] + 1):
                for r in by_page[p].get("resultats") or []:
                    expected.append((lot, r["campagne_id"], r["nom"], r["envoyes"], r["ouverts"], r["clics"],
                                     r["desabonnements"], Decimal(str(r["taux_ouverture"])).quantize(Decimal("0.0001")),
                                     Decimal(str(r["taux_clic"])).quantize(Decimal("0.0001"))))
        got = [tuple(r) for r in Marketing(Tables(spark, base)).vendor_campaign_stats.collect()]
        assert normalized(got) == normalized(expected), scale
