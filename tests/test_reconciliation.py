"""Invoice reconciliation on real data equals a lateral top-1 join in SQL."""

import duckdb

from comptoir.plans.finance import Finance
from comptoir.tables import Tables
from tests.compare import normalized

LATERAL_SQL = """
SELECT i.numero_facture, i.fournisseur_nom, s.fournisseur_id, i.date_facture, i.montant_ttc_eur, i.canal,
       m.ecriture_id AS ecriture_rapprochee_id, m.date_ecriture, CAST(m.gap AS INTEGER) AS ecart_jours,
       m.ecriture_id IS NOT NULL AS rapprochee
FROM invoices i
LEFT JOIN (SELECT * FROM suppliers WHERE siren_valide) s ON s.siren_normalise = i.siren_normalise
LEFT JOIN LATERAL (
  SELECT l.ecriture_id, l.date_ecriture, abs(i.date_facture - l.date_ecriture) AS gap
  FROM ledger l
  WHERE l.fournisseur_id = s.fournisseur_id AND abs(l.montant_ttc_eur - i.montant_ttc_eur) < 0.01
  ORDER BY abs(i.date_facture - l.date_ecriture) NULLS LAST, l.ecriture_id
  LIMIT 1) m ON true
"""


def test_reconciliation_equals_lateral_join(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        fin = Finance(Tables(spark, f"{data_dir}/{scale}"))
        con = duckdb.connect()
        for name, df in [("invoices", fin.stg_invoices), ("suppliers", fin.stg_suppliers), ("ledger", fin.stg_ledger)]:
            pdf = df.toPandas()
            con.register(f"{name}_df", pdf)
            con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_df")
        con.execute("ALTER TABLE invoices ALTER montant_ttc_eur TYPE DECIMAL(18,2)")
        con.execute("ALTER TABLE ledger ALTER montant_ttc_eur TYPE DECIMAL(18,2)")
        con.execute("ALTER TABLE invoices ALTER date_facture TYPE DATE")
        con.execute("ALTER TABLE ledger ALTER date_ecriture TYPE DATE")
        expected = con.execute(LATERAL_SQL).fetchall()
        got = [tuple(r) for r in fin.invoice_reconciliation.collect()]
        assert normalized(got) == normalized(expected), scale
        assert sum(1 for r in got if r[-1]) > 0


def test_invoice_completeness_equals_a_plain_count(spark, data_dir):
    from collections import Counter

    from comptoir.plans.finance import Finance, invoice_completeness

    for scale in ("sf0.01", "odd"):
        fin = Finance(Tables(spark, f"{data_dir}/{scale}"))
        owner, ids = {}, set()
        for r in fin.supplier_history().selectExpr("FournisseurID", "replace(trim(SIREN), ' ', '') AS s").collect():
            ids.add(r.FournisseurID)
            if r.s and len(r.s) == 9 and r.s.isdigit():
                owner[r.s] = min(r.FournisseurID, owner.get(r.s, r.FournisseurID))
        invoices = Counter((owner[r.siren_normalise], r.montant_ttc_eur) for r in fin.stg_invoices.collect() if r.siren_normalise in owner)
        entries = Counter((r.fournisseur_id, r.montant_ttc_eur) for r in fin.stg_ledger.collect())
        expected = {}
        for i in ids:
            left = lambda a, b: [(v, n - b[k, v]) for (k, v), n in a.items() if k == i and v is not None and n > b[k, v]]
            f, e = left(invoices, entries), left(entries, invoices)
            count = lambda a: sum(n for (k, _), n in a.items() if k == i)
            expected[i] = (count(invoices), count(entries), sum(n for _, n in f), sum(v * n for v, n in f), sum(n for _, n in e), sum(v * n for v, n in e), invoices[i, None])
        assert {r[0]: tuple(r)[1:] for r in invoice_completeness(spark, f"{data_dir}/{scale}").collect()} == expected, scale
