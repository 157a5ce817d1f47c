"""Finance: suppliers from a change feed, ledger, bank lines and invoices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.parsing import (
    MONEY,
    company_id_valid,
    normalize_company_id,
    parse_locale_amount,
    parse_rate,
)
from comptoir.functions.text import match_key, normalize_bank_label, nullif_empty, strip_whitespace
from comptoir.operators.commits import TableSet
from comptoir.operators.dedup import keep_first
from comptoir.operators.history import StoredHistory, versions_from_observations
from comptoir.operators.joins import flag_known, nearest_match
from comptoir.operators.loads import (
    StoredTable,
    cursor_value,
    enforce_contract,
    land_raw,
    last_change_per_key,
    load_replace,
)
from comptoir.session import new_store
from comptoir.sources.csv_files import scan_delimited
from comptoir.sources.invoices import scan_invoice_text, scan_invoice_xml
from comptoir.tables import Tables

# Change-feed operation codes and their labels.
CDC_OPERATIONS = {1: "delete", 2: "insert", 3: "update_before", 4: "update_after"}
ZERO_LSN = "0" * 20
SUPPLIER_VALUES = ["RaisonSociale", "SIREN", "IBAN"]
LEDGER_SOURCE = "sqlserver:dbo.EcrituresComptables"
LEDGER_BATCH_TIME = "2026-09-01 03:00:00"

LEDGER_FACT_CONTRACT = [
    ("ecriture_id", "bigint"),
    ("fournisseur_id", "bigint"),
    ("numero_facture", "string"),
    ("date_ecriture", "date"),
    ("montant_ht_eur", "decimal(18,2)"),
    ("taux_tva", "decimal(9,4)"),
    ("montant_ttc_eur", "decimal(18,2)"),
    ("compte_comptable", "string"),
    ("statut_paiement", "string"),
    ("fournisseur_connu", "boolean"),
]


def operation_label(code) -> F.Column:
    expr = None
    for k, v in CDC_OPERATIONS.items():
        expr = F.when(code == k, v) if expr is None else expr.when(code == k, v)
    return expr


def normalized_changes(feed: DataFrame) -> DataFrame:
    """Change rows without before-images, positions in lower case."""
    return feed.where(F.col("cdc_operation") != 3).select(
        F.lower("cdc_lsn").alias("cdc_lsn"),
        F.lower("cdc_seqval").alias("cdc_seqval"),
        "cdc_operation",
        "FournisseurID",
        *SUPPLIER_VALUES,
    )


def apply_supplier_changes(changes: DataFrame, lineage: Sequence[str] = ()) -> DataFrame:
    """Last change per supplier by (position, sequence), delete markers kept.

    The result is the state table of a change feed: one row per key with
    its winning change.  Applying it again with replayed or older changes
    does not alter it, because only the greatest position wins.  ``lineage``
    names further columns to keep of the winning change.
    """
    return last_change_per_key(
        changes,
        "FournisseurID",
        ["cdc_lsn", "cdc_seqval"],
        ["cdc_lsn", "cdc_seqval", "cdc_operation", *SUPPLIER_VALUES, *lineage],
    )


def current_suppliers(state: DataFrame) -> DataFrame:
    """Present keys of a change-feed state table, in the published shape."""
    return state.where(F.col("cdc_operation").isin(2, 4)).select(
        "FournisseurID",
        *SUPPLIER_VALUES,
        operation_label(F.col("cdc_operation")).alias("cdc_operation"),
        "cdc_lsn",
    )


def changes_since(feed: DataFrame, cursor: str = ZERO_LSN) -> DataFrame:
    """Change rows strictly after ``cursor`` and the new cursor on each row."""
    kept = normalized_changes(feed).where(F.col("cdc_lsn") > F.lit(cursor.lower()))
    new_cursor = F.coalesce(kept.select(F.max("cdc_lsn")).scalar(), F.lit(cursor.lower()))
    return kept.select(
        "cdc_lsn",
        "cdc_seqval",
        operation_label(F.col("cdc_operation")).alias("operation"),
        "FournisseurID",
        *SUPPLIER_VALUES,
        new_cursor.alias("nouveau_curseur"),
    )


def supplier_observations(changes: DataFrame) -> DataFrame:
    """Per supplier and position, the values of its winning change there.

    A deleted supplier is not observed, so its last version stays open.
    """
    per_pos = changes.groupBy("FournisseurID", "cdc_lsn").agg(
        F.max_by(F.struct("cdc_operation", *SUPPLIER_VALUES), F.col("cdc_seqval")).alias("w")
    ).where(F.col("w.cdc_operation").isin(2, 4))
    return per_pos.select("FournisseurID", "cdc_lsn", *[f"w.{c}" for c in SUPPLIER_VALUES])


def supplier_versions(feed: DataFrame) -> DataFrame:
    """Type-2 history over a whole change feed, versioned on the supplier values."""
    seen = supplier_observations(normalized_changes(feed))
    return versions_from_observations(seen, "FournisseurID", "cdc_lsn", SUPPLIER_VALUES, "valid_from_lsn", "valid_to_lsn")


def load_supplier_history(tables: TableSet, feed: DataFrame) -> DataFrame:
    """Add the versions of changes after the stored position to the history.

    The feed may hold everything or only what is new: stored versions stay,
    and a rerun writes nothing.
    """
    history = StoredHistory(tables, "FournisseurID", SUPPLIER_VALUES, "valid_from_lsn", "valid_to_lsn")
    position = history.position
    changes = normalized_changes(feed)
    if position is not None:
        changes = changes.where(F.col("cdc_lsn") > position)
    last = changes.agg(F.max("cdc_lsn")).first()[0]
    if last is not None or position is None:
        history.apply(supplier_observations(changes), "cdc_lsn", "cdc_lsn", last or position)
    return history.read()


def stage_suppliers(current: DataFrame) -> DataFrame:
    siren = normalize_company_id(F.col("SIREN"))
    return current.select(
        F.col("FournisseurID").cast("bigint").alias("fournisseur_id"),
        F.trim("RaisonSociale").alias("raison_sociale"),
        siren.alias("siren_normalise"),
        F.col("IBAN").alias("iban"),
        company_id_valid(siren).alias("siren_valide"),
    )


def stage_ledger(raw: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Typed ledger entries, double entries removed, known-supplier flag."""
    typed = raw.select(
        F.col("EcritureID").cast("bigint").alias("ecriture_id"),
        F.col("FournisseurID").cast("bigint").alias("fournisseur_id"),
        F.trim("NumeroFacture").alias("numero_facture"),
        F.col("DateEcriture").cast("date").alias("date_ecriture"),
        parse_locale_amount(F.col("MontantHT")).alias("montant_ht_eur"),
        parse_rate(F.col("TauxTVA")).alias("taux_tva"),
        parse_locale_amount(F.col("MontantTTC")).alias("montant_ttc_eur"),
        F.trim("CompteComptable").alias("compte_comptable"),
        F.trim("StatutPaiement").alias("statut_paiement"),
    )
    kept = keep_first(
        typed,
        ["fournisseur_id", "numero_facture", "montant_ttc_eur", "date_ecriture"],
        [F.col("ecriture_id").asc()],
    )
    return flag_known(kept, "fournisseur_id", suppliers, "fournisseur_id", "fournisseur_connu")


def stage_bank_lines(raw: DataFrame) -> DataFrame:
    """Typed bank lines; repeated (date, label, amount) lines count once."""
    typed = raw.select(
        F.try_to_date("Date_operation", "dd/MM/yyyy").alias("date_operation"),
        F.col("Libelle").alias("libelle"),
        normalize_bank_label(F.col("Libelle")).alias("libelle_normalise"),
        parse_locale_amount(F.col("Montant")).alias("montant_eur"),
        F.col("Devise").alias("devise"),
        "_source_file",
        "_ingested_at",
    )
    return keep_first(
        typed,
        ["date_operation", "libelle", "montant_eur"],
        [F.col("_ingested_at").asc(), F.col("_source_file").asc(), F.col("devise").asc_nulls_last()],
    )


def match_bank_lines(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Name the supplier behind each bank line, whose label is cut short.

    A supplier fits when its match key begins with the line's label.  Every
    beginning of a supplier's key is looked up by equality, so no pairs of
    lines and suppliers are formed.  A label that several suppliers fit names
    none of them; an empty key fits nothing.
    """
    keyed = suppliers.select("fournisseur_id", "raison_sociale", match_key(F.col("raison_sociale")).alias("__key"))
    begins = F.transform(F.sequence(F.lit(1), F.length("__key")), lambda n: F.left("__key", n))
    fits = keyed.where("__key <> ''").withColumn("__begin", F.explode(begins)).groupBy("__begin").agg(
        F.count(F.lit(1)).alias("__n"), F.min(F.struct("fournisseur_id", "raison_sociale")).alias("__one")
    )
    found = lines.join(fits, lines["libelle_normalise"] == fits["__begin"], "left")
    only = F.when(F.col("__n") == 1, F.col("__one"))
    return found.select(
        "date_operation", "libelle", "montant_eur", "devise",
        F.coalesce("__n", F.lit(0)).alias("nb_fournisseurs"),
        only["fournisseur_id"].alias("fournisseur_id"),
        only["raison_sociale"].alias("raison_sociale"),
    )


def stage_invoices(xml_rows: DataFrame, text_rows: DataFrame) -> DataFrame:
    """Both invoice channels stacked and typed."""
    both = xml_rows.unionByName(text_rows)
    return both.select(
        "numero_facture",
        F.try_to_date("date_facture", "yyyy-MM-dd").alias("date_facture"),
        "fournisseur_nom",
        nullif_empty(strip_whitespace(F.col("fournisseur_siren"))).alias("siren_normalise"),
        *[
            nullif_empty(F.trim(F.col(src))).try_cast(MONEY).alias(dst)
            for src, dst in [
                ("montant_ht", "montant_ht_eur"),
                ("montant_tva", "montant_tva_eur"),
                ("montant_ttc", "montant_ttc_eur"),
            ]
        ],
        "canal",
        "_source_file",
        "_ingested_at",
    )


def reconcile_invoices(invoices: DataFrame, suppliers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Match invoices to ledger entries of the same supplier and gross amount.

    Invoices resolve to suppliers through valid company ids (a shared id
    gives one row per supplier).  The nearest entry in date wins.  Amounts
    are two-decimal values, so "differs by less than a cent" is equality,
    which lets the amount join the match key and spread a hot supplier.
    """
    sup = suppliers.where(F.col("siren_valide")).select(
        F.col("siren_normalise").alias("__s"), "fournisseur_id"
    )
    inv = invoices.join(sup, invoices["siren_normalise"] == sup["__s"], "left").drop("__s")
    led = ledger.select("fournisseur_id", "montant_ttc_eur", "date_ecriture", "ecriture_id")
    m = nearest_match(
        inv,
        led,
        [("fournisseur_id", "fournisseur_id"), ("montant_ttc_eur", "montant_ttc_eur")],
        "date_facture",
        "date_ecriture",
        "ecriture_id",
        gap="ecart_jours",
    )
    return m.select(
        "numero_facture",
        "fournisseur_nom",
        "fournisseur_id",
        "date_facture",
        "montant_ttc_eur",
        "canal",
        F.col("ecriture_id").alias("ecriture_rapprochee_id"),
        "date_ecriture",
        F.col("ecart_jours").cast("int").alias("ecart_jours"),
        F.col("__matched").alias("rapprochee"),
    )


class Finance:
    """Finance models over the raw tables."""

    def __init__(self, tables: Tables):
        self.t = tables

    @cached_property
    def supplier_state(self) -> DataFrame:
        return apply_supplier_changes(normalized_changes(self.t["fournisseurs_cdc"]))

    @cached_property
    def supplier_cdc_apply(self) -> DataFrame:
        return current_suppliers(self.supplier_state)

    @cached_property
    def stg_suppliers(self) -> DataFrame:
        return stage_suppliers(self.supplier_cdc_apply)

    @cached_property
    def stg_ledger(self) -> DataFrame:
        return stage_ledger(self.t["finance_ecritures"], self.stg_suppliers)

    @cached_property
    def bank_files(self) -> DataFrame:
        return self.t.landed("releve_bancaire")

    def land_bank_rows(self, lineage: str = "name") -> DataFrame:
        return scan_delimited(
            self.bank_files, sep=";", encoding="cp1252", lineage=lineage,
            header=["Date operation", "Libelle", "Montant", "Devise"],
        )

    @cached_property
    def stg_bank_lines(self) -> DataFrame:
        return stage_bank_lines(self.land_bank_rows(lineage="path"))

    @cached_property
    def scan_invoice_xml(self) -> DataFrame:
        return scan_invoice_xml(self.t.landed("facturx"))

    @cached_property
    def scan_invoice_text(self) -> DataFrame:
        return scan_invoice_text(self.t.landed("factures_scan"))

    @cached_property
    def stg_invoices(self) -> DataFrame:
        return stage_invoices(self.scan_invoice_xml, self.scan_invoice_text)

    @cached_property
    def invoice_reconciliation(self) -> DataFrame:
        return reconcile_invoices(self.stg_invoices, self.stg_suppliers, self.stg_ledger)

    def payables_kpis(self) -> DataFrame:
        led = self.stg_ledger
        ht = led.select(F.sum("montant_ht_eur")).scalar()
        ttc = led.select(F.sum("montant_ttc_eur")).scalar()
        unknown = led.select(
            F.try_divide(F.count_if(~F.col("fournisseur_connu")).cast("double"), F.count(F.lit(1)).cast("double"))
        ).scalar()
        invalid = self.stg_suppliers.select(
            F.try_divide(
                F.count_if(~F.coalesce(F.col("siren_valide"), F.lit(False))).cast("double"),
                F.count(F.lit(1)).cast("double"),
            )
        ).scalar()
        r = self.invoice_reconciliation
        agg = r.rollup("canal").agg(
            F.count(F.lit(1)).alias("factures"),
            F.count_if(F.col("rapprochee")).alias("rapprochees"),
            F.avg(F.when(F.col("rapprochee"), F.col("ecart_jours"))).alias("ecart_jours_moyen"),
        )
        return agg.select(
            "canal",
            ht.cast(MONEY).alias("depenses_ht"),
            ttc.cast(MONEY).alias("depenses_ttc"),
            "factures",
            "rapprochees",
            F.try_divide(F.col("rapprochees").cast("double"), F.col("factures").cast("double")).alias("taux_rapprochement"),
            F.col("ecart_jours_moyen").cast("double"),
            invalid.alias("pct_siren_invalide"),
            unknown.alias("pct_fournisseur_inconnu"),
        )

    def payables_by_account(self) -> DataFrame:
        agg = self.stg_ledger.rollup("statut_paiement", "compte_comptable").agg(
            F.grouping("statut_paiement").alias("__gs"),
            F.grouping("compte_comptable").alias("__gc"),
            F.sum("montant_ttc_eur").cast(MONEY).alias("montant_ttc"),
            F.count(F.lit(1)).alias("nb_ecritures"),
        )
        return agg.where(F.col("__gs") == 0).select(
            "compte_comptable",
            "statut_paiement",
            (F.col("__gc") == 1).alias("est_total"),
            "montant_ttc",
            "nb_ecritures",
        )

    def invoice_completeness(self) -> DataFrame:
        """Per supplier, invoices missing from the ledger and entries without invoice.

        Invoices and entries of one amount settle each other, so only their
        numbers per supplier and amount are compared.
        """
        versions = self.supplier_history()
        siren = normalize_company_id(F.col("SIREN"))
        owner = versions.where(company_id_valid(siren)).groupBy(siren.alias("siren_normalise")).agg(F.min("FournisseurID").alias("fournisseur_id"))
        one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
        items = self.stg_invoices.join(owner, "siren_normalise").select("fournisseur_id", "montant_ttc_eur", one.alias("f"), none.alias("e"))
        items = items.union(self.stg_ledger.select("fournisseur_id", "montant_ttc_eur", none, one))
        per = items.groupBy("fournisseur_id", "montant_ttc_eur").agg(F.sum("f").alias("f"), F.sum("e").alias("e"))
        readable = F.col("montant_ttc_eur").isNotNull()
        open_f, open_e = (F.when(readable, F.greatest(F.col(a) - F.col(b), none)) for a, b in (("f", "e"), ("e", "f")))
        found = per.groupBy("fournisseur_id").agg(
            F.sum("f").alias("factures"), F.sum("e").alias("ecritures"),
            F.sum(open_f).alias("factures_ouvertes"), F.sum(open_f * F.col("montant_ttc_eur")).alias("montant_factures_ouvertes"),
            F.sum(open_e).alias("ecritures_ouvertes"), F.sum(open_e * F.col("montant_ttc_eur")).alias("montant_ecritures_ouvertes"),
            F.sum(F.when(~readable, F.col("f"))).alias("factures_illisibles"),
        )
        listed = versions.select(F.col("FournisseurID").alias("fournisseur_id")).distinct().join(found, "fournisseur_id", "left")
        number = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY if c.startswith("montant") else "bigint").alias(c)
        return listed.select("fournisseur_id", *[number(c) for c in found.columns[1:]])

    def supplier_history(self) -> DataFrame:
        return supplier_versions(self.t["fournisseurs_cdc"])


def load_ledger_fact(spark: SparkSession, table: StoredTable, staged: DataFrame) -> DataFrame:
    """Append staged entries with ids above the stored maximum.

    Existing rows are never revised and their files stay as they are.  The frame is checked against the
    declared contract before the write.
    """
    from comptoir.operators.loads import refuse_schema_change

    current = table.read()
    if current is not None:
        refuse_schema_change(current, "ledger_fact", LEDGER_FACT_CONTRACT)
    cursor = cursor_value(current, "ecriture_id", 0)
    new = staged.where(F.col("ecriture_id") > cursor)
    enforce_contract(new, "ledger_fact", LEDGER_FACT_CONTRACT)
    table.append(new)
    return table.read()


def _finance(spark: SparkSession, base: str) -> Finance:
    return Finance(Tables(spark, base))


def supplier_cdc_apply(spark: SparkSession, base: str) -> DataFrame:
    """Current supplier table, stored with its cursor and loaded from the feed."""
    current, _ = load_supplier_feed(spark, new_store(spark, "suppliers"), Tables(spark, base)["fournisseurs_cdc"])
    return current


def supplier_changes_since(spark: SparkSession, base: str, cursor: str = ZERO_LSN) -> DataFrame:
    """Changes strictly after a stored position, with the new cursor."""
    return changes_since(Tables(spark, base)["fournisseurs_cdc"], cursor)


def stg_suppliers(spark: SparkSession, base: str) -> DataFrame:
    """Typed suppliers with company-id validity."""
    return _finance(spark, base).stg_suppliers


def supplier_history(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 supplier history over the change feed, stored and read back."""
    tables = TableSet(spark, new_store(spark, "supplier_history"))
    return load_supplier_history(tables, Tables(spark, base)["fournisseurs_cdc"])


def invoice_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Open invoices and open ledger entries per supplier at closing."""
    return _finance(spark, base).invoice_completeness()


def stg_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Typed, de-duplicated ledger entries."""
    return _finance(spark, base).stg_ledger


def ledger_fact(spark: SparkSession, base: str) -> DataFrame:
    """Incremental ledger fact, loaded once into a fresh store."""
    fin = _finance(spark, base)
    table = StoredTable(spark, new_store(spark, "ledger_fact"))
    return load_ledger_fact(spark, table, fin.stg_ledger)


def stg_bank_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed, de-duplicated bank statement lines."""
    return _finance(spark, base).stg_bank_lines


def bank_supplier_match(spark: SparkSession, base: str) -> DataFrame:
    """Supplier behind each bank statement line."""
    finance = _finance(spark, base)
    return match_bank_lines(finance.stg_bank_lines, finance.stg_suppliers)


def supplier_feed_loads(spark: SparkSession, base: str) -> DataFrame:
    """Log of three loads: the snapshot, the whole feed, and the feed again."""
    feed, store = Tables(spark, base)["fournisseurs_cdc"], new_store(spark, "suppliers")
    for seen in (feed.where(F.col("cdc_lsn") == ZERO_LSN), feed, feed):
        load_supplier_feed(spark, store, seen)
    return StoredTable(spark, f"{store}/loads").read()


def scan_invoice_xml_job(spark: SparkSession, base: str) -> DataFrame:
    """Invoices read from landed XML files."""
    return _finance(spark, base).scan_invoice_xml


def scan_invoice_text_job(spark: SparkSession, base: str) -> DataFrame:
    """Invoices read from landed OCR-like text files."""
    return _finance(spark, base).scan_invoice_text


def stg_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Both invoice channels, typed."""
    return _finance(spark, base).stg_invoices


def invoice_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Invoices matched to ledger entries."""
    return _finance(spark, base).invoice_reconciliation


def payables_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Payables measures per invoice channel."""
    return _finance(spark, base).payables_kpis()


def payables_by_account(spark: SparkSession, base: str) -> DataFrame:
    """Gross payables by account and payment status."""
    return _finance(spark, base).payables_by_account()


def land_ledger_raw(spark: SparkSession, base: str, batch_time: str = LEDGER_BATCH_TIME) -> DataFrame:
    """Full reload of ledger entries into a raw all-text table."""
    src = Tables(spark, base)["finance_ecritures"]
    table = StoredTable(spark, new_store(spark, "raw_finance_ecritures"))
    raw = land_raw(src, LEDGER_SOURCE, batch_time)
    load_replace(table, raw)
    return table.read_or_empty(raw.schema)


def land_bank_rows(spark: SparkSession, files: DataFrame, raw_path: str, manifest_path: str) -> DataFrame:
    """Land bank statement files once each into a raw all-text table."""
    from comptoir.operators.loads import Manifest, append_once

    rows = scan_delimited(files, sep=";", encoding="cp1252", header=["Date operation", "Libelle", "Montant", "Devise"])
    return append_once(spark, raw_path, Manifest(spark, manifest_path), "releve_bancaire", rows)


def land_bank_files(spark: SparkSession, base: str) -> DataFrame:
    """Bank statement files landed once into a fresh raw table."""
    store = new_store(spark, "bank_files")
    landed = land_bank_rows(spark, Tables(spark, base).landed("releve_bancaire"), f"{store}/raw", f"{store}/manifest")
    return landed.select("Date_operation", "Libelle", "Montant", "Devise", "_source_file", "_ingested_at")


# ---- the same models in plain SQL over the raw tables, for tests ----------

SUPPLIERS_CTE = """
changes AS (
  SELECT lower(cdc_lsn) AS lsn, lower(cdc_seqval) AS seq, cdc_operation AS op,
         FournisseurID, RaisonSociale, SIREN, IBAN
  FROM fournisseurs_cdc WHERE cdc_operation <> 3),
current_suppliers AS (
  SELECT FournisseurID, RaisonSociale, SIREN, IBAN,
         CASE op WHEN 2 THEN 'insert' WHEN 4 THEN 'update_after' END AS cdc_operation, lsn AS cdc_lsn
  FROM (SELECT *, row_number() OVER (PARTITION BY FournisseurID ORDER BY lsn DESC, seq DESC) AS rn FROM changes)
  WHERE rn = 1 AND op IN (2, 4)),
suppliers AS (
  SELECT FournisseurID AS fournisseur_id, trim(RaisonSociale) AS raison_sociale,
         nullif(regexp_replace(SIREN, '\\s', '', 'g'), '') AS siren_normalise, IBAN AS iban,
         CASE WHEN nullif(regexp_replace(SIREN, '\\s', '', 'g'), '') IS NOT NULL
              THEN regexp_full_match(nullif(regexp_replace(SIREN, '\\s', '', 'g'), ''), '[0-9]{9}') END AS siren_valide
  FROM current_suppliers)"""


def _amount_sql(col: str) -> str:
    cleaned = f"replace(regexp_replace({col}, '\\s', '', 'g'), ',', '.')"
    return (
        f"CASE WHEN regexp_full_match({cleaned}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"THEN TRY_CAST({cleaned} AS DECIMAL(18,2)) END"
    )


LEDGER_CTE = SUPPLIERS_CTE + f""",
typed_ledger AS (
  SELECT EcritureID AS ecriture_id, FournisseurID AS fournisseur_id, trim(NumeroFacture) AS numero_facture,
         DateEcriture AS date_ecriture, {_amount_sql('MontantHT')} AS montant_ht_eur,
         TRY_CAST(replace(trim(TauxTVA), ',', '.') AS DECIMAL(9,4)) AS taux_tva,
         {_amount_sql('MontantTTC')} AS montant_ttc_eur,
         trim(CompteComptable) AS compte_comptable, trim(StatutPaiement) AS statut_paiement
  FROM finance_ecritures),
ledger AS (
  SELECT ecriture_id, fournisseur_id, numero_facture, date_ecriture, montant_ht_eur, taux_tva, montant_ttc_eur,
         compte_comptable, statut_paiement,
         coalesce(fournisseur_id IN (SELECT fournisseur_id FROM suppliers), false) AS fournisseur_connu
  FROM (SELECT *, row_number() OVER (PARTITION BY fournisseur_id, numero_facture, montant_ttc_eur, date_ecriture
                                     ORDER BY ecriture_id) AS rn FROM typed_ledger)
  WHERE rn = 1)"""

SUPPLIER_CDC_APPLY_SQL = f"WITH {SUPPLIERS_CTE} SELECT * FROM current_suppliers"

STG_SUPPLIERS_SQL = f"WITH {SUPPLIERS_CTE} SELECT * FROM suppliers"

SUPPLIER_CHANGES_SINCE_SQL = """
WITH kept AS (
  SELECT lower(cdc_lsn) AS cdc_lsn, lower(cdc_seqval) AS cdc_seqval,
         CASE cdc_operation WHEN 1 THEN 'delete' WHEN 2 THEN 'insert' WHEN 4 THEN 'update_after' END AS operation,
         FournisseurID, RaisonSociale, SIREN, IBAN
  FROM fournisseurs_cdc WHERE cdc_operation <> 3 AND lower(cdc_lsn) > '00000000000000000000')
SELECT *, (SELECT coalesce(max(cdc_lsn), '00000000000000000000') FROM kept) AS nouveau_curseur FROM kept"""

STG_LEDGER_SQL = f"WITH {LEDGER_CTE} SELECT * FROM ledger"

PAYABLES_BY_ACCOUNT_SQL = f"""WITH {LEDGER_CTE}
SELECT compte_comptable, statut_paiement, grouping(compte_comptable) = 1 AS est_total,
       CAST(sum(montant_ttc_eur) AS DECIMAL(18,2)) AS montant_ttc, count(*) AS nb_ecritures
FROM ledger GROUP BY GROUPING SETS ((statut_paiement, compte_comptable), (statut_paiement))"""


ZERO_CURSOR = ZERO_LSN


def load_supplier_feed(spark: SparkSession, store: str, feed: DataFrame) -> tuple[DataFrame, str]:
    """Bring the stored supplier state up to date from a change feed.

    The first load reads the whole feed, later ones the changes strictly
    after the stored cursor.  The last change per supplier wins and delete
    markers are kept, so a replay cannot undo a newer change.  ``_chargement``
    and ``_ingested_at`` tell which load wrote a supplier's winning change.
    ``store``/loads logs every load; its last row holds the cursor.  Returns
    the current suppliers and the cursor.
    """
    state_t, loads_t = StoredTable(spark, f"{store}/state"), StoredTable(spark, f"{store}/loads")
    loads, state = loads_t.read(), state_t.read()
    last = loads.orderBy(F.desc("chargement")).first() if loads is not None else None
    number, cursor = (last["chargement"] + 1, last["curseur_apres"]) if last else (1, None)
    changes = normalized_changes(feed)
    if cursor is not None:
        changes = changes.where(F.col("cdc_lsn") > F.lit(cursor))
    read, top = changes.agg(F.count(F.lit(1)), F.max("cdc_lsn")).first()
    if read or state is None:
        changes = changes.withColumns({"_chargement": F.lit(number), "_ingested_at": F.lit(datetime.now(timezone.utc))})
        merged = changes if state is None else state.unionByName(changes)
        state_t.write(apply_supplier_changes(merged, lineage=["_chargement", "_ingested_at"]))
    current, new_cursor = current_suppliers(state_t.read()), top or cursor or ZERO_LSN
    loads_t.append(spark.createDataFrame(
        [(number, cursor, read, new_cursor, current.count())],
        "chargement int, curseur_avant string, changements_lus bigint, curseur_apres string, fournisseurs bigint",
    ))
    return current, new_cursor
