"""Cross-domain marts, quality summaries, load checks and governed views."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.parsing import MONEY
from comptoir.operators.commits import TableSet
from comptoir.operators.governance import access_audit as audit_access
from comptoir.operators.governance import published_extract
from comptoir.operators.loads import StoredTable, contract_differences
from comptoir.operators.quality import duplicate_values, freshness, null_counts, ratio_pct, unaccepted_values
from comptoir.plans.finance import LEDGER_FACT_CONTRACT, Finance, load_ledger_fact, load_supplier_history
from comptoir.plans.marketing import CONTACT_SNAPSHOT_TIME, SEND_FACT_CONTRACT, Marketing, apply_suppression, load_contact_history, suppression_list
from comptoir.plans.sales import SALES_FACT_CONTRACT, Sales, load_customer_history, load_sales_fact, month_of
from comptoir.plans.stock import Stock
from comptoir.plans.support import Support
from comptoir.session import new_store
from comptoir.sources.calendar import calendar_dimension
from comptoir.tables import Tables

# Reference rates of the three drift controls, in percent.
DRIFT_BASELINES = [("Ventes", 8.9), ("Finance", 1.3), ("Marketing", 5.8)]
DRIFT_LIMIT = 10.0
# Freshness limits in days: (warn, error).
FRESHNESS_LIMITS = {
    "ventes_clients": (1, 2),
    "ventes_commandes": (1, 2),
    "ventes_remises": (7, 14),
    "releve_bancaire": (1, 3),
}
FRESHNESS_AS_OF = "2026-09-02 00:00:00"
RUN_DAY = "2026-09-01"

# Accepted values of coded columns.
ACCEPTED_VALUES = {
    ("stg_ledger", "statut_paiement"): ["PAYEE", "EN_ATTENTE", "REJETEE"],
    ("stg_ledger", "compte_comptable"): ["401100", "401200", "401300"],
    ("stg_tickets", "statut"): ["ouvert", "en_cours", "resolu", "ferme"],
    ("stg_tickets", "categorie"): ["livraison", "produit", "facturation", "autre"],
    ("stg_tickets", "priorite"): ["basse", "normale", "haute", "urgente"],
    ("stock_movement_fact", "type_mouvement"): ["ENTREE", "SORTIE", "INVENTAIRE"],
    ("stock_movement_fact", "source_mouvement"): ["SCANNER", "MANUEL", "SYNC"],
    ("send_fact", "statut"): ["ENVOYE", "OUVERT", "CLIQUE", "DESABONNE", "INCONNU"],
}


# Marts in the order they are stored, and the model that builds each.
MARTS = {
    "customer_dimension": "sales.customer_dimension",
    "sales_fact": "sales.sales_fact",
    "stg_suppliers": "finance.stg_suppliers",
    "ledger_fact": "finance.stg_ledger",
    "invoice_reconciliation": "finance.invoice_reconciliation",
    "stg_contacts": "marketing.stg_contacts",
    "send_fact": "marketing.send_fact",
    "web_events_fact": "marketing.web_events_fact",
    "campaign_performance": "marketing.campaign_performance",
    "ticket_fact": "support.ticket_fact",
    "stock_article_dimension": "stock.stock_article_dimension",
    "stock_movement_fact": "stock.stock_movement_fact",
    "calendar_dimension": "calendar",
    "budget_variance": "sales.budget_variance",
    "monthly_cross_domain_summary": "monthly_cross_domain_summary",
    "quality_scorecard": "quality_scorecard",
}

# Tracked quality flags: domain, flag, severity and description.
SCORECARD_FLAGS = [
    ("Ventes", "est_doublon_probable", "informatif",
     "Clients partageant la meme cle de nom et la meme ville (doublons probables)"),
    ("Finance", "siren_valide", "structurel",
     "Fournisseurs dont le SIREN est absent ou n'a pas neuf chiffres"),
    ("Finance", "fournisseur_connu", "structurel",
     "Ecritures dont le fournisseur est absent du referentiel"),
    ("Marketing", "contact_doublon_probable", "informatif",
     "Contacts partageant la meme adresse e-mail normalisee"),
]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


class Warehouse:
    """All domains over one set of raw tables, sharing their scans."""

    def __init__(self, tables: Tables):
        self.t = tables
        self.sales = Sales(tables)
        self.finance = Finance(tables)
        self.marketing = Marketing(tables)
        self.support = Support(tables)
        self.stock = Stock(tables)

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar_dimension(self.t.spark)

    # ---- cross-domain --------------------------------------------------

    @cached_property
    def monthly_cross_domain_summary(self) -> DataFrame:
        sends = self.marketing.send_fact.groupBy(month_of(F.col("date_envoi")).alias("m1")).agg(
            F.count_if(F.col("statut") == "CLIQUE").alias("clics"), F.count(F.lit(1)).alias("envois")
        )
        sales = self.sales.active_sales.groupBy(month_of(F.col("date_commande")).alias("m2")).agg(
            F.sum("montant_ht_eur").cast(MONEY).alias("ca_ht"), F.count(F.lit(1)).alias("nb_commandes")
        )
        spend = self.finance.stg_ledger.groupBy(month_of(F.col("date_ecriture")).alias("m3")).agg(
            F.sum("montant_ttc_eur").cast(MONEY).alias("depenses_ttc"),
            F.sum("montant_ht_eur").cast(MONEY).alias("depenses_ht"),
        )
        a = sends.join(sales, sends["m1"].eqNullSafe(sales["m2"]), "full").withColumn(
            "m12", F.coalesce("m1", "m2")
        )
        b = a.join(spend, a["m12"].eqNullSafe(spend["m3"]), "full")
        return b.select(
            F.coalesce("m12", "m3").alias("mois"),
            "clics",
            "envois",
            "ca_ht",
            "nb_commandes",
            "depenses_ttc",
            "depenses_ht",
            F.round(F.col("ca_ht") - F.col("depenses_ttc"), 2).cast(MONEY).alias("marge_brute_approx"),
            (F.col("ca_ht") - F.col("depenses_ht")).cast(MONEY).alias("marge_ht"),
        ).orderBy(F.col("mois").asc_nulls_last())

    def executive_kpis(self) -> DataFrame:
        s = self.monthly_cross_domain_summary
        z = F.lit(0)
        agg = s.agg(
            F.coalesce(F.sum("ca_ht"), z).cast(MONEY).alias("ca_ht"),
            F.coalesce(F.sum("clics"), z).cast("bigint").alias("clics"),
            F.coalesce(F.sum("envois"), z).cast("bigint").alias("envois"),
            F.coalesce(F.sum("depenses_ht"), z).cast(MONEY).alias("depenses_ht"),
        )
        return agg.select(
            "ca_ht",
            "clics",
            "envois",
            _ratio(F.col("clics"), F.col("envois")).alias("taux_clic"),
            "depenses_ht",
            (F.col("ca_ht") - F.col("depenses_ht")).cast(MONEY).alias("marge_ht"),
            _ratio(F.col("ca_ht") - F.col("depenses_ht"), F.col("ca_ht")).alias("marge_pct"),
        ).select("ca_ht", "clics", "envois", "taux_clic", "depenses_ht", "marge_ht", "marge_pct")

    def latest_period(self) -> DataFrame:
        s = self.monthly_cross_domain_summary.where(F.col("mois").isNotNull() & F.col("ca_ht").isNotNull())
        return s.orderBy(F.col("mois").desc()).limit(1).select("mois", "ca_ht", "depenses_ttc", "depenses_ht", "clics")

    def profit_and_loss(self) -> DataFrame:
        sales = self.sales.active_sales.where(F.col("date_commande").isNotNull()).groupBy(
            month_of(F.col("date_commande")).alias("mois")
        ).agg(F.sum("montant_ht_eur").alias("ca"))
        buys = self.finance.stg_ledger.where(F.col("date_ecriture").isNotNull()).groupBy(
            month_of(F.col("date_ecriture")).alias("mois")
        ).agg(F.sum("montant_ht_eur").alias("ach"))
        j = sales.join(buys, "mois", "full")
        ca = F.coalesce(F.col("ca"), F.lit(0)).cast(MONEY)
        ach = F.coalesce(F.col("ach"), F.lit(0)).cast(MONEY)
        res = (ca - ach).cast(MONEY)
        w = Window.partitionBy(F.substring("mois", 1, 4)).orderBy("mois").rowsBetween(Window.unboundedPreceding, 0)
        return j.select(
            "mois",
            ca.alias("ca_ht"),
            ach.alias("achats_ht"),
            res.alias("resultat"),
            _ratio(res, ca).alias("marge_pct"),
            F.sum(res).over(w).cast(MONEY).alias("resultat_cumul_annee"),
        )

    def weekly_digest(self) -> DataFrame:
        net = self.sales.sales_fact.where(F.col("statut") == "VALIDEE").agg(
            F.lit("ca_net_validees").alias("metrique"),
            F.sum("montant_net_eur").cast(MONEY).alias("valeur"),
            F.lit(None).cast("bigint").alias("total"),
        )
        rec = self.finance.invoice_reconciliation.groupBy("canal").agg(
            F.count_if(F.col("rapprochee")).cast(MONEY).alias("valeur"), F.count(F.lit(1)).alias("total")
        ).select(F.concat(F.lit("rapprochement_"), F.col("canal")).alias("metrique"), "valeur", "total")
        coh = self.marketing.campaign_performance.agg(
            F.lit("campagnes_coherentes").alias("metrique"),
            F.count_if(F.col("coherent_avec_mysql")).cast(MONEY).alias("valeur"),
            F.count(F.lit(1)).alias("total"),
        )
        return net.unionByName(rec).unionByName(coh)

    # ---- quality -------------------------------------------------------

    @cached_property
    def quality_scorecard(self) -> DataFrame:
        frames = [
            (self.sales.customer_dimension, F.col("est_doublon_probable")),
            (self.finance.stg_suppliers, ~F.coalesce(F.col("siren_valide"), F.lit(False))),
            (self.finance.stg_ledger, ~F.col("fournisseur_connu")),
            (self.marketing.stg_contacts, F.col("contact_doublon_probable")),
        ]
        parts = []
        for (dom, flag, sev, desc), (df, cond) in zip(SCORECARD_FLAGS, frames):
            agg = df.agg(F.count(F.lit(1)).alias("lignes_totales"), F.count_if(cond).alias("lignes_flaguees"))
            parts.append(agg.select(
                F.lit(f"{dom}.{flag}").alias("flag_id"),
                F.lit(dom).alias("domaine"),
                F.lit(flag).alias("flag"),
                F.lit(desc).alias("description"),
                F.lit(sev).alias("severite"),
                "lignes_totales",
                "lignes_flaguees",
                ratio_pct(F.col("lignes_flaguees"), F.col("lignes_totales"), 2).alias("pct_flague"),
            ))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def quality_drift(self) -> DataFrame:
        specs = {
            "Ventes": (self.sales.stg_customers, F.col("est_doublon_probable")),
            "Finance": (self.finance.stg_suppliers, ~F.coalesce(F.col("siren_valide"), F.lit(False))),
            "Marketing": (self.marketing.stg_contacts, F.col("contact_doublon_probable")),
        }
        parts = []
        for name, ref in DRIFT_BASELINES:
            df, cond = specs[name]
            agg = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(cond).alias("k"))
            taux = ratio_pct(F.col("k"), F.col("n"), 1)
            refc = F.lit(ref).cast("decimal(9,1)")
            gap = F.abs(taux - refc).cast("decimal(9,1)")
            parts.append(agg.select(
                F.lit(name).alias("controle"),
                taux.alias("taux"),
                refc.alias("reference"),
                gap.alias("ecart"),
                F.when(taux.isNull(), None).when(gap > F.lit(DRIFT_LIMIT), "DERIVE").otherwise("OK").alias("statut"),
            ))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def conformity_rate(self) -> DataFrame:
        agg = self.quality_scorecard.rollup("domaine").agg(
            F.sum("lignes_totales").cast("bigint").alias("lignes_totales"),
            F.sum("lignes_flaguees").cast("bigint").alias("lignes_flaguees"),
        )
        return agg.select(
            "domaine",
            "lignes_totales",
            "lignes_flaguees",
            F.when(F.col("lignes_totales") != 0, F.lit(1.0) - F.col("lignes_flaguees") / F.col("lignes_totales")).cast("double").alias("taux_conformite"),
        )

    def source_freshness(self, as_of: str = FRESHNESS_AS_OF) -> DataFrame:
        src = [
            ("ventes_clients", self.t["ventes_clients"], "_ingested_at"),
            ("ventes_commandes", self.t["ventes_commandes"], "_ingested_at"),
            ("ventes_remises", self.t["ventes_remises"], "_ingested_at"),
            ("releve_bancaire", self.t.landed("releve_bancaire"), "recu_le"),
        ]
        return freshness([(n, df, c, *FRESHNESS_LIMITS[n]) for n, df, c in src], as_of)

    def readiness_gate(self, run_day: str = RUN_DAY) -> DataFrame:
        day = F.lit(run_day).cast("date")
        files = self.t["fichiers_entrants"]
        witnesses = [
            ("ventes", self.t["ventes_commandes"].agg(F.max("_ingested_at").alias("t")), lambda c: F.to_date(c)),
            ("finance", files.where(F.col("flux") == "facturx").agg(F.max("recu_le").alias("t")), lambda c: F.to_date(c)),
            ("marketing", files.where(F.col("flux") == "evenements_web").agg(F.max("recu_le").alias("t")), lambda c: F.to_date(c)),
            ("support", self.t["support_tickets"].agg(F.max("_source_file").alias("t")),
             lambda c: F.try_to_date(F.regexp_extract(c, r"(\d{8})", 1), "yyyyMMdd")),
            ("stock", self.t["stock_mouvements"].agg(F.max("DATE_MVT").alias("t")),
             lambda c: F.date_add(F.to_date(c), 1)),
        ]
        parts = [
            df.select(F.lit(name).alias("domaine"), F.coalesce(load(F.col("t")) == day, F.lit(False)).alias("pret"))
            for name, df, load in witnesses
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        every = out.agg(F.lit("tous").alias("domaine"), F.bool_and("pret").alias("pret"))
        return out.unionByName(every)

    def not_null_checks(self) -> DataFrame:
        return null_counts([
            ("stg_customers", self.sales.stg_customers, ["clicod"]),
            ("stg_orders", self.sales.stg_orders, ["cmdnum", "clicod"]),
            ("stg_suppliers", self.finance.stg_suppliers, ["fournisseur_id"]),
            ("stg_ledger", self.finance.stg_ledger, ["ecriture_id", "date_ecriture"]),
            ("stg_contacts", self.marketing.stg_contacts, ["contact_id"]),
            ("send_fact", self.marketing.send_fact, ["envoi_id", "campagne_id"]),
            ("stg_tickets", self.support.stg_tickets, ["ticket_id", "statut"]),
            ("stock_article_dimension", self.stock.stock_article_dimension, ["article_id"]),
            ("stock_movement_fact", self.stock.stock_movement_fact, ["mouvement_id", "article_id"]),
            ("calendar_dimension", self.calendar, ["date_jour"]),
        ])

    def unique_checks(self) -> DataFrame:
        return duplicate_values([
            ("stg_customers", self.sales.stg_customers, "clicod"),
            ("stg_discounts", self.sales.stg_discounts, "client_nom_saisi"),
            ("stg_suppliers", self.finance.stg_suppliers, "fournisseur_id"),
            ("stg_ledger", self.finance.stg_ledger, "ecriture_id"),
            ("stg_contacts", self.marketing.stg_contacts, "contact_id"),
            ("send_fact", self.marketing.send_fact, "envoi_id"),
            ("stg_tickets", self.support.stg_tickets, "ticket_id"),
            ("stock_article_dimension", self.stock.stock_article_dimension, "article_id"),
            ("stock_movement_fact", self.stock.stock_movement_fact, "mouvement_id"),
            ("calendar_dimension", self.calendar, "date_jour"),
            ("campaign_engagement", self.marketing.campaign_engagement(), "campagne_id"),
        ])

    def accepted_values_checks(self) -> DataFrame:
        frames = {
            "stg_ledger": self.finance.stg_ledger,
            "stg_tickets": self.support.stg_tickets,
            "stock_movement_fact": self.stock.stock_movement_fact,
            "send_fact": self.marketing.send_fact,
        }
        return unaccepted_values([(t, frames[t], c, vals) for (t, c), vals in ACCEPTED_VALUES.items()])

    def schema_contract_check(self) -> DataFrame:
        a = contract_differences(self.sales.sales_fact, "sales_fact", SALES_FACT_CONTRACT)
        b = contract_differences(self.finance.stg_ledger, "ledger_fact", LEDGER_FACT_CONTRACT)
        c = contract_differences(self.marketing.send_fact, "send_fact", SEND_FACT_CONTRACT)
        return a.unionByName(b).unionByName(c)

    # ---- governance ----------------------------------------------------

    def _place(self, mart: str) -> tuple[object, str]:
        owner, _, attribute = MARTS[mart].rpartition(".")
        return (getattr(self, owner) if owner else self), attribute

    def mart(self, name: str) -> DataFrame:
        found = getattr(*self._place(name))
        return found() if callable(found) else found

    def governed_marts(self) -> dict[str, DataFrame]:
        return {name: self.mart(name) for name in MARTS}

    def store_marts(self, store: str) -> dict[str, DataFrame]:
        """Store every mart under ``store``; later marts read the stored ones.

        The sales and ledger facts only take what is new since the last run.
        """
        stored = {}
        for name in MARTS:
            path = f"{store}/{name}"
            if name == "sales_fact":
                stored[name] = load_sales_fact(TableSet(self.t.spark, path), self.sales.stg_orders, self.sales.customer_dimension)
            elif name == "ledger_fact":
                stored[name] = load_ledger_fact(self.t.spark, StoredTable(self.t.spark, path), self.finance.stg_ledger)
            else:
                table = StoredTable(self.t.spark, path)
                table.write(self.mart(name))
                stored[name] = table.read()
            owner, attribute = self._place(name)
            if not callable(getattr(type(owner), attribute, None)):
                setattr(owner, attribute, stored[name])
        return stored

    def failed_checks(self) -> DataFrame:
        """Not-null, unique and accepted-value checks that fail, one row each."""
        nulls = self.not_null_checks().where("not passe").selectExpr(
            "'not_null' AS controle", "table_name", "column_name", "cast(null AS string) AS valeur", "nulls AS lignes"
        )
        repeated = self.unique_checks().selectExpr("'unique' AS controle", "table_name", "column_name", "valeur", "occurrences AS lignes")
        other = self.accepted_values_checks().selectExpr("'accepted_values' AS controle", "table_name", "column_name", "valeur", "lignes")
        return nulls.unionByName(repeated).unionByName(other)

    def ticket_order_link(self) -> DataFrame:
        orders = self.sales.sales_fact.where("cmdnum is not null").groupBy("cmdnum").agg(
            F.count(F.lit(1)).alias("nb_lignes"),
            F.sum("montant_net_eur").cast(MONEY).alias("montant_net_eur"),
            F.min("date_commande").alias("__first"),
        )
        tickets = self.support.ticket_fact.where("numero_commande is not null")
        return tickets.join(orders, tickets["numero_commande"] == orders["cmdnum"], "left").select(
            "ticket_id", "numero_commande", "categorie", "statut",
            F.col("cmdnum").isNotNull().alias("commande_trouvee"),
            F.coalesce("nb_lignes", F.lit(0)).alias("nb_lignes"),
            "montant_net_eur",
            F.date_diff(F.col("date_creation").cast("date"), "__first").alias("jours_depuis_commande"),
        )

    def access_audit(self) -> DataFrame:
        return audit_access(self.governed_marts())


def _wh(spark: SparkSession, base: str) -> Warehouse:
    return Warehouse(Tables(spark, base))


def monthly_cross_domain_summary(spark: SparkSession, base: str) -> DataFrame:
    """Monthly figures of every domain, aligned by month."""
    return _wh(spark, base).monthly_cross_domain_summary


def executive_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Management headline figures."""
    return _wh(spark, base).executive_kpis()


def latest_period(spark: SparkSession, base: str) -> DataFrame:
    """Figures of the last month with sales."""
    return _wh(spark, base).latest_period()


def profit_and_loss(spark: SparkSession, base: str) -> DataFrame:
    """Monthly profit and loss with a year-to-date result."""
    return _wh(spark, base).profit_and_loss()


def weekly_digest(spark: SparkSession, base: str) -> DataFrame:
    """Cross-domain digest lines."""
    return _wh(spark, base).weekly_digest()


def quality_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Tracked quality flags with their rates."""
    return _wh(spark, base).quality_scorecard


def quality_drift(spark: SparkSession, base: str) -> DataFrame:
    """Quality rates against their baselines."""
    return _wh(spark, base).quality_drift()


def conformity_rate(spark: SparkSession, base: str) -> DataFrame:
    """Conformity rate per domain and overall."""
    return _wh(spark, base).conformity_rate()


def source_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Age of the newest load per raw source."""
    return _wh(spark, base).source_freshness()


def readiness_gate(spark: SparkSession, base: str) -> DataFrame:
    """Whether every domain was loaded on the run day."""
    return _wh(spark, base).readiness_gate()


def not_null_checks(spark: SparkSession, base: str) -> DataFrame:
    """NULL counts of declared not-null columns."""
    return _wh(spark, base).not_null_checks()


def unique_checks(spark: SparkSession, base: str) -> DataFrame:
    """Repeated values of declared unique columns."""
    return _wh(spark, base).unique_checks()


def accepted_values_checks(spark: SparkSession, base: str) -> DataFrame:
    """Values outside accepted sets."""
    return _wh(spark, base).accepted_values_checks()


def schema_contract_check(spark: SparkSession, base: str) -> DataFrame:
    """Differences between contracted marts and their contracts."""
    return _wh(spark, base).schema_contract_check()


def access_audit(spark: SparkSession, base: str) -> DataFrame:
    """Visible rows per role and mart."""
    return _wh(spark, base).access_audit()


def ticket_order_link(spark: SparkSession, base: str) -> DataFrame:
    """Support tickets with the orders they cite."""
    return _wh(spark, base).ticket_order_link()


def refresh_warehouse(warehouse: Warehouse, store: str, run_time: str = CONTACT_SNAPSHOT_TIME) -> DataFrame:
    """Bring the stored warehouse under ``store`` up to date.

    People erased by ``erase_subject`` with this store are erased from the
    contacts first, for every model that reads them.
    Histories come next, then every mart, then the data tests on what was
    stored; ``store``/failed_tests lists the tests that failed.  Returns the
    size of each mart.
    """
    tables = warehouse.t
    spark = tables.spark
    load_customer_history(TableSet(spark, f"{store}/customer_history"), tables["ventes_clients"])
    load_supplier_history(TableSet(spark, f"{store}/supplier_history"), tables["fournisseurs_cdc"])
    erased = suppression_list(spark, store)
    if erased is not None:
        tables.put("marketing_contacts", apply_suppression(tables["marketing_contacts"], erased))
    load_contact_history(StoredTable(spark, f"{store}/contact_history"), tables["marketing_contacts"], run_time, erased)
    marts = warehouse.store_marts(store)
    StoredTable(spark, f"{store}/failed_tests").write(warehouse.failed_checks())
    sizes = [df.agg(F.count(F.lit(1)).alias("lignes")).select(F.lit(name).alias("mart"), "lignes") for name, df in marts.items()]
    return reduce(DataFrame.union, sizes)


def warehouse_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Size of every mart after a refresh into a fresh store."""
    return refresh_warehouse(_wh(spark, base), new_store(spark, "warehouse"))


def role_filtered_sales(spark: SparkSession, base: str, role: str = "commercial") -> DataFrame:
    """Sales fact rows of the extract published for one role."""
    return published_extract("sales_fact", _wh(spark, base).sales.sales_fact, role, new_store(spark, "sales_extracts"))


def supplier_management_view(spark: SparkSession, base: str, role: str = "direction") -> DataFrame:
    """Suppliers of the extract published for management, without the IBAN."""
    return published_extract("stg_suppliers", _wh(spark, base).finance.stg_suppliers, role, new_store(spark, "supplier_extracts"))


def sales_by_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Sales rolled up by year, quarter and month on the calendar."""
    w = _wh(spark, base)
    return w.sales.sales_by_calendar(w.calendar)


# ---- the same model in plain SQL over the raw tables, for tests -----------

def _monthly_summary_sql() -> str:
    from comptoir.plans.finance import LEDGER_CTE
    from comptoir.plans.marketing import SEND_FACT_CTE
    from comptoir.plans.sales import ORDERS_CTE

    return f"""WITH {ORDERS_CTE}, {LEDGER_CTE}, {SEND_FACT_CTE},
s AS (SELECT strftime(date_envoi, '%Y-%m') AS mois, count(*) FILTER (WHERE statut = 'CLIQUE') AS clics,
             count(*) AS envois FROM send_fact GROUP BY 1),
v AS (SELECT strftime(date_commande, '%Y-%m') AS mois, CAST(sum(montant_ht_eur) AS DECIMAL(18,2)) AS ca_ht,
             count(*) AS nb_commandes FROM active_orders GROUP BY 1),
d AS (SELECT strftime(date_ecriture, '%Y-%m') AS mois, CAST(sum(montant_ttc_eur) AS DECIMAL(18,2)) AS depenses_ttc,
             CAST(sum(montant_ht_eur) AS DECIMAL(18,2)) AS depenses_ht FROM ledger GROUP BY 1),
sv AS (SELECT coalesce(s.mois, v.mois) AS mois, clics, envois, ca_ht, nb_commandes
       FROM s FULL JOIN v ON s.mois IS NOT DISTINCT FROM v.mois)
SELECT coalesce(sv.mois, d.mois) AS mois, clics, envois, ca_ht, nb_commandes, depenses_ttc, depenses_ht,
       CAST(round(ca_ht - depenses_ttc, 2) AS DECIMAL(18,2)) AS marge_brute_approx,
       CAST(ca_ht - depenses_ht AS DECIMAL(18,2)) AS marge_ht
FROM sv FULL JOIN d ON sv.mois IS NOT DISTINCT FROM d.mois
ORDER BY 1 NULLS LAST"""


MONTHLY_CROSS_DOMAIN_SUMMARY_SQL = _monthly_summary_sql()


def _profit_and_loss_sql() -> str:
    from comptoir.plans.finance import LEDGER_CTE
    from comptoir.plans.sales import ORDERS_CTE

    return f"""WITH {ORDERS_CTE}, {LEDGER_CTE},
v AS (SELECT strftime(date_commande, '%Y-%m') AS mois, sum(montant_ht_eur) AS ca
      FROM active_orders WHERE date_commande IS NOT NULL GROUP BY 1),
a AS (SELECT strftime(date_ecriture, '%Y-%m') AS mois, sum(montant_ht_eur) AS ach
      FROM ledger WHERE date_ecriture IS NOT NULL GROUP BY 1),
m AS (SELECT coalesce(v.mois, a.mois) AS mois, CAST(coalesce(ca, 0) AS DECIMAL(18,2)) AS ca_ht,
             CAST(coalesce(ach, 0) AS DECIMAL(18,2)) AS achats_ht
      FROM v FULL JOIN a ON v.mois = a.mois)
SELECT mois, ca_ht, achats_ht, CAST(ca_ht - achats_ht AS DECIMAL(18,2)) AS resultat,
       CASE WHEN ca_ht <> 0 THEN CAST(ca_ht - achats_ht AS DOUBLE) / CAST(ca_ht AS DOUBLE) END AS marge_pct,
       CAST(sum(ca_ht - achats_ht) OVER (PARTITION BY substr(mois, 1, 4) ORDER BY mois
                                         ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS resultat_cumul_annee
FROM m"""


PROFIT_AND_LOSS_SQL = _profit_and_loss_sql()

EXECUTIVE_KPIS_SQL = f"""
SELECT CAST(coalesce(sum(ca_ht), 0) AS DECIMAL(18,2)) AS ca_ht, CAST(coalesce(sum(clics), 0) AS BIGINT) AS clics,
       CAST(coalesce(sum(envois), 0) AS BIGINT) AS envois,
       CASE WHEN coalesce(sum(envois), 0) <> 0 THEN coalesce(sum(clics), 0) / sum(envois) END AS taux_clic,
       CAST(coalesce(sum(depenses_ht), 0) AS DECIMAL(18,2)) AS depenses_ht,
       CAST(coalesce(sum(ca_ht), 0) - coalesce(sum(depenses_ht), 0) AS DECIMAL(18,2)) AS marge_ht,
       CASE WHEN coalesce(sum(ca_ht), 0) <> 0
            THEN CAST(coalesce(sum(ca_ht), 0) - coalesce(sum(depenses_ht), 0) AS DOUBLE) / CAST(sum(ca_ht) AS DOUBLE) END AS marge_pct
FROM ({MONTHLY_CROSS_DOMAIN_SUMMARY_SQL}) s"""

LATEST_PERIOD_SQL = f"""
SELECT mois, ca_ht, depenses_ttc, depenses_ht, clics
FROM ({MONTHLY_CROSS_DOMAIN_SUMMARY_SQL}) s
WHERE mois IS NOT NULL AND ca_ht IS NOT NULL ORDER BY mois DESC LIMIT 1"""


def _quality_drift_sql() -> str:
    from comptoir.plans.finance import SUPPLIERS_CTE
    from comptoir.plans.marketing import STG_CONTACTS_SQL
    from comptoir.plans.sales import CUSTOMERS_CTE

    def part(name, ref, table, cond):
        taux = f"CAST(round(100.0 * (count(*) FILTER (WHERE {cond})) / nullif(count(*), 0), 1) AS DECIMAL(9,1))"
        return (
            f"SELECT '{name}' AS controle, {taux} AS taux, CAST({ref} AS DECIMAL(9,1)) AS reference, "
            f"CAST(abs({taux} - {ref}) AS DECIMAL(9,1)) AS ecart, "
            f"CASE WHEN {taux} IS NULL THEN NULL WHEN abs({taux} - {ref}) > 10 THEN 'DERIVE' ELSE 'OK' END AS statut "
            f"FROM {table}"
        )

    return (
        f"WITH {CUSTOMERS_CTE}, {SUPPLIERS_CTE}, contacts AS ({STG_CONTACTS_SQL}) "
        + part("Ventes", 8.9, "customers", "est_doublon_probable")
        + " UNION ALL "
        + part("Finance", 1.3, "suppliers", "siren_valide IS NOT TRUE")
        + " UNION ALL "
        + part("Marketing", 5.8, "contacts", "contact_doublon_probable")
    )


QUALITY_DRIFT_SQL = _quality_drift_sql()


def _scorecard_sql() -> str:
    from comptoir.plans.finance import LEDGER_CTE
    from comptoir.plans.marketing import STG_CONTACTS_SQL
    from comptoir.plans.sales import CUSTOMERS_CTE

    sources = [
        ("customers", "est_doublon_probable"),
        ("suppliers", "siren_valide IS NOT TRUE"),
        ("ledger", "fournisseur_connu = false"),
        ("contacts", "contact_doublon_probable"),
    ]
    parts = []
    for (dom, flag, sev, desc), (table, cond) in zip(SCORECARD_FLAGS, sources):
        d = desc.replace("'", "''")
        parts.append(
            f"SELECT '{dom}.{flag}' AS flag_id, '{dom}' AS domaine, '{flag}' AS flag, '{d}' AS description, "
            f"'{sev}' AS severite, count(*) AS lignes_totales, count(*) FILTER (WHERE {cond}) AS lignes_flaguees, "
            f"CAST(CASE WHEN count(*) > 0 THEN round(100.0 * (count(*) FILTER (WHERE {cond})) / count(*), 2) END AS DECIMAL(9,2)) AS pct_flague "
            f"FROM {table}"
        )
    return f"WITH {CUSTOMERS_CTE}, {LEDGER_CTE}, contacts AS ({STG_CONTACTS_SQL}) " + " UNION ALL ".join(parts)


QUALITY_SCORECARD_SQL = _scorecard_sql()

CONFORMITY_RATE_SQL = f"""
SELECT domaine, CAST(sum(lignes_totales) AS BIGINT) AS lignes_totales, CAST(sum(lignes_flaguees) AS BIGINT) AS lignes_flaguees,
       CASE WHEN sum(lignes_totales) <> 0 THEN 1 - sum(lignes_flaguees) / sum(lignes_totales) END AS taux_conformite
FROM ({QUALITY_SCORECARD_SQL}) q GROUP BY ROLLUP (domaine)"""


def _not_null_sql() -> str:
    from comptoir.plans.finance import LEDGER_CTE
    from comptoir.plans.marketing import SEND_FACT_CTE, STG_CONTACTS_SQL
    from comptoir.plans.sales import ORDERS_CTE
    from comptoir.plans.stock import STOCK_ARTICLES_CTE, STOCK_MOVEMENTS_CTE
    from comptoir.plans.support import TICKETS_CTE
    from comptoir.sources.calendar import CALENDAR_END, CALENDAR_START

    checks = [
        ("stg_customers", "customers", "clicod"), ("stg_orders", "orders", "cmdnum"), ("stg_orders", "orders", "clicod"),
        ("stg_suppliers", "suppliers", "fournisseur_id"), ("stg_ledger", "ledger", "ecriture_id"),
        ("stg_ledger", "ledger", "date_ecriture"), ("stg_contacts", "contacts", "contact_id"),
        ("send_fact", "send_fact", "envoi_id"), ("send_fact", "send_fact", "campagne_id"),
        ("stg_tickets", "tickets", "ticket_id"), ("stg_tickets", "tickets", "statut"),
        ("stock_article_dimension", "articles", "article_id"), ("stock_movement_fact", "movements", "mouvement_id"),
        ("stock_movement_fact", "movements", "article_id"), ("calendar_dimension", "calendar", "date_jour"),
    ]
    body = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {src}"
        for t, src, c in checks
    )
    return (
        f"WITH {ORDERS_CTE}, {LEDGER_CTE}, {SEND_FACT_CTE}, {TICKETS_CTE}, {STOCK_ARTICLES_CTE}, {STOCK_MOVEMENTS_CTE}, "
        f"contacts AS ({STG_CONTACTS_SQL}), "
        f"calendar AS (SELECT CAST(d AS DATE) AS date_jour FROM generate_series(DATE '{CALENDAR_START}', DATE '{CALENDAR_END}', INTERVAL 1 DAY) g(d)), "
        f"counts AS ({body}) SELECT table_name, column_name, nulls, nulls = 0 AS passe FROM counts"
    )


NOT_NULL_CHECKS_SQL = _not_null_sql()


def _accepted_values_sql() -> str:
    from comptoir.plans.finance import LEDGER_CTE
    from comptoir.plans.marketing import SEND_FACT_CTE
    from comptoir.plans.stock import STOCK_MOVEMENTS_CTE
    from comptoir.plans.support import TICKETS_CTE

    src = {"stg_ledger": "ledger", "stg_tickets": "tickets", "stock_movement_fact": "movements", "send_fact": "send_fact"}
    parts = []
    for (table, col), values in ACCEPTED_VALUES.items():
        vals = ", ".join(f"'{v}'" for v in values)
        parts.append(
            f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS valeur, count(*) AS lignes "
            f"FROM {src[table]} WHERE {col} IS NOT NULL AND {col} NOT IN ({vals}) GROUP BY {col}"
        )
    return f"WITH {LEDGER_CTE}, {SEND_FACT_CTE}, {TICKETS_CTE}, {STOCK_MOVEMENTS_CTE} " + " UNION ALL ".join(parts)


ACCEPTED_VALUES_CHECKS_SQL = _accepted_values_sql()
