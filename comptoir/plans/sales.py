"""Sales: customers, discount grids, order lines, the sales fact and budget."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.parsing import (
    MONEY,
    RATE,
    cents_to_amount,
    guarded_numeric,
    parse_date_fallback,
)
from comptoir.functions.rules import ORDER_STATUS_RULES, prefix_rules
from comptoir.functions.text import match_key, nullif_empty
from comptoir.operators.commits import TableSet
from comptoir.operators.components import connected_components
from comptoir.operators.dedup import flag_shared_key, keep_first
from comptoir.operators.history import StoredHistory
from comptoir.operators.joins import flag_known, fuzzy_best_match
from comptoir.operators.loads import cursor_value, enforce_contract, keep, refuse_schema_change
from comptoir.session import new_store
from comptoir.sources.csv_files import scan_delimited
from comptoir.sources.fixed_width import ORDER_LINE_SPEC, scan_fixed_width
from comptoir.sources.landed import keep_latest_file
from comptoir.tables import Tables

# Similarity at or above which a discount is attributed to a customer.
DISCOUNT_MATCH_THRESHOLD = 0.5
# Landed path of the monthly sales budget.
BUDGET_PATH = "seeds/budget_ventes_2026.csv"

SALES_FACT_CONTRACT = [
    ("clicod", "string"),
    ("cmdnum", "string"),
    ("date_commande", "date"),
    ("artcod", "string"),
    ("qte_commandee", "int"),
    ("prix_unitaire_eur", "decimal(18,2)"),
    ("montant_ht_eur", "decimal(18,2)"),
    ("statut", "string"),
    ("_source_file", "string"),
    ("_ingested_at", "timestamp"),
    ("client_connu", "boolean"),
    ("remise_pct", "decimal(9,4)"),
    ("montant_net_eur", "decimal(18,2)"),
]


def stage_customers(raw: DataFrame) -> DataFrame:
    """Customers of the latest full export, with match key and duplicate flag.

    Only rows of the greatest export file name count.  A row is a probable
    duplicate when its (match key, city) pair occurs on more than one row.
    """
    cur = keep_latest_file(raw).select(
        F.upper(F.trim("CLICOD")).alias("clicod"),
        F.col("CLINOM").alias("clinom"),
        match_key(F.col("CLINOM")).alias("clinom_normalise"),
        F.col("CLIVIL").alias("clivil"),
        F.col("CLICP").alias("clicp"),
        "_source_file",
        "_ingested_at",
    )
    return flag_shared_key(cur, ["clinom_normalise", "clivil"], "est_doublon_probable")


def type_orders(raw: DataFrame) -> DataFrame:
    """Typed order lines with two date formats, euros and canonical status."""
    date, derived = parse_date_fallback(F.col("CMDDAT"))
    return raw.select(
        F.upper(F.trim("CLICOD")).alias("clicod"),
        F.trim("CMDNUM").alias("cmdnum"),
        date.alias("date_commande"),
        derived.alias("date_format_derive"),
        F.trim("ARTCOD").alias("artcod"),
        F.trim("QTECMD").try_cast("int").alias("qte_commandee"),
        cents_to_amount(F.col("PRIXUN")).alias("prix_unitaire_eur"),
        cents_to_amount(F.col("MTTHT")).alias("montant_ht_eur"),
        prefix_rules(F.col("STCMD"), ORDER_STATUS_RULES, "INCONNU").alias("statut"),
        "_source_file",
        "_ingested_at",
    )


def stage_orders(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Typed order lines with a flag telling whether the customer is known."""
    return flag_known(type_orders(raw), "clicod", customers, "clicod", "client_connu")


def stage_discounts(raw: DataFrame) -> DataFrame:
    """One discount per typed customer name, the newest workbook winning.

    The winner is chosen before validity, so a broken newer value hides a
    good older one.
    """
    rows = raw.select(
        F.trim("Client").alias("client_nom_saisi"),
        "Remise",
        "Commentaire",
        "Valable_jusqu_au",
        "_source_file",
        "_ingested_at",
    )
    order = [
        F.col("_source_file").contains("v4").desc(),
        F.col("_ingested_at").desc(),
        F.col("Remise").asc_nulls_last(),
        F.col("_source_file").asc_nulls_last(),
        F.col("Commentaire").asc_nulls_last(),
        F.col("Valable_jusqu_au").asc_nulls_last(),
    ]
    win = keep_first(rows, ["client_nom_saisi"], order)
    valid, pct = guarded_numeric(F.col("Remise"), RATE)
    return win.select(
        "client_nom_saisi",
        match_key(F.col("client_nom_saisi")).alias("client_nom_normalise"),
        valid.alias("remise_valide"),
        pct.alias("remise_pct"),
        nullif_empty(F.trim("Commentaire")).alias("commentaire"),
        nullif_empty(F.trim("Valable_jusqu_au")).alias("valable_jusquau"),
        F.col("_source_file").alias("source_retenue"),
        "_ingested_at",
    )


def customer_dimension_from(customers: DataFrame, discounts: DataFrame, threshold: float = DISCOUNT_MATCH_THRESHOLD) -> DataFrame:
    """Attach to each customer the most similar valid discount name."""
    candidates = discounts.where(F.col("remise_valide") & F.col("client_nom_normalise").isNotNull())
    best = fuzzy_best_match(
        customers,
        "clinom_normalise",
        candidates,
        "client_nom_normalise",
        ["client_nom_saisi"],
        ["client_nom_saisi", "remise_pct"],
        score="remise_score_confiance",
    )
    out = customers.join(best, customers["clinom_normalise"].eqNullSafe(best["clinom_normalise"]), "left")
    ok = F.col("remise_score_confiance") >= threshold
    return out.select(
        customers["clicod"],
        customers["clinom"],
        customers["clivil"],
        customers["clicp"],
        customers["est_doublon_probable"],
        F.when(ok, F.col("remise_pct")).cast(RATE).alias("remise_pct"),
        F.when(ok, F.col("client_nom_saisi")).alias("remise_source_nom"),
        F.col("remise_score_confiance").cast("double").alias("remise_score_confiance"),
    )


def firms_of_codes(customers: DataFrame) -> DataFrame:
    """The firm of every customer code: ``clicod`` and ``firme``.

    Codes that share a match key and a city are one firm, and so are codes
    tied by any chain of such pairs.  A firm is named by its smallest code.
    Each code is tied to the smallest code of its pair, so a name that very
    many codes share costs one link per code.
    """
    codes = customers.select("clicod", "clinom_normalise", "clivil").distinct()
    least = codes.groupBy("clinom_normalise", "clivil").agg(F.min("clicod").alias("b"))
    tied = codes.alias("c").join(
        least.alias("l"),
        F.col("c.clinom_normalise").eqNullSafe(F.col("l.clinom_normalise")) & F.col("c.clivil").eqNullSafe(F.col("l.clivil")),
    )
    roots = connected_components(tied.select(F.col("clicod").alias("a"), "b"))
    return codes.select("clicod").distinct().join(roots, F.col("clicod") == F.col("a"), "left").select(
        "clicod", F.coalesce("b", "clicod").alias("firme")
    )


def latest_order_versions(orders: DataFrame) -> DataFrame:
    """Per order number, every row carrying its greatest load time.

    ``rank() = 1`` keeps all rows of the newest load (a line repeated in
    that file stays twice) and lets Spark drop superseded versions before
    the shuffle.  NULL load times rank last.
    """
    w = Window.partitionBy("cmdnum").orderBy(F.col("_ingested_at").desc_nulls_last())
    return orders.withColumn("__r", F.rank().over(w)).where(F.col("__r") == 1).drop("__r")


def sales_fact_from(orders: DataFrame, dimension: DataFrame) -> DataFrame:
    """Sales fact rows for staged orders: discount by customer and net amount.

    Orders are joined to one discount per customer code (the largest if a
    code carries several); a missing discount counts as 0.  When ``orders``
    has no ``client_connu`` yet, the same join sets it: the dimension holds
    exactly the known customer codes, so one join on the largest table
    serves both the flag and the discount.
    """
    disc = dimension.groupBy(F.col("clicod").alias("__c")).agg(F.max("remise_pct").alias("remise_pct"))
    out = orders.join(disc, orders["clicod"] == disc["__c"], "left")
    if "client_connu" not in orders.columns:
        out = out.withColumn("client_connu", F.col("__c").isNotNull())
    out = out.drop("__c")
    rate = F.coalesce(F.col("remise_pct"), F.lit(0).cast(RATE))
    net = F.round(F.col("montant_ht_eur") * (F.lit(1) - rate / F.lit(100)), 2).cast(MONEY)
    return out.select(
        "clicod",
        "cmdnum",
        "date_commande",
        "artcod",
        "qte_commandee",
        "prix_unitaire_eur",
        "montant_ht_eur",
        "statut",
        "_source_file",
        "_ingested_at",
        "client_connu",
        F.col("remise_pct").cast(RATE).alias("remise_pct"),
        net.alias("montant_net_eur"),
    )


def month_of(c) -> F.Column:
    return F.date_format(c, "yyyy-MM")


class Sales:
    """Sales models over the raw tables."""

    def __init__(self, tables: Tables):
        self.t = tables

    @cached_property
    def stg_customers(self) -> DataFrame:
        return stage_customers(self.t["ventes_clients"])

    def raw_orders(self) -> DataFrame:
        return self.t["ventes_commandes"]

    @cached_property
    def stg_orders(self) -> DataFrame:
        return stage_orders(self.raw_orders(), self.stg_customers)

    @cached_property
    def stg_discounts(self) -> DataFrame:
        return stage_discounts(self.t["ventes_remises"])

    @cached_property
    def customer_dimension(self) -> DataFrame:
        return customer_dimension_from(self.stg_customers, self.stg_discounts)

    @cached_property
    def sales_fact(self) -> DataFrame:
        """Full-refresh sales fact: the state after loading every file."""
        typed = type_orders(self.raw_orders()).drop("date_format_derive")
        return sales_fact_from(latest_order_versions(typed), self.customer_dimension)

    @cached_property
    def active_sales(self) -> DataFrame:
        return self.sales_fact.where(F.col("statut") != "ANNULEE")

    @cached_property
    def budget(self) -> DataFrame:
        files = self.t.landed("budget").where(F.col("path") == BUDGET_PATH)
        raw = scan_delimited(files, sep=",", header=["mois", "budget_qte", "budget_prix_moyen"])
        raw = raw.where(F.col("mois") != "mois")
        return raw.select(
            F.trim("mois").alias("mois"),
            F.trim("budget_qte").try_cast("bigint").alias("budget_qte"),
            F.trim("budget_prix_moyen").try_cast(MONEY).alias("budget_prix_moyen"),
        )

    def order_files(self) -> tuple[DataFrame, DataFrame]:
        """Landed fixed-width order files cut into raw rows, and rejected files."""
        return scan_fixed_width(self.t.landed("commandes_as400"), ORDER_LINE_SPEC, "cp1252", r"\r\n")

    # ---- marts and measures -------------------------------------------

    def budget_variance(self) -> DataFrame:
        actual = (
            self.active_sales.where(F.col("date_commande").isNotNull())
            .groupBy(month_of(F.col("date_commande")).alias("mois"))
            .agg(
                F.sum("qte_commandee").cast("bigint").alias("qte_reelle"),
                F.sum("montant_ht_eur").alias("ca_reel"),
            )
        )
        j = actual.join(self.budget, "mois", "inner")
        bp = F.col("budget_prix_moyen")
        vol = F.round((F.col("qte_reelle") - F.col("budget_qte")) * bp, 2)
        price = F.round(F.col("ca_reel") - bp * F.col("qte_reelle"), 2)
        return j.select(
            "mois",
            "qte_reelle",
            "budget_qte",
            F.when(F.col("qte_reelle") != 0, F.round(F.col("ca_reel") / F.col("qte_reelle"), 2)).cast(MONEY).alias("prix_reel_moyen"),
            bp.cast(MONEY).alias("budget_prix_moyen"),
            F.col("ca_reel").cast(MONEY).alias("ca_reel"),
            (F.col("budget_qte") * bp).cast(MONEY).alias("ca_budget"),
            vol.cast(MONEY).alias("ecart_volume"),
            price.cast(MONEY).alias("ecart_prix"),
            (vol + price).cast(MONEY).alias("ecart_total"),
        ).orderBy("mois")

    def sales_mix_variance(self) -> DataFrame:
        """Each month's change in revenue as volume, article mix and price effects."""
        rows = latest_order_versions(self.stg_orders).where("date_commande is not null and statut <> 'ANNULEE'")
        sold = rows.groupBy(month_of(F.col("date_commande")).alias("mois"), "artcod").agg(
            F.coalesce(F.sum("qte_commandee"), F.lit(0)).alias("q"), F.coalesce(F.sum("montant_ht_eur"), F.lit(0)).alias("ca")
        )
        # One row a month, so a single ordered window is small.
        order = Window.orderBy("mois")
        months = sold.groupBy("mois").agg(F.sum("q").alias("q_tot"), F.sum("ca").alias("ca_tot")).select(
            "mois", "q_tot", "ca_tot", *[F.lag(c).over(order).alias(p) for c, p in (("mois", "mois_precedent"), ("q_tot", "q_prec"), ("ca_tot", "ca_prec"))]
        ).where("mois_precedent is not null")
        before = sold.select(F.col("mois").alias("mois_precedent"), F.col("artcod").alias("__a"), F.col("q").alias("q0"), F.col("ca").alias("ca0")).where("q0 > 0")
        now = sold.join(months.select("mois", "mois_precedent"), "mois")
        effect = F.col("ca").cast("double") - F.col("q") * (F.col("ca0").cast("double") / F.col("q0"))
        price = now.join(before, (now["mois_precedent"] == before["mois_precedent"]) & now["artcod"].eqNullSafe(before["__a"])).groupBy("mois").agg(F.sum(effect).alias("effet"))
        total = F.col("ca_tot") - F.col("ca_prec")
        usable = F.col("q_prec") > 0
        return months.join(price, "mois", "left").select(
            "mois", "mois_precedent", total.cast(MONEY).alias("ecart_total"),
            F.when(usable, (F.col("q_tot") - F.col("q_prec")) * F.try_divide(F.col("ca_prec").cast("double"), F.col("q_prec"))).alias("ecart_volume"),
            F.when(usable, F.coalesce("effet", F.lit(0.0))).alias("ecart_prix"),
        ).select("mois", "mois_precedent", "ecart_total", "ecart_volume", (F.col("ecart_total").cast("double") - F.col("ecart_volume") - F.col("ecart_prix")).alias("ecart_mix"), "ecart_prix")

    def closed_month_restatement(self) -> DataFrame:
        """Revenue of each order month as known at every closing since.

        A delivery of an order counts from the month it was loaded in until
        a later month brings the order again, so every row enters and leaves
        once and only monthly changes are added up.
        """
        rows = self.stg_orders.select("cmdnum", "_ingested_at", month_of(F.col("_ingested_at")).alias("arrete"), month_of(F.col("date_commande")).alias("mois"), "statut", "montant_ht_eur")
        last = rows.groupBy(F.col("cmdnum").alias("__n"), F.col("arrete").alias("__a")).agg(F.max("_ingested_at").alias("__last"))
        last = last.withColumn("fin", F.lead("__a").over(Window.partitionBy("__n").orderBy("__a")))
        counted = rows.join(last, F.col("cmdnum").eqNullSafe(F.col("__n")) & (F.col("arrete") == F.col("__a")) & (F.col("_ingested_at") == F.col("__last")))
        counted = counted.where("statut <> 'ANNULEE'").groupBy("arrete", "fin", "mois").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("montant_ht_eur"), F.lit(0)).alias("ca"))
        change = counted.select("arrete", "mois", "n", "ca").union(counted.where("fin is not null").select("fin", "mois", -F.col("n"), -F.col("ca")))
        change = change.groupBy("arrete", F.col("mois").alias("__m")).agg(F.sum("n").alias("n"), F.sum("ca").alias("ca"))
        closings = rows.select(F.array_sort(F.collect_set("arrete"))).scalar()
        known = rows.groupBy("mois").agg(F.min("arrete").alias("__first")).withColumn("__all", closings)
        known = known.select("mois", F.explode(F.filter("__all", lambda x: x >= F.col("__first"))).alias("arrete"))
        table = known.join(change, (known["arrete"] == change["arrete"]) & F.col("mois").eqNullSafe(F.col("__m")), "left").select(known["arrete"], "mois", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("ca", F.lit(0)).alias("ca"))
        so_far = Window.partitionBy("mois").orderBy("arrete")
        return table.select("arrete", "mois", F.sum("n").over(so_far).alias("nb_lignes"), F.sum("ca").over(so_far).cast(MONEY).alias("ca_ht"), F.col("ca").cast(MONEY).alias("ecart_ht"))

    def top_customers(self, n: int = 10) -> DataFrame:
        # A code with several names counts once, under the first of them.
        names = self.customer_dimension.groupBy(F.col("clicod").alias("__c")).agg(F.min("clinom").alias("clinom"))
        j = self.sales_fact.join(names, self.sales_fact["clicod"] == names["__c"], "inner")
        agg = j.groupBy("clinom").agg(
            F.sum("montant_ht_eur").cast(MONEY).alias("ca_ht"),
            F.count_if(F.col("statut") != "ANNULEE").alias("commandes_actives"),
        )
        w = Window.orderBy(F.col("ca_ht").desc(), F.col("clinom").asc())
        return agg.withColumn("rang", F.row_number().over(w)).where(F.col("rang") <= n).select(
            F.col("rang").cast("int"), "clinom", "ca_ht", "commandes_actives"
        )

    def merged_customer_sales(self) -> DataFrame:
        firms = firms_of_codes(self.stg_customers)
        per_code = self.sales_fact.where("statut is distinct from 'ANNULEE'").groupBy("clicod").agg(
            F.count(F.lit(1)).alias("n"), F.sum("montant_ht_eur").alias("ht"), F.sum("montant_net_eur").alias("net")
        )
        return firms.join(per_code, "clicod", "left").groupBy("firme").agg(
            F.count(F.lit(1)).alias("nb_codes"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("nb_lignes"),
            F.coalesce(F.sum("ht"), F.lit(0)).cast(MONEY).alias("ca_ht"),
            F.coalesce(F.sum("net"), F.lit(0)).cast(MONEY).alias("ca_net"),
        )

    def sales_kpis(self) -> DataFrame:
        f = self.sales_fact
        n = F.count(F.lit(1))
        active = F.count_if(F.col("statut") != "ANNULEE")
        return f.agg(
            F.sum("montant_ht_eur").cast(MONEY).alias("ca_ht"),
            F.sum("montant_net_eur").cast(MONEY).alias("ca_net"),
            active.alias("commandes_actives"),
            F.try_divide(F.sum("montant_net_eur").cast("double"), active.cast("double")).alias("panier_moyen"),
            F.try_divide(F.count_if(F.col("statut") == "INCONNU").cast("double"), n.cast("double")).alias("pct_statut_inconnu"),
        ).select(
            "ca_ht",
            "ca_net",
            "commandes_actives",
            F.when(F.col("commandes_actives") > 0, F.col("panier_moyen")).alias("panier_moyen"),
            "pct_statut_inconnu",
        )

    def customer_match_kpis(self) -> DataFrame:
        d = self.customer_dimension.agg(
            F.count(F.lit(1)).alias("n_clients"),
            F.count_if(F.col("est_doublon_probable")).alias("n_doublons"),
            F.count_if(F.col("remise_pct").isNotNull()).alias("n_remises_rapprochees"),
        )
        valid = self.stg_discounts.select(F.count_if(F.col("remise_valide"))).scalar()
        j = d.withColumn("n_remises_valides", valid)

        def ratio(a, b):
            return F.when(F.col(b) != 0, F.col(a) / F.col(b)).cast("double")

        return j.select(
            "n_clients",
            "n_doublons",
            "n_remises_rapprochees",
            "n_remises_valides",
            ratio("n_doublons", "n_clients").alias("pct_doublons"),
            ratio("n_remises_rapprochees", "n_clients").alias("pct_remises_clients"),
            ratio("n_remises_rapprochees", "n_remises_valides").alias("pct_remises_valides"),
        )

    def order_amount_check(self) -> DataFrame:
        gap = F.col("montant_ht_eur") - F.col("qte_commandee") * F.col("prix_unitaire_eur")
        return self.sales_fact.where(F.abs(gap) > F.lit(0.01)).select(
            "cmdnum",
            "_source_file",
            "qte_commandee",
            "prix_unitaire_eur",
            "montant_ht_eur",
            gap.cast(MONEY).alias("ecart"),
        )

    def revenue_year_to_date(self) -> DataFrame:
        m = (
            self.active_sales.where(F.col("date_commande").isNotNull())
            .groupBy(month_of(F.col("date_commande")).alias("mois"))
            .agg(F.sum("montant_ht_eur").cast(MONEY).alias("ca_ht"))
        )
        w = Window.partitionBy(F.substring("mois", 1, 4)).orderBy("mois").rowsBetween(Window.unboundedPreceding, 0)
        return m.select("mois", "ca_ht", F.sum("ca_ht").over(w).cast(MONEY).alias("ca_ht_cumul_annee"))

    def sales_by_calendar(self, calendar: DataFrame) -> DataFrame:
        rows = self.active_sales.where(F.col("date_commande").isNotNull())
        cal = calendar.select("date_jour", "annee", "trimestre", "mois")
        j = rows.join(F.broadcast(cal), rows["date_commande"] == cal["date_jour"], "inner")
        return j.rollup("annee", "trimestre", "mois").agg(
            F.sum("montant_ht_eur").cast(MONEY).alias("ca_ht"),
            F.sum("montant_net_eur").cast(MONEY).alias("ca_net"),
            F.count(F.lit(1)).alias("nb_lignes"),
        ).select(
            F.col("annee").cast("int"), F.col("trimestre").cast("int"), F.col("mois").cast("int"), "ca_ht", "ca_net", "nb_lignes"
        )


def _sales(spark: SparkSession, base: str) -> Sales:
    return Sales(Tables(spark, base))


def stg_customers(spark: SparkSession, base: str) -> DataFrame:
    """Typed customers of the latest export with a duplicate flag.

    Fails when the latest export leaves no row.
    """
    from comptoir.operators.loads import require_rows

    return require_rows(_sales(spark, base).stg_customers, "latest customer export")


def stg_orders(spark: SparkSession, base: str) -> DataFrame:
    """Typed order lines."""
    return _sales(spark, base).stg_orders


def stg_discounts(spark: SparkSession, base: str) -> DataFrame:
    """One discount per typed customer name."""
    return _sales(spark, base).stg_discounts


def customer_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Customers with their best-matching discount."""
    return _sales(spark, base).customer_dimension


def budget_variance(spark: SparkSession, base: str) -> DataFrame:
    """Monthly price/volume variance against the budget."""
    return _sales(spark, base).budget_variance()


def sales_mix_variance(spark: SparkSession, base: str) -> DataFrame:
    """Each month's change in revenue as volume, article mix and price effects."""
    return _sales(spark, base).sales_mix_variance()


def closed_month_restatement(spark: SparkSession, base: str) -> DataFrame:
    """How the revenue of each order month changed after its close."""
    return _sales(spark, base).closed_month_restatement()


def top_customers(spark: SparkSession, base: str) -> DataFrame:
    """Ten customer names with the highest gross revenue."""
    return _sales(spark, base).top_customers()


def merged_customer_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales of each firm over all its customer codes."""
    return _sales(spark, base).merged_customer_sales()


def sales_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline sales measures."""
    return _sales(spark, base).sales_kpis()


def customer_match_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate and discount-attribution shares."""
    return _sales(spark, base).customer_match_kpis()


def order_amount_check(spark: SparkSession, base: str) -> DataFrame:
    """Order lines whose amount is not quantity times price."""
    return _sales(spark, base).order_amount_check()


def revenue_year_to_date(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue with a running total per year."""
    return _sales(spark, base).revenue_year_to_date()


# ---- stateful loads ------------------------------------------------------

CUSTOMER_CHECKS = ["clinom", "clivil", "clicp"]


def order_month(date: Column) -> Column:
    """Part of the stored sales fact that holds an order of this date."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none"))


def load_sales_fact(tables: TableSet, staged_orders: DataFrame, dimension: DataFrame) -> DataFrame:
    """Bring the stored sales fact up to date from staged order lines.

    Only rows loaded strictly after the stored maximum ``_ingested_at``
    (1900-01-01 for an empty table) are taken and checked against the declared
    contract.  They replace the stored rows of their order numbers.  The fact
    is stored by order month; only months that lose or gain rows are written.
    """
    current = tables.read("sales_fact")
    if current is not None:
        refuse_schema_change(current, "sales_fact", SALES_FACT_CONTRACT)
    cursor = cursor_value(current, "_ingested_at", "1900-01-01 00:00:00")
    new = staged_orders.where(F.col("_ingested_at") > cursor.cast("timestamp"))
    if current is not None and new.isEmpty():
        return current
    new = sales_fact_from(latest_order_versions(new.drop("date_format_derive")), dimension)
    enforce_contract(new, "sales_fact", SALES_FACT_CONTRACT)
    new, month = keep(new, "new-sales"), order_month(F.col("date_commande"))
    with tables.load() as load:
        if current is None:
            load.replace("sales_fact", new, month)
        else:
            numbers = new.select(F.col("cmdnum").alias("__n")).distinct()
            again = F.col("cmdnum").eqNullSafe(F.col("__n"))
            # One value a month, however large the fact is.
            touched = new.select(month.alias("m")).union(current.join(numbers, again, "left_semi").select(month.alias("m"))).distinct()
            months = [r["m"] for r in touched.collect()]
            others = tables.read("sales_fact", parts=months).join(numbers, again, "left_anti")
            load.replace("sales_fact", others.unionByName(new), month, months)
    return tables.read("sales_fact")


def customer_observations(raw: DataFrame) -> DataFrame:
    """One observation per (customer code, export): the export's values.

    A code showing different values within one export takes the greatest
    (name, city, postcode).  The run time is the export's load time.
    """
    per = raw.groupBy(F.upper(F.trim("CLICOD")).alias("clicod"), "_source_file").agg(
        F.max(F.struct(F.col("CLINOM").alias("clinom"), F.col("CLIVIL").alias("clivil"), F.col("CLICP").alias("clicp"))).alias("v"),
        F.min("_ingested_at").alias("run_time"),
    )
    return per.select("clicod", "_source_file", "run_time", "v.*")


def customer_versions(raw: DataFrame) -> DataFrame:
    """Type-2 customer history over every export, in file-name order."""
    from comptoir.operators.history import versions_from_observations

    obs = customer_observations(raw)
    return versions_from_observations(obs, "clicod", "run_time", CUSTOMER_CHECKS, order="_source_file")


def load_customer_history(tables: TableSet, exports: DataFrame) -> DataFrame:
    """Add the versions of further full exports to the stored customer history.

    Exports before the last one applied are left out, so the source may still
    hold them or not; the last one may come again.  Stored versions stay.
    """
    history = StoredHistory(tables, "clicod", CUSTOMER_CHECKS)
    position = history.position
    if position is not None:
        exports = exports.where(F.col("_source_file") >= position)
    last = exports.agg(F.max("_source_file")).first()[0]
    if last is not None or position is None:
        history.apply(customer_observations(exports), "run_time", "_source_file", last)
    return history.read()


def sales_fact(spark: SparkSession, base: str) -> DataFrame:
    """Incremental sales fact loaded once into a fresh store."""
    s = _sales(spark, base)
    return load_sales_fact(TableSet(spark, new_store(spark, "sales_fact")), s.stg_orders, s.customer_dimension)


def customer_history(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 customer history over the exports, stored and read back."""
    return load_customer_history(TableSet(spark, new_store(spark, "customer_history")), Tables(spark, base)["ventes_clients"])


def customer_history_rerun(spark: SparkSession, base: str) -> DataFrame:
    """Customer history after the latest export was loaded a second time.

    The second load comes a day later and meets the stored history, so it
    must leave every version as it is.
    """
    exports = Tables(spark, base)["ventes_clients"]
    tables = TableSet(spark, new_store(spark, "customer_history"))
    load_customer_history(tables, exports)
    latest = keep_latest_file(exports)
    return load_customer_history(tables, latest.withColumn("_ingested_at", F.col("_ingested_at") + F.expr("INTERVAL 1 DAY")))


def discount_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows of the landed discount workbooks, formula cells as text."""
    from comptoir.sources.workbooks import scan_workbooks, workbook_columns

    rows = scan_workbooks(Tables(spark, base)["classeurs_remises"], "Remises", header_row=2)
    return workbook_columns(rows, ["Client", "Remise (%)", "Commentaire", "Valable jusqu'au"])


def land_order_files(spark: SparkSession, files: DataFrame, store: str) -> DataFrame:
    """Land new fixed-width order files once each; returns the rows landed.

    ``store`` holds the raw rows, the manifest of landed files, and in
    ``rejected`` the files of the last run with a line of the wrong width.
    """
    from comptoir.operators.loads import Manifest, StoredTable, append_once

    rows, rejected = scan_fixed_width(files, ORDER_LINE_SPEC, "cp1252", r"\r\n")
    StoredTable(spark, f"{store}/rejected").write(rejected)
    return append_once(spark, f"{store}/raw", Manifest(spark, f"{store}/manifest"), "ventes_commandes", rows)


def ingest_order_files(spark: SparkSession, base: str) -> DataFrame:
    """Order files of the landing area, landed once into a fresh raw table."""
    from comptoir.session import new_store

    landed = land_order_files(spark, Tables(spark, base).landed("commandes_as400"), new_store(spark, "order_files"))
    return landed.select(*[n for n, _ in ORDER_LINE_SPEC], "_source_file", "_ingested_at")


def run_daily_order_load(spark: SparkSession, base: str, store: str) -> tuple[DataFrame, bool]:
    """Daily sales load: land new order files, then update the sales fact.

    Returns the updated fact and whether every domain was loaded; only then
    is the budget variance mart in ``store`` refreshed from the new fact.
    Fails when the raw order table is empty.
    """
    from comptoir.operators.loads import StoredTable, require_rows

    t = Tables(spark, base)
    s = Sales(t)
    land_order_files(spark, t.landed("commandes_as400"), store)
    landed = spark.read.parquet(f"{store}/raw") if _exists(spark, f"{store}/raw") else None
    raw = t["ventes_commandes"]
    if landed is not None:
        raw = raw.unionByName(landed.select(*raw.columns))
    require_rows(raw, "raw order table")
    orders = stage_orders(raw, s.stg_customers)
    fact = load_sales_fact(TableSet(spark, f"{store}/sales_fact"), orders, s.customer_dimension)
    from comptoir.plans.analysis import Warehouse

    gate = Warehouse(t).readiness_gate().where(F.col("domaine") == "tous").first()
    ready = bool(gate and gate["pret"])
    if ready:
        s.sales_fact = fact
        StoredTable(spark, f"{store}/budget_variance").write(s.budget_variance())
    return fact, ready


def daily_order_load(spark: SparkSession, base: str) -> DataFrame:
    """Sales fact after a daily load into a fresh store."""
    from comptoir.session import new_store

    fact, _ = run_daily_order_load(spark, base, new_store(spark, "daily_order_load"))
    return fact


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


# ---- the same models in plain SQL over the raw tables, for tests ----------

def _digits_int_sql(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END)"


_Y = _digits_int_sql("substr(CMDDAT, 1, 4)")
_M_ISO = _digits_int_sql("substr(CMDDAT, 5, 2)")
_M_FR = _digits_int_sql("substr(CMDDAT, 3, 2)")
_ISO_TEST = f"coalesce({_M_ISO} BETWEEN 1 AND 12 AND {_Y} BETWEEN 2020 AND 2035, false)"

CUSTOMERS_CTE = """
customers AS (
  SELECT *, count(*) OVER (PARTITION BY clinom_normalise, clivil) > 1 AS est_doublon_probable FROM (
    SELECT upper(trim(CLICOD)) AS clicod, CLINOM AS clinom,
           upper(regexp_replace(CLINOM, '[^A-Za-z0-9]', '', 'g')) AS clinom_normalise,
           CLIVIL AS clivil, CLICP AS clicp, _source_file, _ingested_at
    FROM ventes_clients WHERE _source_file = (SELECT max(_source_file) FROM ventes_clients)))"""

ORDERS_CTE = CUSTOMERS_CTE + f""",
orders AS (
  SELECT upper(trim(CLICOD)) AS clicod, trim(CMDNUM) AS cmdnum,
         CASE WHEN {_ISO_TEST} THEN CAST(try_strptime(CMDDAT, '%Y%m%d') AS DATE)
              WHEN coalesce({_M_FR} BETWEEN 1 AND 12, false) THEN CAST(try_strptime(CMDDAT, '%d%m%Y') AS DATE)
         END AS date_commande,
         NOT {_ISO_TEST} AS date_format_derive,
         trim(ARTCOD) AS artcod, TRY_CAST(trim(QTECMD) AS INTEGER) AS qte_commandee,
         CAST(TRY_CAST(trim(PRIXUN) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS prix_unitaire_eur,
         CAST(TRY_CAST(trim(MTTHT) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS montant_ht_eur,
         CASE WHEN upper(trim(STCMD)) LIKE 'VAL%' THEN 'VALIDEE' WHEN upper(trim(STCMD)) LIKE 'LIV%' THEN 'LIVREE'
              WHEN upper(trim(STCMD)) LIKE 'ANN%' THEN 'ANNULEE' ELSE 'INCONNU' END AS statut,
         _source_file, _ingested_at,
         coalesce(upper(trim(CLICOD)) IN (SELECT clicod FROM customers), false) AS client_connu
  FROM ventes_commandes),
latest_orders AS (
  SELECT * EXCLUDE (last_load) FROM (
    SELECT *, max(_ingested_at) OVER (PARTITION BY cmdnum) AS last_load FROM orders)
  WHERE _ingested_at = last_load),
active_orders AS (SELECT * FROM latest_orders WHERE statut <> 'ANNULEE')"""

BUDGET_CTE = """
budget AS (
  SELECT trim(parts[1]) AS mois, TRY_CAST(trim(parts[2]) AS BIGINT) AS budget_qte,
         TRY_CAST(trim(parts[3]) AS DECIMAL(18,2)) AS budget_prix_moyen
  FROM (SELECT string_split(line, ',') AS parts FROM (
          SELECT unnest(string_split(replace(decode(contenu), chr(13), ''), chr(10))) AS line
          FROM fichiers_entrants WHERE flux = 'budget' AND path = 'seeds/budget_ventes_2026.csv')
        WHERE line <> '' AND line NOT LIKE 'mois,%'))"""

STG_CUSTOMERS_SQL = f"WITH {CUSTOMERS_CTE} SELECT * FROM customers"

STG_ORDERS_SQL = f"WITH {ORDERS_CTE} SELECT * FROM orders"

STG_DISCOUNTS_SQL = """
SELECT client_nom_saisi, upper(regexp_replace(client_nom_saisi, '[^A-Za-z0-9]', '', 'g')) AS client_nom_normalise,
       coalesce(regexp_full_match(Remise, '-?[0-9]+\\.?[0-9]*'), false) AS remise_valide,
       CASE WHEN regexp_full_match(Remise, '-?[0-9]+\\.?[0-9]*') THEN CAST(Remise AS DECIMAL(9,4)) END AS remise_pct,
       nullif(trim(Commentaire), '') AS commentaire, nullif(trim(Valable_jusqu_au), '') AS valable_jusquau,
       _source_file AS source_retenue, _ingested_at
FROM (SELECT *, trim(Client) AS client_nom_saisi,
             row_number() OVER (PARTITION BY trim(Client)
                                ORDER BY (_source_file LIKE '%v4%') DESC, _ingested_at DESC, Remise ASC NULLS LAST,
                                         _source_file, Commentaire NULLS LAST, Valable_jusqu_au NULLS LAST) AS rn
      FROM ventes_remises)
WHERE rn = 1"""

BUDGET_VARIANCE_SQL = f"""WITH {ORDERS_CTE}, {BUDGET_CTE},
actual AS (
  SELECT strftime(date_commande, '%Y-%m') AS mois, CAST(sum(qte_commandee) AS BIGINT) AS qte_reelle,
         sum(montant_ht_eur) AS ca_reel
  FROM active_orders WHERE date_commande IS NOT NULL GROUP BY 1)
SELECT a.mois, qte_reelle, budget_qte,
       CAST(CASE WHEN qte_reelle <> 0 THEN round(CAST(ca_reel AS DECIMAL(38,10)) / qte_reelle, 2) END AS DECIMAL(18,2)) AS prix_reel_moyen,
       budget_prix_moyen, CAST(ca_reel AS DECIMAL(18,2)) AS ca_reel,
       CAST(budget_qte * budget_prix_moyen AS DECIMAL(18,2)) AS ca_budget,
       CAST(round((qte_reelle - budget_qte) * budget_prix_moyen, 2) AS DECIMAL(18,2)) AS ecart_volume,
       CAST(round(ca_reel - budget_prix_moyen * qte_reelle, 2) AS DECIMAL(18,2)) AS ecart_prix,
       CAST(round((qte_reelle - budget_qte) * budget_prix_moyen, 2) + round(ca_reel - budget_prix_moyen * qte_reelle, 2) AS DECIMAL(18,2)) AS ecart_total
FROM actual a JOIN budget b ON a.mois = b.mois ORDER BY a.mois"""

REVENUE_YEAR_TO_DATE_SQL = f"""WITH {ORDERS_CTE},
m AS (SELECT strftime(date_commande, '%Y-%m') AS mois, CAST(sum(montant_ht_eur) AS DECIMAL(18,2)) AS ca_ht
      FROM active_orders WHERE date_commande IS NOT NULL GROUP BY 1)
SELECT mois, ca_ht,
       CAST(sum(ca_ht) OVER (PARTITION BY substr(mois, 1, 4) ORDER BY mois ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS ca_ht_cumul_annee
FROM m"""

ORDER_AMOUNT_CHECK_SQL = f"""WITH {ORDERS_CTE}
SELECT cmdnum, _source_file, qte_commandee, prix_unitaire_eur, montant_ht_eur,
       CAST(montant_ht_eur - qte_commandee * prix_unitaire_eur AS DECIMAL(18,2)) AS ecart
FROM latest_orders WHERE abs(montant_ht_eur - qte_commandee * prix_unitaire_eur) > 0.01"""

TOP_CUSTOMERS_SQL = f"""WITH {ORDERS_CTE},
names AS (SELECT clicod, min(clinom) AS clinom FROM customers GROUP BY clicod),
agg AS (
  SELECT n.clinom, CAST(sum(o.montant_ht_eur) AS DECIMAL(18,2)) AS ca_ht,
         count(*) FILTER (WHERE o.statut <> 'ANNULEE') AS commandes_actives
  FROM latest_orders o JOIN names n ON n.clicod = o.clicod GROUP BY n.clinom)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ca_ht DESC, clinom) AS INTEGER) AS rang, clinom, ca_ht, commandes_actives
  FROM agg) WHERE rang <= 10"""


SALES_MIX_VARIANCE_SQL = f"""WITH {ORDERS_CTE},
fact AS (
  SELECT * FROM (SELECT *, rank() OVER (PARTITION BY cmdnum ORDER BY _ingested_at DESC NULLS LAST) AS r FROM orders)
  WHERE r = 1 AND date_commande IS NOT NULL AND statut <> 'ANNULEE'),
sold AS (
  SELECT strftime(date_commande, '%Y-%m') AS mois, artcod, coalesce(sum(qte_commandee), 0) AS q, coalesce(sum(montant_ht_eur), 0) AS ca
  FROM fact GROUP BY ALL),
months AS (
  SELECT *, lag(mois) OVER (ORDER BY mois) AS mois_precedent, lag(q) OVER (ORDER BY mois) AS q0, lag(ca) OVER (ORDER BY mois) AS ca0
  FROM (SELECT mois, sum(q) AS q, sum(ca) AS ca FROM sold GROUP BY mois)),
effects AS (
  SELECT m.mois, m.mois_precedent, m.ca - m.ca0 AS total, m.q0 > 0 AS usable, (m.q - m.q0) * (CAST(m.ca0 AS DOUBLE) / m.q0) AS volume,
    (SELECT coalesce(sum(CASE WHEN p.q > 0 THEN CAST(s.ca AS DOUBLE) - s.q * (CAST(p.ca AS DOUBLE) / p.q) ELSE 0 END), 0)
     FROM sold s LEFT JOIN sold p ON p.mois = m.mois_precedent AND p.artcod IS NOT DISTINCT FROM s.artcod WHERE s.mois = m.mois) AS prix
  FROM months m WHERE m.mois_precedent IS NOT NULL)
SELECT mois, mois_precedent, CAST(total AS DECIMAL(18,2)) AS ecart_total, CASE WHEN usable THEN volume END AS ecart_volume,
       CASE WHEN usable THEN CAST(total AS DOUBLE) - volume - prix END AS ecart_mix, CASE WHEN usable THEN prix END AS ecart_prix
FROM effects"""

CLOSED_MONTH_RESTATEMENT_SQL = f"""WITH {ORDERS_CTE},
rows AS (
  SELECT *, strftime(_ingested_at, '%Y-%m') AS charge, strftime(date_commande, '%Y-%m') AS mois FROM orders),
closings AS (SELECT DISTINCT charge AS arrete FROM rows),
known AS (
  SELECT c.arrete, r.mois, r.statut, r.montant_ht_eur,
         r._ingested_at = max(r._ingested_at) OVER (PARTITION BY c.arrete, r.cmdnum) AS counted
  FROM closings c JOIN rows r ON r.charge <= c.arrete),
totals AS (
  SELECT arrete, mois, count(*) FILTER (WHERE counted AND statut <> 'ANNULEE') AS nb_lignes,
         coalesce(sum(montant_ht_eur) FILTER (WHERE counted AND statut <> 'ANNULEE'), 0) AS ca_ht
  FROM known GROUP BY arrete, mois)
SELECT arrete, mois, nb_lignes, CAST(ca_ht AS DECIMAL(18,2)) AS ca_ht,
       CAST(ca_ht - coalesce(lag(ca_ht) OVER (PARTITION BY mois ORDER BY arrete), 0) AS DECIMAL(18,2)) AS ecart_ht
FROM totals"""
