"""Stock: article master, de-duplicated movements, balances and flows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.operators.dedup import keep_first
from comptoir.operators.loads import StoredTable
from comptoir.session import new_store
from comptoir.tables import Tables

MOVEMENT_KEY = ["article_id", "type_mouvement", "quantite", "date_mouvement", "source_mouvement"]


def build_article_dimension(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.trim("ARTCOD").alias("article_id"),
        F.col("LIBELLE").alias("libelle"),
        F.col("EMPLACEMENT").alias("emplacement"),
        F.col("SEUIL_REAPPRO").cast("int").alias("seuil_reappro"),
        F.col("QUANTITE_STOCK").cast("int").alias("quantite_stock"),
    ).withColumns({
        "stock_negatif": F.col("quantite_stock") < 0,
        "sous_seuil_reappro": F.col("quantite_stock") < F.col("seuil_reappro"),
    })


def build_movement_fact(raw: DataFrame) -> DataFrame:
    """Movements with double scans removed: the lowest id of equal rows stays."""
    typed = raw.select(
        F.col("MVTID").cast("bigint").alias("mouvement_id"),
        F.trim("ARTCOD").alias("article_id"),
        F.col("TYPE_MVT").alias("type_mouvement"),
        F.col("QUANTITE").cast("int").alias("quantite"),
        F.col("DATE_MVT").cast("timestamp_ntz").alias("date_mouvement"),
        F.col("SOURCE").alias("source_mouvement"),
    )
    return keep_first(typed, MOVEMENT_KEY, [F.col("mouvement_id").asc()])


class Stock:
    def __init__(self, tables: Tables):
        self.t = tables

    @cached_property
    def stock_article_dimension(self) -> DataFrame:
        return build_article_dimension(self.t["stock_articles"])

    @cached_property
    def stock_movement_fact(self) -> DataFrame:
        return build_movement_fact(self.t["stock_mouvements"])

    def stock_balance(self) -> DataFrame:
        t, q = F.col("type_mouvement"), F.col("quantite").cast("bigint")
        signed = F.when(t == "ENTREE", q).when(t == "SORTIE", -q).when(t == "INVENTAIRE", q).otherwise(F.lit(0).cast("bigint"))
        per = self.stock_movement_fact.groupBy(F.col("article_id").alias("__a")).agg(F.sum(signed).alias("__s"))
        d = self.stock_article_dimension
        j = d.join(per, d["article_id"] == per["__a"], "left")
        calc = F.coalesce(F.col("__s"), F.lit(0).cast("bigint"))
        return j.select(
            "article_id",
            "quantite_stock",
            calc.alias("stock_calcule"),
            (calc - F.col("quantite_stock").cast("bigint")).alias("ecart"),
        )

    def lowest_stock(self, n: int = 10) -> DataFrame:
        d = self.stock_article_dimension.where(F.col("quantite_stock").isNotNull())
        w = Window.orderBy(F.col("quantite_stock").asc(), F.col("article_id").asc())
        return d.withColumn("rang", F.row_number().over(w)).where(F.col("rang") <= n).select(
            F.col("rang").cast("int"), "article_id", "libelle", "quantite_stock", "stock_negatif"
        )

    def stock_kpis(self) -> DataFrame:
        n = F.count(F.lit(1))
        neg = F.count_if(F.col("stock_negatif"))
        return self.stock_article_dimension.agg(
            n.alias("nb_articles"),
            neg.alias("nb_stock_negatif"),
            F.try_divide(neg.cast("double"), n.cast("double")).alias("pct_stock_negatif"),
            F.count_if(F.col("sous_seuil_reappro")).alias("nb_sous_seuil"),
        )

    def stock_flows(self) -> DataFrame:
        return self.stock_movement_fact.groupBy(
            F.date_format("date_mouvement", "yyyy-MM").alias("mois"), "article_id", "type_mouvement"
        ).agg(F.sum("quantite").cast("bigint").alias("quantite"), F.count(F.lit(1)).alias("nb_mouvements"))

    def movement_article_check(self) -> DataFrame:
        f = self.stock_movement_fact.where(F.col("article_id").isNotNull())
        d = self.stock_article_dimension.select(F.col("article_id").alias("__a"))
        return f.join(d, f["article_id"] == d["__a"], "left_anti").select("mouvement_id", "article_id")

    def stockout_periods(self) -> DataFrame:
        """Periods in which an article's recomputed stock was below zero.

        Running figures are taken within each day and carried over from day
        to day, so no task sorts all movements of an article.
        """
        q, kind = F.col("quantite").cast("bigint"), F.col("type_mouvement")
        known = self.stock_movement_fact.where(kind.isin("ENTREE", "SORTIE", "INVENTAIRE")).dropna(subset=["article_id", "quantite", "date_mouvement"])
        moves = known.groupBy("article_id", F.col("date_mouvement").alias("t")).agg(
            F.sum(F.when(kind == "SORTIE", -q).otherwise(q)).alias("net"), F.sum(F.when(kind == "SORTIE", q).otherwise(0)).alias("sorti")
        ).withColumn("jour", F.to_date("t"))
        moves = _carried(moves, F.sum("net"), "stock")
        before = F.col("stock") - F.col("net")
        moves = _carried(moves.withColumn("chute", F.when((F.col("stock") < 0) & (before >= 0), F.col("t"))), F.max("chute"), "debut")
        below = F.col("stock") < 0
        return moves.where(below | (before < 0)).groupBy("article_id", "debut").agg(
            F.min(F.when(~below, F.col("t"))).alias("fin"),
            F.min("stock").alias("stock_minimum"),
            F.sum(F.when(below, F.col("sorti"))).alias("quantite_sortie"),
        )


def _carried(moves: DataFrame, total: Column, name: str) -> DataFrame:
    """Running ``total`` per article over time, from daily ones (sum or maximum)."""
    days = moves.groupBy("article_id", "jour").agg(total.alias("own"))
    earlier = Window.partitionBy("article_id").orderBy("jour").rowsBetween(Window.unboundedPreceding, -1)
    combine = F.sum if name == "stock" else F.max
    days = days.select("article_id", "jour", combine("own").over(earlier).alias("carried"))
    today = total.over(Window.partitionBy("article_id", "jour").orderBy("t"))
    both = F.coalesce("carried", F.lit(0)) + today if name == "stock" else F.greatest(today, "carried")
    return moves.join(days, ["article_id", "jour"]).withColumn(name, both).drop("carried")


def _st(spark: SparkSession, base: str) -> Stock:
    return Stock(Tables(spark, base))


def stock_article_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Articles with stock alerts."""
    return _st(spark, base).stock_article_dimension


def stock_movement_fact(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicated movements, written as a table and read back."""
    table = StoredTable(spark, new_store(spark, "stock_movement_fact"))
    table.write(_st(spark, base).stock_movement_fact)
    return table.read()


def stock_balance(spark: SparkSession, base: str) -> DataFrame:
    """Stock recomputed from movements."""
    return _st(spark, base).stock_balance()


def lowest_stock(spark: SparkSession, base: str) -> DataFrame:
    """Ten lowest stored stock levels."""
    return _st(spark, base).lowest_stock()


def stock_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Negative-stock and reorder counts."""
    return _st(spark, base).stock_kpis()


def stock_flows(spark: SparkSession, base: str) -> DataFrame:
    """Moved quantity by month, article and type."""
    return _st(spark, base).stock_flows()


def movement_article_check(spark: SparkSession, base: str) -> DataFrame:
    """Movements whose article is missing from the master."""
    return _st(spark, base).movement_article_check()


def stockout_periods(spark: SparkSession, base: str) -> DataFrame:
    """When each article's recomputed stock was below zero, how deep, and what left meanwhile."""
    return _st(spark, base).stockout_periods()


# ---- the same models in plain SQL over the raw tables, for tests ----------

STOCK_ARTICLES_CTE = """
articles AS (
  SELECT trim(ARTCOD) AS article_id, LIBELLE AS libelle, EMPLACEMENT AS emplacement,
         SEUIL_REAPPRO AS seuil_reappro, QUANTITE_STOCK AS quantite_stock,
         QUANTITE_STOCK < 0 AS stock_negatif, QUANTITE_STOCK < SEUIL_REAPPRO AS sous_seuil_reappro
  FROM stock_articles)"""

STOCK_MOVEMENTS_CTE = """
movements AS (
  SELECT mouvement_id, article_id, type_mouvement, quantite, date_mouvement, source_mouvement FROM (
    SELECT MVTID AS mouvement_id, trim(ARTCOD) AS article_id, TYPE_MVT AS type_mouvement,
           QUANTITE AS quantite, DATE_MVT AS date_mouvement, SOURCE AS source_mouvement,
           row_number() OVER (PARTITION BY trim(ARTCOD), TYPE_MVT, QUANTITE, DATE_MVT, SOURCE
                              ORDER BY MVTID) AS rn
    FROM stock_mouvements) WHERE rn = 1)"""

STOCK_ARTICLE_DIMENSION_SQL = f"WITH {STOCK_ARTICLES_CTE} SELECT * FROM articles"

STOCK_MOVEMENT_FACT_SQL = f"WITH {STOCK_MOVEMENTS_CTE} SELECT * FROM movements"

STOCK_BALANCE_SQL = f"""WITH {STOCK_ARTICLES_CTE}, {STOCK_MOVEMENTS_CTE},
per AS (
  SELECT article_id, sum(CASE type_mouvement WHEN 'ENTREE' THEN quantite WHEN 'SORTIE' THEN -quantite
                                             WHEN 'INVENTAIRE' THEN quantite ELSE 0 END) AS s
  FROM movements GROUP BY article_id)
SELECT a.article_id, a.quantite_stock, CAST(coalesce(p.s, 0) AS BIGINT) AS stock_calcule,
       CAST(coalesce(p.s, 0) - a.quantite_stock AS BIGINT) AS ecart
FROM articles a LEFT JOIN per p ON p.article_id = a.article_id"""

LOWEST_STOCK_SQL = f"""WITH {STOCK_ARTICLES_CTE}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY quantite_stock, article_id) AS INT) AS rang,
         article_id, libelle, quantite_stock, stock_negatif
  FROM articles WHERE quantite_stock IS NOT NULL) WHERE rang <= 10"""

STOCK_KPIS_SQL = f"""WITH {STOCK_ARTICLES_CTE}
SELECT count(*) AS nb_articles, count(*) FILTER (WHERE stock_negatif) AS nb_stock_negatif,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE stock_negatif)) / count(*) END AS pct_stock_negatif,
       count(*) FILTER (WHERE sous_seuil_reappro) AS nb_sous_seuil
FROM articles"""

STOCK_FLOWS_SQL = f"""WITH {STOCK_MOVEMENTS_CTE}
SELECT strftime(date_mouvement, '%Y-%m') AS mois, article_id, type_mouvement,
       CAST(sum(quantite) AS BIGINT) AS quantite, count(*) AS nb_mouvements
FROM movements GROUP BY ALL"""

MOVEMENT_ARTICLE_CHECK_SQL = f"""WITH {STOCK_ARTICLES_CTE}, {STOCK_MOVEMENTS_CTE}
SELECT mouvement_id, article_id FROM movements m
WHERE article_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM articles a WHERE a.article_id = m.article_id)"""


STOCKOUT_PERIODS_SQL = f"""WITH {STOCK_MOVEMENTS_CTE},
moves AS (
  SELECT article_id, date_mouvement AS t, sum(CASE type_mouvement WHEN 'SORTIE' THEN -quantite ELSE quantite END) AS net,
         coalesce(sum(quantite) FILTER (WHERE type_mouvement = 'SORTIE'), 0) AS sorti
  FROM movements
  WHERE type_mouvement IN ('ENTREE', 'SORTIE', 'INVENTAIRE') AND article_id IS NOT NULL AND quantite IS NOT NULL AND date_mouvement IS NOT NULL
  GROUP BY ALL),
levels AS (SELECT *, sum(net) OVER (PARTITION BY article_id ORDER BY t) AS stock FROM moves),
periods AS (
  SELECT *, count(*) FILTER (WHERE stock < 0 AND stock - net >= 0) OVER (PARTITION BY article_id ORDER BY t) AS period FROM levels)
SELECT article_id, min(t) AS debut, min(t) FILTER (WHERE stock >= 0) AS fin, CAST(min(stock) AS BIGINT) AS stock_minimum,
       CAST(sum(sorti) FILTER (WHERE stock < 0) AS BIGINT) AS quantite_sortie
FROM periods WHERE stock < 0 OR stock - net < 0 GROUP BY article_id, period"""
