"""Support: ticket documents with drifting keys, ticket fact and measures."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.text import nullif_empty
from comptoir.operators.dedup import keep_first
from comptoir.operators.loads import StoredTable, load_replace
from comptoir.session import new_store
from comptoir.sources.documents import unwrap_extended_json
from comptoir.tables import Tables

# Fields read from a ticket document; dates arrive as extended-JSON text.
TICKET_SCHEMA = (
    "_id string, client_id string, customer_ref string, sujet string, categorie string, "
    "priorite string, statut string, date_creation string, date_derniere_maj string, "
    "numero_commande string, satisfaction string, messages array<string>"
)


def _wall_clock(c):
    """ISO text read as a wall-clock time without zone; a final Z is ignored."""
    return nullif_empty(F.regexp_replace(c, "Z\\z", "")).try_cast("timestamp_ntz")


def stage_tickets(raw: DataFrame) -> DataFrame:
    """Typed tickets; documents repeated under one id count once."""
    doc = unwrap_extended_json(F.col("document"))
    parsed = raw.select(
        doc.alias("__doc"),
        F.from_json(doc, TICKET_SCHEMA).alias("d"),
        F.json_object_keys(doc).alias("__keys"),
        "_source_file",
        F.col("document").alias("__raw"),
    )
    one = keep_first(parsed.withColumn("__id", F.col("d._id")), ["__id"], [F.col("_source_file"), F.col("__raw")])
    def d(field):
        return F.col(f"d.{field}")

    old = F.array_contains("__keys", "customer_ref") & ~F.array_contains("__keys", "client_id")
    return one.select(
        d("_id").alias("ticket_id"),
        F.coalesce(d("client_id"), d("customer_ref")).alias("client_id"),
        F.coalesce(old, F.lit(False)).alias("schema_ancien"),
        nullif_empty(d("numero_commande")).alias("numero_commande"),
        d("sujet").alias("sujet"),
        d("categorie").alias("categorie"),
        d("priorite").alias("priorite"),
        d("statut").alias("statut"),
        _wall_clock(d("date_creation")).alias("date_creation"),
        _wall_clock(d("date_derniere_maj")).alias("date_derniere_maj"),
        d("satisfaction").try_cast("int").alias("satisfaction"),
        F.coalesce(F.size(d("messages")), F.lit(0)).cast("int").alias("nb_messages"),
    )


def build_ticket_fact(tickets: DataFrame) -> DataFrame:
    """Tickets with the resolution delay in whole 24-hour periods."""
    delay = F.timestamp_diff("DAY", F.col("date_creation"), F.col("date_derniere_maj"))
    return tickets.drop("sujet").withColumn("delai_resolution_jours", delay.cast("int"))


class Support:
    def __init__(self, tables: Tables):
        self.t = tables

    @cached_property
    def stg_tickets(self) -> DataFrame:
        return stage_tickets(self.t["support_tickets"])

    @cached_property
    def ticket_fact(self) -> DataFrame:
        return build_ticket_fact(self.stg_tickets)

    def support_kpis(self) -> DataFrame:
        n = F.count(F.lit(1))
        return self.ticket_fact.agg(
            n.alias("tickets"),
            F.count_if(F.col("statut").isin("ouvert", "en_cours")).alias("tickets_ouverts"),
            F.avg("delai_resolution_jours").cast("double").alias("delai_moyen_jours"),
            F.avg("satisfaction").cast("double").alias("satisfaction_moyenne"),
            F.try_divide(F.count_if(F.col("schema_ancien")).cast("double"), n.cast("double")).alias("pct_schema_ancien"),
        )

    def tickets_by_status_priority(self) -> DataFrame:
        return self.ticket_fact.groupBy("statut", "priorite").agg(F.count(F.lit(1)).alias("tickets"))

    def tickets_created_vs_resolved(self) -> DataFrame:
        f = self.ticket_fact
        created = f.where(F.col("date_creation").isNotNull()).groupBy(
            F.date_format("date_creation", "yyyy-MM").alias("mois")
        ).agg(F.count(F.lit(1)).alias("crees"))
        resolved = f.where(F.col("statut").isin("resolu", "ferme") & F.col("date_derniere_maj").isNotNull()).groupBy(
            F.date_format("date_derniere_maj", "yyyy-MM").alias("mois")
        ).agg(F.count(F.lit(1)).alias("resolus"))
        j = created.join(resolved, "mois", "full")
        return j.select(
            "mois", F.coalesce("crees", F.lit(0)).alias("crees"), F.coalesce("resolus", F.lit(0)).alias("resolus")
        ).orderBy("mois")


def _sup(spark: SparkSession, base: str) -> Support:
    return Support(Tables(spark, base))


def stg_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Typed tickets from the document export, replaced only when non-empty."""
    raw = Tables(spark, base)["support_tickets"]
    table = StoredTable(spark, new_store(spark, "raw_support_tickets"))
    load_replace(table, raw)
    return stage_tickets(table.read_or_empty(raw.schema))


def ticket_fact(spark: SparkSession, base: str) -> DataFrame:
    """Ticket fact with resolution delay."""
    return _sup(spark, base).ticket_fact


def support_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Support measures."""
    return _sup(spark, base).support_kpis()


def tickets_by_status_priority(spark: SparkSession, base: str) -> DataFrame:
    """Ticket counts per status and priority."""
    return _sup(spark, base).tickets_by_status_priority()


def tickets_created_vs_resolved(spark: SparkSession, base: str) -> DataFrame:
    """Tickets created and resolved per month."""
    return _sup(spark, base).tickets_created_vs_resolved()


# ---- the same models in plain SQL over the raw tables, for tests ----------

def _field(name: str) -> str:
    return f"json_extract_string(doc, '$.{name}')"


def _wall_clock_sql(name: str) -> str:
    return f"TRY_CAST(nullif(regexp_replace({_field(name)}, 'Z$', ''), '') AS TIMESTAMP)"


TICKETS_CTE = f"""
docs AS (
  SELECT regexp_replace(document, '\\{{\\s*"\\$(?:oid|date)"\\s*:\\s*("(?:[^"\\\\]|\\\\.)*")\\s*\\}}', '\\1', 'g') AS doc,
         _source_file, document AS raw
  FROM support_tickets),
one_doc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY json_extract_string(doc, '$._id')
                                              ORDER BY _source_file, raw) AS rn FROM docs) WHERE rn = 1),
tickets AS (
  SELECT {_field('_id')} AS ticket_id,
         coalesce({_field('client_id')}, {_field('customer_ref')}) AS client_id,
         list_contains(json_keys(doc), 'customer_ref') AND NOT list_contains(json_keys(doc), 'client_id') AS schema_ancien,
         nullif({_field('numero_commande')}, '') AS numero_commande,
         {_field('sujet')} AS sujet, {_field('categorie')} AS categorie, {_field('priorite')} AS priorite,
         {_field('statut')} AS statut,
         {_wall_clock_sql('date_creation')} AS date_creation,
         {_wall_clock_sql('date_derniere_maj')} AS date_derniere_maj,
         TRY_CAST({_field('satisfaction')} AS INTEGER) AS satisfaction,
         CAST(coalesce(json_array_length(json_extract(doc, '$.messages')), 0) AS INTEGER) AS nb_messages
  FROM one_doc),
ticket_fact AS (
  SELECT * EXCLUDE (sujet),
         CAST(trunc((epoch(date_derniere_maj) - epoch(date_creation)) / 86400) AS INTEGER) AS delai_resolution_jours
  FROM tickets)"""

STG_TICKETS_SQL = f"WITH {TICKETS_CTE} SELECT * FROM tickets"

TICKET_FACT_SQL = f"WITH {TICKETS_CTE} SELECT * FROM ticket_fact"

SUPPORT_KPIS_SQL = f"""WITH {TICKETS_CTE}
SELECT count(*) AS tickets, count(*) FILTER (WHERE statut IN ('ouvert', 'en_cours')) AS tickets_ouverts,
       avg(delai_resolution_jours) AS delai_moyen_jours, avg(satisfaction) AS satisfaction_moyenne,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE schema_ancien)) / count(*) END AS pct_schema_ancien
FROM ticket_fact"""

TICKETS_BY_STATUS_PRIORITY_SQL = f"""WITH {TICKETS_CTE}
SELECT statut, priorite, count(*) AS tickets FROM ticket_fact GROUP BY ALL"""

TICKETS_CREATED_VS_RESOLVED_SQL = f"""WITH {TICKETS_CTE},
c AS (SELECT strftime(date_creation, '%Y-%m') AS mois, count(*) AS n FROM ticket_fact
      WHERE date_creation IS NOT NULL GROUP BY 1),
r AS (SELECT strftime(date_derniere_maj, '%Y-%m') AS mois, count(*) AS n FROM ticket_fact
      WHERE statut IN ('resolu', 'ferme') AND date_derniere_maj IS NOT NULL GROUP BY 1)
SELECT coalesce(c.mois, r.mois) AS mois, coalesce(c.n, 0) AS crees, coalesce(r.n, 0) AS resolus
FROM c FULL JOIN r ON c.mois = r.mois ORDER BY 1"""
