"""Marketing: contacts, campaigns, sends, web events, vendor statistics."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.parsing import RATE
from comptoir.functions.rules import SEND_STATUS_RULES, prefix_rules
from comptoir.functions.text import normalize_email
from comptoir.operators.commits import TableSet
from comptoir.operators.dedup import flag_shared_key
from comptoir.operators.export import check_acknowledged, count_contacts, drop_batches, segment_batches, send_batches
from comptoir.operators.history import scd2_merge
from comptoir.operators.joins import flag_known
from comptoir.operators.loads import StoredTable, load_replace
from comptoir.session import new_store
from comptoir.sources.api_pages import assemble_fetches
from comptoir.sources.json_files import scan_json_array
from comptoir.tables import Tables

# One web event as landed: nested context object, ids as numbers.
WEB_EVENT_SCHEMA = (
    "struct<session_id:bigint,contact_id:bigint,type:string,horodatage:string,"
    "contexte:struct<utm_source:string,utm_medium:string,utm_campaign:string,page:string>>"
)
SEGMENT_NAME = "contacts_engages_non_desabonnes"
# Most contacts in one body sent to the mail tool.
SEGMENT_BATCH = 1_000
CONTACT_SNAPSHOT_TIME = "2026-09-01 00:00:00"
CONTACT_CHECKS = ["email", "prenom", "nom"]

SEND_FACT_CONTRACT = [
    ("envoi_id", "bigint"),
    ("contact_id", "bigint"),
    ("campagne_id", "bigint"),
    ("date_envoi", "date"),
    ("statut", "string"),
    ("contact_connu", "boolean"),
    ("campagne_nom", "string"),
]


def stage_contacts(raw: DataFrame) -> DataFrame:
    """Contacts with normalised e-mail, mojibake flag and duplicate flag."""
    typed = raw.select(
        F.col("id").cast("bigint").alias("contact_id"),
        normalize_email(F.col("email")).alias("email_normalise"),
        "prenom",
        "nom",
        F.col("nom").contains("Ã").alias("nom_encodage_suspect"),
        F.col("date_creation").cast("date").alias("date_creation"),
    )
    return flag_shared_key(typed, ["email_normalise"], "contact_doublon_probable")


def build_send_fact(sends: DataFrame, contacts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Sends with canonical status, known-contact flag and campaign name."""
    typed = sends.select(
        F.col("id").cast("bigint").alias("envoi_id"),
        F.col("contact_id").cast("bigint").alias("contact_id"),
        F.col("campagne_id").cast("bigint").alias("campagne_id"),
        F.col("date_envoi").cast("date").alias("date_envoi"),
        prefix_rules(F.col("statut"), SEND_STATUS_RULES, "INCONNU").alias("statut"),
    )
    flagged = flag_known(typed, "contact_id", contacts, "id", "contact_connu")
    names = campaigns.select(F.col("id").alias("__cid"), F.col("nom").alias("campagne_nom"))
    return flagged.join(names, flagged["campagne_id"] == names["__cid"], "left").drop("__cid")


def send_counts(send_fact: DataFrame) -> DataFrame:
    """Per campaign: sends, opens (clicks included), clicks, unsubscribes."""
    s = F.col("statut")
    return send_fact.groupBy("campagne_id").agg(
        F.count(F.lit(1)).alias("envoyes"),
        F.count_if(s.isin("OUVERT", "CLIQUE")).alias("ouverts"),
        F.count_if(s == "CLIQUE").alias("clics"),
        F.count_if(s == "DESABONNE").alias("desabonnements"),
    )


def stage_web_events(files: DataFrame, contacts: DataFrame) -> DataFrame:
    """Flattened, typed web events with normalised UTM fields."""
    ev = scan_json_array(files, WEB_EVENT_SCHEMA)
    src = F.lower(F.trim(F.col("contexte_utm_source")))
    typed = ev.select(
        "session_id",
        "contact_id",
        F.col("type").alias("type_evenement"),
        F.col("horodatage").try_cast("timestamp_ntz").alias("horodatage"),
        F.when(src == "emial", F.lit("email")).otherwise(src).alias("utm_source_normalise"),
        F.lower(F.trim(F.col("contexte_utm_medium"))).alias("utm_medium_normalise"),
        F.col("contexte_utm_campaign").alias("utm_campaign"),
        F.col("contexte_page").alias("page"),
        F.col("path").alias("_source_file"),
        "recu_le",
    )
    out = flag_known(typed, "contact_id", contacts, "id", "contact_connu", null_is_known=True)
    return out


WEB_FACT_COLUMNS = [
    "session_id",
    "contact_id",
    "type_evenement",
    "horodatage",
    "utm_source_normalise",
    "utm_medium_normalise",
    "utm_campaign",
    "page",
    "contact_connu",
]


def split_late_events(events: DataFrame, stored_max: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Events kept by the append-after-maximum rule, and the late ones.

    Files load one at a time in (arrival, path) order, and each appends its
    events strictly later than the greatest time already stored.  Since the
    stored maximum after a file is the maximum of every event loaded so far,
    an event is kept exactly when it is later than every event of all
    earlier files (and than ``stored_max``).

    The maximum over earlier files is a prefix maximum over the per-file
    maxima, computed in two levels so no task holds every file: within each
    arrival day (a window partitioned by day), and across days (one row per
    day).  The result is joined back to the events by file.
    """
    per_file = events.groupBy("_source_file", "recu_le").agg(F.max("horodatage").alias("__fmax"))
    per_file = per_file.withColumn("__day", F.to_date("recu_le"))
    in_day = Window.partitionBy("__day").orderBy("recu_le", "_source_file").rowsBetween(Window.unboundedPreceding, -1)
    per_file = per_file.withColumn("__before_in_day", F.max("__fmax").over(in_day))
    per_day = per_file.groupBy("__day").agg(F.max("__fmax").alias("__dmax"))
    days = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(F.col("__day").alias("__d"), F.max("__dmax").over(days).alias("__before_days"))
    per_file = per_file.join(per_day, per_file["__day"] == per_day["__d"], "left").select(
        F.col("_source_file").alias("__f"),
        F.greatest("__before_in_day", "__before_days").alias("__before"),
    )
    floor = F.col("__before")
    if stored_max is not None:
        floor = F.greatest(F.coalesce(floor, stored_max), stored_max)
    floor = F.coalesce(floor, F.lit("1900-01-01 00:00:00").cast("timestamp_ntz"))
    j = events.join(per_file, events["_source_file"] == per_file["__f"], "left").withColumn("__floor", floor)
    on_time = F.coalesce(F.col("horodatage") > F.col("__floor"), F.lit(False))
    kept = j.where(on_time).drop("__f", "__before", "__floor")
    late = j.where(~on_time).drop("__f", "__before", "__floor")
    return kept, late


def erase_contacts(contacts: DataFrame, requests: DataFrame, request_col: str = "email") -> DataFrame:
    """Anonymise contacts whose e-mail matches a request, ignoring case.

    No trimming is applied.  Matched rows get ``anonymise-<id>@rgpd.local``
    and ``ANONYMISE`` names; ``anonymise`` marks them.
    """
    keys = requests.select(F.lower(F.col(request_col)).alias("__req")).where(F.col("__req").isNotNull()).distinct()
    j = contacts.join(keys, F.lower(contacts["email"]) == keys["__req"], "left")
    hit = F.col("__req").isNotNull()
    return j.select(
        "id",
        F.when(hit, F.concat(F.lit("anonymise-"), F.col("id").cast("string"), F.lit("@rgpd.local"))).otherwise(F.col("email")).alias("email"),
        F.when(hit, F.lit("ANONYMISE")).otherwise(F.col("prenom")).alias("prenom"),
        F.when(hit, F.lit("ANONYMISE")).otherwise(F.col("nom")).alias("nom"),
        "date_creation",
        hit.alias("anonymise"),
    )


def erasure_counts(contacts: DataFrame, requests: DataFrame, request_col: str = "email") -> DataFrame:
    """Rows erased per request; a request matching nothing is a failure."""
    req = requests.select(F.col(request_col).alias("demande")).distinct()
    c = contacts.groupBy(F.lower("email").alias("__e")).agg(F.count(F.lit(1)).alias("lignes"))
    j = req.join(c, F.lower(req["demande"]) == c["__e"], "left")
    return j.select("demande", F.coalesce("lignes", F.lit(0)).alias("lignes_effacees")).withColumn(
        "echec", F.col("lignes_effacees") == 0
    )


def suppression_list(spark: SparkSession, store: str) -> DataFrame | None:
    """Erasure requests served so far from ``store``, or None."""
    return TableSet(spark, f"{store}/suppression").read("requests")


def apply_suppression(contacts: DataFrame, suppression: DataFrame) -> DataFrame:
    """Re-apply stored erasure requests to a fresh load of contacts."""
    return erase_contacts(contacts, suppression).drop("anonymise")


class Marketing:
    """Marketing models over the raw tables."""

    def __init__(self, tables: Tables):
        self.t = tables

    @cached_property
    def stg_contacts(self) -> DataFrame:
        return stage_contacts(self.t["marketing_contacts"])

    @cached_property
    def send_fact(self) -> DataFrame:
        return build_send_fact(self.t["marketing_envois"], self.t["marketing_contacts"], self.t["marketing_campagnes"])

    @cached_property
    def stg_web_events(self) -> DataFrame:
        return stage_web_events(self.t.landed("evenements_web"), self.t["marketing_contacts"])

    def web_events_fact(self) -> DataFrame:
        kept, _ = split_late_events(self.stg_web_events)
        return kept.select(*WEB_FACT_COLUMNS)

    @cached_property
    def vendor_fetches(self) -> tuple[DataFrame, DataFrame]:
        return assemble_fetches(self.t.landed("stats_saas"))

    @cached_property
    def vendor_campaign_stats(self) -> DataFrame:
        rows, _ = self.vendor_fetches
        return rows.select(
            "lot",
            "campagne_id",
            "nom",
            "envoyes",
            "ouverts",
            "clics",
            "desabonnements",
            F.col("taux_ouverture").try_cast(RATE).alias("taux_ouverture"),
            F.col("taux_clic").try_cast(RATE).alias("taux_clic"),
        )

    @cached_property
    def campaign_performance(self) -> DataFrame:
        own = send_counts(self.send_fact).select(
            F.col("campagne_id").alias("__cid"),
            F.col("envoyes").alias("envoyes_calcules"),
            F.col("ouverts").alias("ouverts_calcules"),
            F.col("clics").alias("clics_calcules"),
        )
        v = self.vendor_campaign_stats.drop("lot")
        j = v.join(own, v["campagne_id"] == own["__cid"], "left").drop("__cid")
        return j.withColumn("coherent_avec_mysql", F.col("envoyes") == F.col("envoyes_calcules"))

    def campaign_engagement(self) -> DataFrame:
        c = send_counts(self.send_fact).withColumnRenamed("campagne_id", "__cid")
        camp = self.t["marketing_campagnes"]
        j = camp.join(c, camp["id"] == c["__cid"], "left")
        cnt = {k: F.coalesce(F.col(k), F.lit(0)).cast("bigint") for k in ("envoyes", "ouverts", "clics", "desabonnements")}

        def rate(k):
            return F.when(cnt["envoyes"] > 0, F.round(cnt[k] / cnt["envoyes"], 4)).otherwise(F.lit(0)).cast(RATE)

        return j.select(
            F.col("id").cast("bigint").alias("campagne_id"),
            "nom",
            *[cnt[k].alias(k) for k in ("envoyes", "ouverts", "clics", "desabonnements")],
            rate("ouverts").alias("taux_ouverture"),
            rate("clics").alias("taux_clic"),
        )

    def campaign_web_traffic(self) -> DataFrame:
        # An event that was sent again is equal in all but its file.
        events = self.stg_web_events.where("utm_campaign is not null").select(*WEB_FACT_COLUMNS).distinct()
        campaigns = self.t["marketing_campagnes"].select(F.col("id").cast("bigint").alias("campagne_id"), "nom", "utm_campaign")
        traffic = events.groupBy("utm_campaign").agg(
            F.count(F.lit(1)).alias("evenements"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("contact_id").alias("contacts"),
            F.count_if(F.col("type_evenement") == "form_submit").alias("formulaires"),
        )
        visitors = events.where("contact_id is not null").select("utm_campaign", "contact_id").distinct()
        received = (
            visitors.join(campaigns.select("campagne_id", "utm_campaign"), "utm_campaign")
            .join(self.send_fact.select("campagne_id", "contact_id").distinct(), ["campagne_id", "contact_id"], "left_semi")
            .groupBy("campagne_id").agg(F.count(F.lit(1)).alias("contacts_destinataires"))
        )
        counts = ["evenements", "sessions", "contacts", "formulaires", "contacts_destinataires"]
        return campaigns.join(traffic, "utm_campaign", "left").join(received, "campagne_id", "left").select(
            "campagne_id", "nom", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]
        )

    def engaged_segment(self) -> DataFrame:
        s = self.send_fact.where(F.col("contact_id").isNotNull())
        per = s.groupBy("contact_id").agg(
            F.bool_or(F.col("statut") == "CLIQUE").alias("__c"),
            F.bool_or(F.col("statut") == "DESABONNE").alias("__d"),
        )
        return per.where(F.col("__c") & ~F.col("__d")).select(F.lit(SEGMENT_NAME).alias("segment"), "contact_id")

    def campaign_funnel(self) -> DataFrame:
        s = F.col("statut")
        f = self.send_fact.agg(
            F.count(F.lit(1)).alias("envoyes"),
            F.count_if(s.isin("OUVERT", "CLIQUE")).alias("ouverts"),
            F.count_if(s == "CLIQUE").alias("clics"),
            F.count_if(~F.col("contact_connu")).alias("inconnus"),
        )
        coh = self.campaign_performance.select(
            F.try_divide(F.count_if(F.col("coherent_avec_mysql")).cast("double"), F.count(F.lit(1)).cast("double"))
        ).scalar()
        dup = self.stg_contacts.select(
            F.try_divide(F.count_if(F.col("contact_doublon_probable")).cast("double"), F.count(F.lit(1)).cast("double"))
        ).scalar()

        def ratio(a, b):
            return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))

        head = f.select(
            F.stack(
                F.lit(8),
                F.lit("envoyes"), F.col("envoyes").cast("double"),
                F.lit("ouverts"), F.col("ouverts").cast("double"),
                F.lit("clics"), F.col("clics").cast("double"),
                F.lit("taux_ouverture"), ratio("ouverts", "envoyes"),
                F.lit("taux_clic"), ratio("clics", "envoyes"),
                F.lit("taux_clic_ouverture"), ratio("clics", "ouverts"),
                F.lit("pct_envois_contact_inconnu"), ratio("inconnus", "envoyes"),
                F.lit("pct_campagnes_coherentes"), coh,
            ).alias("mesure", "valeur")
        )
        by_status = self.send_fact.groupBy("statut").agg(F.count(F.lit(1)).cast("double").alias("valeur")).select(
            F.concat(F.lit("envois_"), F.col("statut")).alias("mesure"), "valeur"
        )
        dup_row = f.select(F.lit("pct_contacts_doublons").alias("mesure"), dup.alias("valeur"))
        return head.unionByName(dup_row).unionByName(by_status)

    def stats_agreement_check(self) -> DataFrame:
        return self.campaign_performance.where(F.col("coherent_avec_mysql") == F.lit(False)).select(
            "campagne_id", "nom", "envoyes", "envoyes_calcules"
        )


def load_contact_history(table: StoredTable, contacts: DataFrame, run_time: str, suppression: DataFrame | None = None) -> DataFrame:
    """Apply one contact snapshot to the stored history; rerun adds nothing.

    People on the ``suppression`` list (column ``email``) are erased from the
    snapshot and from every stored version.
    """
    stored = table.read()
    if suppression is not None:
        contacts = apply_suppression(contacts, suppression)
        stored = stored and erase_history(stored, suppression)
    snap = contacts.select(F.col("id").cast("bigint").alias("id"), *CONTACT_CHECKS)
    new = scd2_merge(stored, snap, "id", CONTACT_CHECKS, F.lit(run_time).cast("timestamp"))
    table.write(new)
    return table.read()


def append_later_events(tables: TableSet, events: DataFrame) -> DataFrame:
    """Append events strictly later than the stored maximum time.

    Files of ``events`` apply in (arrival, path) order.  Events at or before
    the maximum go to the table ``late``, so they are reported rather than
    silently lost.  Both tables change together: a load that stops half-way
    leaves both as they were.  Returns the fact.
    """
    current = tables.read("fact")
    floor = None if current is None else current.select(F.max("horodatage")).scalar()
    kept, late = split_late_events(events, floor)
    with tables.load() as load:
        load.add("fact", kept.select(*WEB_FACT_COLUMNS))
        load.add("late", late.select(*WEB_FACT_COLUMNS, "_source_file"))
    return tables.read("fact")


def _mk(spark: SparkSession, base: str) -> Marketing:
    return Marketing(Tables(spark, base))


def stg_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Typed contacts with duplicate and mojibake flags."""
    return _mk(spark, base).stg_contacts


def send_fact(spark: SparkSession, base: str) -> DataFrame:
    """E-mail sends with canonical status."""
    return _mk(spark, base).send_fact


def stg_web_events(spark: SparkSession, base: str) -> DataFrame:
    """Flattened web events from landed JSON files."""
    return _mk(spark, base).stg_web_events.select(*WEB_FACT_COLUMNS, "_source_file")


def web_events_fact(spark: SparkSession, base: str) -> DataFrame:
    """Append-only web events fact with the late-event rule, stored and read back."""
    return append_later_events(TableSet(spark, new_store(spark, "web_events_fact")), _mk(spark, base).stg_web_events)


def vendor_campaign_stats(spark: SparkSession, base: str) -> DataFrame:
    """Vendor statistics of complete fetches, stored and read back."""
    return load_vendor_stats(_mk(spark, base), new_store(spark, "vendor_stats"))


def load_vendor_stats(marketing: Marketing, store: str) -> DataFrame:
    """Replace the stored vendor statistics by those of complete fetches.

    Fetches that lack pages are listed with them in ``store``/incomplete and
    change nothing; without any complete fetch the stored rows stay.
    """
    spark = marketing.t.spark
    _, fetches = marketing.vendor_fetches
    StoredTable(spark, f"{store}/incomplete").write(fetches.where("not complet").select("lot", "pages_manquantes"))
    stats = StoredTable(spark, f"{store}/stats")
    load_replace(stats, marketing.vendor_campaign_stats)
    return stats.read_or_empty(marketing.vendor_campaign_stats.schema)


def campaign_performance(spark: SparkSession, base: str) -> DataFrame:
    """Vendor statistics next to our own counts."""
    return _mk(spark, base).campaign_performance


def campaign_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Per-campaign counts and rates from our own sends."""
    return _mk(spark, base).campaign_engagement()


def engaged_segment_export(spark: SparkSession, base: str) -> DataFrame:
    """Contacts who clicked and never unsubscribed, as sent to the mail tool."""
    return export_segment(_mk(spark, base).engaged_segment(), new_store(spark, "segment"))


def export_segment(segment: DataFrame, store: str, batch_size: int = SEGMENT_BATCH) -> DataFrame:
    """Send a segment in bounded batches; fails unless all of it arrived."""
    table = StoredTable(segment.sparkSession, f"{store}/segment")
    table.write(segment)
    stored = table.read()
    sent = drop_batches(segment_batches(stored, SEGMENT_NAME, "contact_id", batch_size), f"{store}/outbox")
    if not check_acknowledged(sent, stored.count()):
        raise ValueError(f"segment {SEGMENT_NAME}: not every contact was acknowledged")
    return stored


def deliver_segment(segment: DataFrame, store: str, send: Callable[[str], int] = count_contacts, batch_size: int = SEGMENT_BATCH) -> DataFrame:
    """Send a segment body by body with ``send`` and report the delivery.

    ``send`` takes a JSON body and answers the size it acknowledges; it runs
    in the tasks.  The answers are stored once, so a body that a retried task
    sends again counts once.  Fails when the sizes do not add up.
    """
    spark = segment.sparkSession
    contacts, answers = StoredTable(spark, f"{store}/segment"), StoredTable(spark, f"{store}/answers")
    contacts.write(segment)
    answers.write(send_batches(segment_batches(contacts.read(), SEGMENT_NAME, "contact_id", batch_size), send))
    size = contacts.read().count()
    report = answers.read().agg(F.coalesce(F.sum("acquitte"), F.lit(0)).alias("taille_acquittee")).select(
        F.lit(SEGMENT_NAME).alias("segment"),
        F.lit(size).cast("bigint").alias("taille_segment"),
        "taille_acquittee",
        (F.col("taille_acquittee") == size).alias("conforme"),
    )
    if not report.first()["conforme"]:
        raise ValueError(f"segment {SEGMENT_NAME}: not every contact was acknowledged")
    return report


def segment_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Delivery report of the engaged contacts."""
    return deliver_segment(_mk(spark, base).engaged_segment(), new_store(spark, "segment"))


def campaign_web_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Web traffic that each e-mail campaign brought."""
    return _mk(spark, base).campaign_web_traffic()


def campaign_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Marketing funnel measures."""
    return _mk(spark, base).campaign_funnel()


def stats_agreement_check(spark: SparkSession, base: str) -> DataFrame:
    """Campaigns whose vendor send count disagrees with ours."""
    return _mk(spark, base).stats_agreement_check()


def contact_history(spark: SparkSession, base: str, run_time: str = CONTACT_SNAPSHOT_TIME) -> DataFrame:
    """Type-2 contact history after one snapshot run."""
    table = StoredTable(spark, new_store(spark, "contact_history"))
    return load_contact_history(table, Tables(spark, base)["marketing_contacts"], run_time)


def erase_subject(spark: SparkSession, contacts: DataFrame, requests: DataFrame, store: str | None = None) -> DataFrame:
    """Erase the contacts named in ``requests`` (column ``email``).

    The requests are added to the suppression list in ``store`` (a fresh
    folder when not given), and the whole list is applied, so a reload of the
    source cannot bring an erased person back.  A contact history in
    ``store``/contact_history is erased too.  ``store``/report tells how many rows
    each request of this run erased and marks those that matched nothing;
    requests that match nobody at all are an error.
    """
    store = store or new_store(spark, "erasure")
    requests = requests.select("email").where("email is not null")
    with TableSet(spark, f"{store}/suppression").load() as load:
        load.add("requests", requests)
    suppression = suppression_list(spark, store)
    history = StoredTable(spark, f"{store}/contact_history")
    if history.exists():
        history.write(erase_history(history.read(), suppression))
    report = StoredTable(spark, f"{store}/report")
    report.write(erasure_counts(contacts, requests))
    if report.read().agg(F.bool_and("echec")).first()[0]:
        raise ValueError("erasure: no contact matches any of the requests")
    return erase_contacts(contacts, suppression)


def run_erasures(spark: SparkSession, contacts: DataFrame, requests: DataFrame, store: str | None = None) -> DataFrame:
    """Serve a batch of erasure requests, then load the contacts once more.

    ``requests`` has a column ``email``.  Returns one row per request: the
    contacts it erased, whether it failed by matching nobody, and how many of
    its contacts the reload restored.  The served requests, the contacts and
    their history stay in ``store``.
    """
    store = store or new_store(spark, "erasure")
    table, history = StoredTable(spark, f"{store}/contacts"), StoredTable(spark, f"{store}/contact_history")
    load_contact_history(history, contacts, CONTACT_SNAPSHOT_TIME)
    table.write(erase_subject(spark, contacts, requests, store).drop("anonymise"))
    served = suppression_list(spark, store)
    table.write(apply_suppression(contacts, served))
    load_contact_history(history, contacts, CONTACT_SNAPSHOT_TIME, served)
    named = table.read().where("email is distinct from concat('anonymise-', id, '@rgpd.local')").select("id")
    restored = contacts.join(named, "id", "left_semi").groupBy(F.lower("email").alias("__e")).agg(F.count(F.lit(1)).alias("n"))
    report = StoredTable(spark, f"{store}/report").read()
    return report.join(restored, F.lower("demande") == F.col("__e"), "left").select(
        "demande",
        F.col("lignes_effacees").alias("contacts_effaces"),
        F.when(F.col("echec"), "echec").otherwise("ok").alias("statut"),
        F.coalesce("n", F.lit(0)).alias("contacts_restaures"),
    )


def erase_history(history: DataFrame, suppression: DataFrame) -> DataFrame:
    """Apply erasure requests to every version of the contact history."""
    keys = suppression.select(F.lower("email").alias("__req")).distinct()
    ids = history.join(keys, F.lower(history["email"]) == keys["__req"], "inner").select(F.col("id").alias("__id")).distinct()
    j = history.join(ids, history["id"] == ids["__id"], "left")
    hit = F.col("__id").isNotNull()
    return j.select(
        "id",
        F.when(hit, F.concat(F.lit("anonymise-"), F.col("id").cast("string"), F.lit("@rgpd.local"))).otherwise(F.col("email")).alias("email"),
        F.when(hit, F.lit("ANONYMISE")).otherwise(F.col("prenom")).alias("prenom"),
        F.when(hit, F.lit("ANONYMISE")).otherwise(F.col("nom")).alias("nom"),
        "valid_from",
        "valid_to",
    )


# ---- the same models in plain SQL over the raw tables, for tests ----------

SEND_FACT_CTE = """
send_fact AS (
  SELECT e.id AS envoi_id, e.contact_id, e.campagne_id, e.date_envoi,
    CASE WHEN upper(trim(e.statut)) LIKE 'ENVOYE%' OR upper(trim(e.statut)) = 'SENT' THEN 'ENVOYE'
         WHEN upper(trim(e.statut)) LIKE 'OUVERT%' OR upper(trim(e.statut)) LIKE 'OPEN%' THEN 'OUVERT'
         WHEN upper(trim(e.statut)) LIKE 'CLIQUE%' OR upper(trim(e.statut)) LIKE 'CLICK%' THEN 'CLIQUE'
         WHEN upper(trim(e.statut)) LIKE 'DESABONNE%' OR upper(trim(e.statut)) LIKE 'UNSUB%' THEN 'DESABONNE'
         ELSE 'INCONNU' END AS statut,
    coalesce(e.contact_id IN (SELECT id FROM marketing_contacts), false) AS contact_connu,
    c.nom AS campagne_nom
  FROM marketing_envois e LEFT JOIN marketing_campagnes c ON c.id = e.campagne_id)"""

STG_CONTACTS_SQL = """
WITH c AS (
  SELECT id AS contact_id, lower(trim(email)) AS email_normalise, prenom, nom,
         CASE WHEN nom IS NOT NULL THEN contains(nom, 'Ã') END AS nom_encodage_suspect, date_creation
  FROM marketing_contacts)
SELECT *, count(*) OVER (PARTITION BY email_normalise) > 1 AS contact_doublon_probable FROM c"""

SEND_FACT_SQL = f"WITH {SEND_FACT_CTE} SELECT * FROM send_fact"

CAMPAIGN_ENGAGEMENT_SQL = f"""WITH {SEND_FACT_CTE},
n AS (
  SELECT campagne_id, count(*) AS envoyes,
         count(*) FILTER (WHERE statut IN ('OUVERT', 'CLIQUE')) AS ouverts,
         count(*) FILTER (WHERE statut = 'CLIQUE') AS clics,
         count(*) FILTER (WHERE statut = 'DESABONNE') AS desabonnements
  FROM send_fact GROUP BY campagne_id)
SELECT c.id AS campagne_id, c.nom, coalesce(envoyes, 0) AS envoyes, coalesce(ouverts, 0) AS ouverts,
       coalesce(clics, 0) AS clics, coalesce(desabonnements, 0) AS desabonnements,
       CAST(CASE WHEN coalesce(envoyes, 0) > 0 THEN round(CAST(ouverts AS DECIMAL(38,10)) / envoyes, 4) ELSE 0 END AS DECIMAL(9,4)) AS taux_ouverture,
       CAST(CASE WHEN coalesce(envoyes, 0) > 0 THEN round(CAST(clics AS DECIMAL(38,10)) / envoyes, 4) ELSE 0 END AS DECIMAL(9,4)) AS taux_clic
FROM marketing_campagnes c LEFT JOIN n ON n.campagne_id = c.id"""

ENGAGED_SEGMENT_EXPORT_SQL = f"""WITH {SEND_FACT_CTE}
SELECT 'contacts_engages_non_desabonnes' AS segment, contact_id FROM send_fact
WHERE contact_id IS NOT NULL
GROUP BY contact_id
HAVING bool_or(statut = 'CLIQUE') AND NOT bool_or(statut = 'DESABONNE')"""
