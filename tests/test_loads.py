"""Stored tables: replace, append once, change feeds, history, incremental facts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from comptoir.operators.history import scd2_merge
from comptoir.operators.loads import Manifest, StoredTable, append_once, load_replace
from comptoir.plans.finance import apply_supplier_changes, current_suppliers, normalized_changes
from comptoir.plans.marketing import erase_contacts, split_late_events
from comptoir.tables import Tables

CDC_DDL = "cdc_lsn string, cdc_seqval string, cdc_operation int, FournisseurID long, RaisonSociale string, SIREN string, IBAN string"


def lsn(n):
    return f"{n:020x}"


def test_load_replace_keeps_old_rows_on_empty(spark, scratch):
    t = StoredTable(spark, f"{scratch}/t")
    assert load_replace(t, spark.createDataFrame([(1,), (2,)], "a int")) == 2
    assert load_replace(t, spark.createDataFrame([], "a int")) == 0
    assert sorted(r[0] for r in t.read().collect()) == [1, 2]


def test_append_once_returns_the_rows_of_new_files(spark, scratch):
    rows = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "b")], "v string, _source_file string")
    m = Manifest(spark, f"{scratch}/manifest")
    assert append_once(spark, f"{scratch}/raw", m, "t", rows.where("_source_file = 'a'")).count() == 1
    second = append_once(spark, f"{scratch}/raw", m, "t", rows)
    assert sorted(r.v for r in second.collect()) == ["2", "3"]
    assert spark.read.parquet(f"{scratch}/raw").count() == 3


def test_append_once_twice_equals_once(spark, scratch):
    rows = spark.createDataFrame([("x", "f1"), ("x", "f1"), ("y", "f2")], "v string, _source_file string")
    m = Manifest(spark, f"{scratch}/manifest")
    first = append_once(spark, f"{scratch}/raw", m, "t", rows)
    assert first.count() == 3
    second = append_once(spark, f"{scratch}/raw", m, "t", rows)
    assert second.count() == 0
    assert spark.read.parquet(f"{scratch}/raw").count() == 3


def test_change_feed_last_change_wins(spark):
    feed = spark.createDataFrame(
        [
            (lsn(0), lsn(0), 2, 1, "A", "1", "I"),
            (lsn(0), lsn(0), 2, 2, "B", "2", "I"),
            (lsn(5), lsn(1), 3, 1, "A", "1", "I"),
            (lsn(5), lsn(2), 4, 1, "A2", "1", "I"),
            (lsn(7), lsn(1), 2, 3, "C", None, None),
            (lsn(7), lsn(2), 1, 3, "C", None, None),  # insert then delete in one transaction
            (lsn(9), lsn(1), 1, 2, "B", "2", "I"),
        ],
        CDC_DDL,
    )
    state = apply_supplier_changes(normalized_changes(feed))
    got = sorted(tuple(r) for r in current_suppliers(state).select("FournisseurID", "RaisonSociale", "cdc_operation").collect())
    assert got == [(1, "A2", "update_after")]
    # Replaying an older batch onto the state changes nothing.
    replay = state.unionByName(normalized_changes(feed.where(F.col("cdc_lsn") <= lsn(5))))
    again = sorted(tuple(r) for r in current_suppliers(apply_supplier_changes(replay)).select("FournisseurID", "RaisonSociale", "cdc_operation").collect())
    assert again == got


def test_scd2_rerun_adds_nothing(spark):
    snap = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    t1 = F.lit("2026-01-01 00:00:00").cast("timestamp")
    t2 = F.lit("2026-02-01 00:00:00").cast("timestamp")
    h = scd2_merge(None, snap, "id", ["v"], t1)
    h2 = scd2_merge(h, snap, "id", ["v"], t2)
    assert h2.count() == 2
    changed = spark.createDataFrame([(1, "a2")], "id long, v string")
    h3 = scd2_merge(h2, changed, "id", ["v"], t2).orderBy("id", "valid_from").collect()
    assert [(r.id, r.v, r.valid_to is None) for r in h3] == [(1, "a", False), (1, "a2", True), (2, "b", True)]


def test_late_events_rule(spark):
    ts = dt.datetime
    ev = spark.createDataFrame(
        [
            ("f1", ts(2026, 1, 1, 0, 0), ts(2026, 1, 1, 10)),
            ("f1", ts(2026, 1, 1, 0, 0), ts(2026, 1, 1, 12)),
            ("f1b", ts(2026, 1, 1, 5, 0), ts(2026, 1, 1, 11)),  # same day, after f1: late
            ("f2", ts(2026, 1, 2, 0, 0), ts(2026, 1, 1, 12)),  # equal to the stored maximum: late
            ("f2", ts(2026, 1, 2, 0, 0), ts(2026, 1, 1, 13)),
            ("f3", ts(2026, 1, 3, 0, 0), None),
        ],
        "_source_file string, recu_le timestamp, horodatage timestamp_ntz",
    )
    kept, late = split_late_events(ev)
    assert sorted(r.horodatage.hour for r in kept.collect()) == [10, 12, 13]
    assert late.count() == 3


def test_erasure_is_case_insensitive_and_idempotent(spark):
    # Contacts and requests made up for the test.
    contacts = spark.createDataFrame(
        [(1, "Ann@X.test", "Ann", "Lee", None), (2, "bob@x.test", "Bob", "Ray", None)],
        "id long, email string, prenom string, nom string, date_creation date",
    )
    req = spark.createDataFrame([("ann@x.TEST",)], "email string")
    once = erase_contacts(contacts, req)
    rows = {r.id: r for r in once.collect()}
    assert rows[1].email == "anonymise-1@rgpd.local" and rows[1].nom == "ANONYMISE" and rows[1].anonymise
    assert rows[2].email == "bob@x.test" and not rows[2].anonymise
    twice = erase_contacts(once.drop("anonymise"), req)
    assert {r.id: r.email for r in twice.collect()} == {1: "anonymise-1@rgpd.local", 2: "bob@x.test"}


def test_many_small_loads_leave_few_folders(spark, scratch):
    table = StoredTable(spark, scratch)
    for k in range(70):
        table.append(spark.range(k, k + 1))
    assert sorted(r[0] for r in table.read().collect()) == list(range(70))
    assert len(table.folders()) <= 14


def test_supplier_feed_load_resumes_from_cursor(spark, data_dir, scratch):
    from comptoir.plans.finance import Finance, load_supplier_feed

    t = Tables(spark, f"{data_dir}/sf0.01")
    feed = t["fournisseurs_cdc"]
    positions = sorted(r[0] for r in feed.select(F.lower("cdc_lsn")).distinct().collect())
    middle = positions[len(positions) // 2]
    first, c1 = load_supplier_feed(spark, scratch, feed.where(F.lower("cdc_lsn") <= middle))
    assert c1 == middle
    final, c2 = load_supplier_feed(spark, scratch, feed)
    again, c3 = load_supplier_feed(spark, scratch, feed)
    expected = sorted(map(tuple, Finance(t).supplier_cdc_apply.collect()))
    assert sorted(map(tuple, final.collect())) == expected
    assert sorted(map(tuple, again.collect())) == expected
    assert c2 == c3 == positions[-1]


def test_erasure_counts_suppression_and_history(spark, scratch):
    from comptoir.plans.marketing import apply_suppression, erase_history, erase_subject, erasure_counts, suppression_list

    # Contacts and requests made up for the test.
    contacts = spark.createDataFrame(
        [(1, "Ann@X.test", "Ann", "Lee", None), (2, "bob@x.test", "Bob", "Ray", None)],
        "id long, email string, prenom string, nom string, date_creation date",
    )
    requests = spark.createDataFrame([("ann@x.test",), ("nobody@x.test",)], "email string")
    counts = {r.demande: (r.lignes_effacees, r.echec) for r in erasure_counts(contacts, requests).collect()}
    assert counts == {"ann@x.test": (1, False), "nobody@x.test": (0, True)}
    erase_subject(spark, contacts, requests, store=scratch)
    reloaded = apply_suppression(contacts, suppression_list(spark, scratch))
    assert {r.id: r.nom for r in reloaded.collect()} == {1: "ANONYMISE", 2: "Ray"}
    history = spark.createDataFrame(
        [(1, "ann@x.test", "Ann", "Lee", dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)),
         (1, "ANN@x.test", "Ann", "Lee", dt.datetime(2026, 2, 1), None),
         (2, "bob@x.test", "Bob", "Ray", dt.datetime(2026, 1, 1), None)],
        "id long, email string, prenom string, nom string, valid_from timestamp, valid_to timestamp",
    )
    erased = erase_history(history, requests)
    assert sorted((r.id, r.email) for r in erased.collect()) == [
        (1, "anonymise-1@rgpd.local"), (1, "anonymise-1@rgpd.local"), (2, "bob@x.test")]
