"""The two best-match joins equal a brute-force search, ties included."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from comptoir.operators import joins
from comptoir.operators.joins import flag_known, fuzzy_best_match, nearest_match


def _trigrams(s):
    import re

    out = set()
    for w in re.findall(r"[^\W_]+", s.lower()):
        p = "  " + w + " "
        out |= {p[i:i + 3] for i in range(len(p) - 2)}
    return out


def _sim(a, b):
    ta, tb = _trigrams(a), _trigrams(b)
    if not ta or not tb:
        return 0.0
    return len(ta & tb) / len(ta | tb)


@pytest.mark.parametrize("seed", [7, 8])
def test_fuzzy_best_match_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    syll = ["LE", "GEN", "DRE", "SA", "RL", "FE", "VRE", "MAR", "TIN", "DU", "PONT", "AB"]
    names = sorted({"".join(rnd.choice(syll) for _ in range(rnd.randint(1, 4))) for _ in range(60)})
    cands = sorted({"".join(rnd.choice(syll) for _ in range(rnd.randint(1, 4))) for _ in range(25)})
    # Two typed spellings of one candidate key, to exercise the second tie-break.
    rows = [(c, f"{c.lower()} typed", Decimal(i)) for i, c in enumerate(cands)] + [(cands[0], "AAA first", Decimal(99))]
    left = spark.createDataFrame([(n,) for n in names + ["", "ZZZZ"]], "name string")
    right = spark.createDataFrame(rows, "key string, typed string, pct decimal(9,4)")
    got = {
        r["name"]: (r["score"], r["typed"])
        for r in fuzzy_best_match(left, "name", right, "key", ["typed"], ["typed", "pct"]).collect()
    }
    for n in names + ["", "ZZZZ"]:
        best = max(rows, key=lambda r: (_sim(n, r[0]), [-ord(ch) for ch in r[0]] + [0] * 40, [-ord(ch) for ch in r[1]]))
        scores = sorted(((-_sim(n, r[0]), r[0], r[1]) for r in rows))
        exp_score, exp_typed = -scores[0][0], scores[0][2]
        assert abs(got[n][0] - exp_score) < 1e-12, n
        assert got[n][1] == exp_typed, (n, got[n], exp_typed, best)


def test_fuzzy_best_match_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK", 7)
    rnd = random.Random(9)
    made = lambda n: sorted({"".join(rnd.choice(["LE", "GEN", "SA", "RL", "MAR", "TIN", "DU"]) for _ in range(rnd.randint(1, 4))) for _ in range(n)})
    names, cands = made(60), made(30)
    left, right = spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(c,) for c in cands], "key string")
    got = {r["name"]: (r["score"], r["key"]) for r in fuzzy_best_match(left, "name", right, "key", ["key"], ["key"]).collect()}
    assert got == {n: min(((_sim(n, c), c) for c in cands), key=lambda x: (-x[0], x[1])) for n in names}


def test_shared_trigrams_are_summed_as_bits():
    rnd = np.random.default_rng(3)
    held = rnd.integers(0, 1 << 63, (40, 3), dtype=np.uint64)
    table = rnd.integers(0, 40, (5, 23))
    bits = lambda rows: (rows[..., None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(int)
    for width in (1, 2, 3, 8, 23):
        digits = joins._summed(held, table[:, :width])
        assert (sum(bits(d) << k for k, d in enumerate(digits)) == bits(held)[table[:, :width]].sum(axis=1)).all()


def test_fuzzy_best_match_halves_wide_blocks(monkeypatch):
    monkeypatch.setattr(joins, "MOST_BITS", 2000)
    rnd = random.Random(4)
    made = lambda n: sorted({"".join(rnd.choice("ABCDE") for _ in range(rnd.randint(1, 12))) for _ in range(n)}) + ["ZZ" * 200]
    codes = lambda names: [sorted(ord(g[0]) << 42 | ord(g[1]) << 21 | ord(g[2]) for g in _trigrams(n)) for n in names]
    names, cands = made(150), made(400)
    table = lambda rows, name, size: pa.table({name: rows, "__g": codes(rows), size: [len(c) for c in codes(rows)]})
    found, got = joins._closest(table(names, "__l", "__a"), table(cands, "__r", "__b")), {}
    for row in found.to_pylist():
        got[row["__l"]] = min(got.get(row["__l"], (0, "")), (-row["__score"], row["__r"]))
    best = {n: min((-_sim(n, c), c) for c in cands) for n in names}
    assert got == {n: b for n, b in best.items() if b[0] < 0}


def test_fuzzy_best_match_spreads_its_blocks(spark):
    names = spark.createDataFrame([(f"NAME {k}",) for k in range(60)], "name string")
    plan = fuzzy_best_match(names, "name", names, "name", ["name"], ["name"])._jdf.queryExecution().executedPlan().toString()
    # Exchanges of a stated width are the ones that are not made narrower.
    assert plan.count("REPARTITION_BY_NUM") == 2


def test_fuzzy_best_match_without_candidates(spark):
    left = spark.createDataFrame([("ABC",)], "name string")
    right = spark.createDataFrame([], "key string, typed string")
    r = fuzzy_best_match(left, "name", right, "key", ["typed"], ["typed"]).first()
    assert r["score"] is None and r["typed"] is None


def test_nearest_match_equals_brute_force(spark):
    rnd = random.Random(3)
    base = dt.date(2026, 1, 1)
    ledger = [
        (i, rnd.randint(1, 3), Decimal(rnd.choice(["10.00", "10.01", "20.00"])), base + dt.timedelta(days=rnd.randint(0, 40)))
        for i in range(1, 120)
    ]
    ledger.append((500, 1, Decimal("10.00"), None))
    invoices = [
        (f"F{i}", rnd.choice([1, 2, 3, None]), Decimal(rnd.choice(["10.00", "10.01", "20.00", "30.00"])),
         rnd.choice([base + dt.timedelta(days=rnd.randint(0, 40)), None]))
        for i in range(80)
    ]
    invoices += invoices[:5]  # repeated invoices keep their own rows
    left = spark.createDataFrame(invoices, "num string, sup int, amount decimal(18,2), d date")
    right = spark.createDataFrame(ledger, "id int, sup int, amount decimal(18,2), ld date")
    out = nearest_match(left, right, [("sup", "sup"), ("amount", "amount")], "d", "ld", "id", gap="gap")
    got = sorted((r["num"], r["id"], r["gap"]) for r in out.collect())

    def brute(inv):
        num, sup, amount, d = inv
        c = [l for l in ledger if sup is not None and l[1] == sup and abs(l[2] - amount) < Decimal("0.01")]
        if not c:
            return (num, None, None)

        def gap(l):
            return None if d is None or l[3] is None else abs((d - l[3]).days)

        best = min(c, key=lambda l: (gap(l) is None, gap(l) or 0, l[0]))
        return (num, best[0], gap(best))

    assert got == sorted(brute(i) for i in invoices)


def test_flag_known_null_rules(spark):
    df = spark.createDataFrame([(1,), (None,), (9,)], "k int")
    ref = spark.createDataFrame([(1,), (1,), (None,)], "id int")
    strict = [r["f"] for r in flag_known(df, "k", ref, "id", "f").orderBy(F.col("k").asc_nulls_first()).collect()]
    loose = [r["f"] for r in flag_known(df, "k", ref, "id", "f", null_is_known=True).orderBy(F.col("k").asc_nulls_first()).collect()]
    assert strict == [False, True, False]
    assert loose == [True, True, False]


def test_customer_dimension_equals_brute_force(spark, data_dir):
    from comptoir.plans.sales import Sales
    from comptoir.tables import Tables

    for scale in ("sf0.001", "odd"):
        s = Sales(Tables(spark, f"{data_dir}/{scale}"))
        cands = [
            (r.client_nom_normalise, r.client_nom_saisi, r.remise_pct)
            for r in s.stg_discounts.where("remise_valide AND client_nom_normalise IS NOT NULL").collect()
        ]
        got = s.customer_dimension.collect()
        customers = s.stg_customers.collect()
        assert len(got) == len(customers)
        by_code = {}
        for r in got:
            by_code.setdefault((r.clicod, r.clinom), []).append(r)
        for c in customers:
            rows = by_code[(c.clicod, c.clinom)]
            if not cands:
                assert all(r.remise_score_confiance is None for r in rows)
                continue
            best = min(cands, key=lambda k: (-_sim(c.clinom_normalise, k[0]), k[0], k[1]))
            score = _sim(c.clinom_normalise, best[0])
            for r in rows:
                assert abs(r.remise_score_confiance - score) < 1e-12, (scale, c.clinom)
                if score >= 0.5:
                    assert (r.remise_source_nom, r.remise_pct) == (best[1], best[2]), (scale, c.clinom)
                else:
                    assert r.remise_source_nom is None and r.remise_pct is None
