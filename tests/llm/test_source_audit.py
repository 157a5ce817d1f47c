"""Source divergences against a plain count, and the numbering transducer."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from comptoir.llm import source_audit
from comptoir.llm.source_audit import audit_sources
from comptoir.llm.transducer import Transducer


def _expected(rows, min_docs=3, top=200):
    docs, counts = {}, {}
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        docs.setdefault(lang, Counter()).update(set(terms))
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
    out = set()
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        part = lambda seen: {t: 1 + 1_000_000_000 * (seen[t] + 1) // (sum(seen[k] for k in kept) + len(kept)) for t in kept}
        whole, shares = part(sum(sources.values(), Counter())), {s: part(seen) for s, seen in sources.items()}
        for s, p in shares.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in shares.items() if o != s]
            terms = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if sources[s][t] and p[t] > whole[t]]
            for name, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, name, item, value, k + 1) for k, (value, item) in enumerate(found) if name == "pair" or k < top}
    return out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["".join(draw.choice("abÉéßzZ日") for _ in range(draw.randint(1, 4))) for _ in range(150)]
    rows = [(" ".join(draw.choices(words, k=draw.randint(0, 40))) + draw.choice(["", "!", "\n7x", "-É"]), draw.choice(["en", "fr", None]), draw.choice(["a", "b", "é", None])) for _ in range(120)]
    # Odd rows: nothing at all, no letters, a language without shared terms, a repeated row, a long text.
    return [*rows, (None, None, None), ("12 34 !", "en", "digits"), ("only here", "xx", "a"), ("nor this", "xx", "b"), rows[0], (" ".join(words * 300), "en", "long")]


@pytest.mark.parametrize("run, held", [(1 << 16, 1 << 24), (7, 20)])
def test_equals_a_plain_count(spark, rows, monkeypatch, run, held):
    # Short runs and portions take the same steps as a vocabulary that is too large to hold.
    monkeypatch.setattr(source_audit, "RUN", run)
    monkeypatch.setattr(source_audit, "HELD", held)
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    clash = [F.lit("mine").alias(c) for c in ("place", "n", "total", "terms", "rank", "item")]
    got = [tuple(r) for r in audit_sources(docs.select("*", *clash), top=12).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected(rows, top=12)


def test_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_transducer_numbers_terms_in_order():
    draw = random.Random(1)
    terms = sorted({bytes(draw.choices(b"abc\xc3\xa9", k=draw.randint(0, 7))) for _ in range(2000)})
    machine = Transducer(terms)
    assert machine.places(terms).tolist() == list(range(len(terms)))
    assert [machine.term(k) for k in range(len(terms))] == terms
    other = [w for w in (bytes(draw.choices(b"abcd", k=6)) for _ in range(500)) if w not in set(terms)]
    assert set(machine.places(other).tolist()) == {-1}
    # Endings are shared: all words of one length need one node per letter.
    assert len(Transducer(sorted({bytes([a, b, c]) for a in b"abc" for b in b"abc" for c in b"abc"})).final) == 4
