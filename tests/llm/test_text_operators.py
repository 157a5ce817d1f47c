"""Training-text operators against brute force, on small made-up rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from comptoir.llm.decontamination import align, find_leaks
from comptoir.llm.language_model import CLASSES, score_texts, train
from comptoir.llm.license_scan import NOTICES, scan_licences
from comptoir.llm.line_dedup import drop_shared_lines
from comptoir.llm.near_dedup import near_duplicates
from comptoir.llm.quality_classifier import grade_texts, train_grades
from comptoir.llm.quality_rules import judge_quality
from comptoir.llm.queries import junk_pages
from comptoir.llm.sharding import hilbert_index, shard_rows
from comptoir.llm.source_mixing import mix_sources
from comptoir.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so", "ti", "va") for b in ("ben", "dor", "fil", "gat", "hun", "jop", "lek", "wim")]


def _prose(seed, n):
    draw = random.Random(seed)
    return [draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n)]


def _rows():
    """Texts, edited copies, and odd rows: NULLs, blanks, repeats, a long text."""
    rows = []
    for k in range(12):
        words = _prose(k, 60 + 5 * k)
        for copy in range(4):
            changed = list(words)
            for i in range(copy):
                changed[7 * i + copy] = "x" * (copy + 2)
            rows.append((10 * k + copy, " ".join(changed[:30]) + "\nShared line\n" + " ".join(changed[30:]), "en", f"s{k % 3}", 5))
    rows += [(900, None, None, None, None), (901, "", "en", "s0", 0), (902, " \t\n", "en", None, 3), (903, "One", "fr", "s1", 3), (904, "one", "fr", "s1", 3)]
    rows += [(905, " ".join(_prose(99, 30_000)), "en", "s2", 9), rows[0], (None, rows[4][1], "en", "s1", 5)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    clash = [F.lit("mine").alias(c) for c in ("size", "slot", "row", "line", "stay", "lines", "centre", "rule", "limit")]
    return spark.createDataFrame(_rows(), SCHEMA).select("*", *clash)


def test_near_duplicates_equal_all_pairs(docs):
    texts = {r[0]: (r[1] or "").lower().split() for r in _rows() if r[0] is not None}
    sets = {i: {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set() for i, w in texts.items()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    got = near_duplicates(docs, width=3, percent=85).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(sets[i]), root[i]) for i in sets}
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_near_copies_in_a_large_group_find_each_other(spark):
    # Made-up edits: 500 pairs around one text, at 0.84 to it and 0.86 to each other.
    base = _prose(77, 600)
    rows = [(0, " ".join(base))]
    for k in range(500):
        places = random.Random(k).sample(range(5, 595, 5), 25)
        for d, changed in ((2 * k + 1, places[:17]), (2 * k + 2, places[:10] + places[17:])):
            rows.append((d, " ".join(f"pair{k}" if i in changed else w for i, w in enumerate(base))))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == {d: d - 1 if d and d % 2 == 0 else d for d, _ in rows}


def test_shared_lines(docs):
    key = lambda line: line.strip(" \t\x0b\f\r").lower()
    texts = [(r[0], r[1] or "") for r in _rows()]
    times = Counter(k for _, t in texts for k in {key(x) for x in t.split("\n")} if k)
    want = Counter()
    for i, t in texts:
        lines = t.split("\n")
        stay = [x for x in lines if not (key(x) and times[key(x)] >= 10)]
        want[i, len(lines), len(lines) - len(stay), "\n".join(stay)] += 1
    got = drop_shared_lines(docs, min_docs=10)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()) == want


def test_mix_meets_targets(docs):
    got = mix_sources(docs, weights=(1, 2, 3)).collect()
    by = {}
    for r in got:
        assert r["size"] == len((r.text or "").split()) and 0 <= r.rounds <= 3
        own = by.setdefault(r.source, [0, 0, r.target])
        own[0] += r["size"] * r.rounds
        own[1] = max(own[1], r["size"])
    assert abs(sum(x[2] for x in by.values()) - sum(r["size"] for r in got)) < 1e-6
    assert all(abs(taken - target) <= largest for taken, largest, target in by.values())


def test_shards_are_even_and_gapless(docs):
    got = shard_rows(docs, ["source", "lang", "n_chars"], ["doc_id"], shards=7).select("shard", "slot").collect()
    sizes = Counter(r.shard for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 7
    assert {(r.shard, r.slot) for r in got} == {(s, k) for s, n in sizes.items() for k in range(n)}


def test_hilbert_steps_to_a_neighbouring_cell(spark):
    cells = [F.shiftright("id", 3 * k).bitwiseAND(F.lit(7)) for k in range(3)]
    got = spark.range(512).select(hilbert_index(cells, 3).alias("h"), *[c.alias(f"c{k}") for k, c in enumerate(cells)]).orderBy("h").collect()
    assert [r.h for r in got] == list(range(512))
    assert all(sum(abs(a[k] - b[k]) for k in (1, 2, 3)) == 1 for a, b in zip(got, got[1:], strict=False))


def test_language_model_is_normalised_and_learns_order(docs):
    pairs = np.array([5 * CLASSES + 9, 9 * CLASSES + 5, 7 * CLASSES + 7])
    table = 10.0 ** train(pairs, np.array([50.0, 50.0, 10.0])).astype(float)
    assert np.allclose(table.sum(axis=1), 1, atol=1e-4)
    assert table[5, 9] > 0.8 and table[9, 5] > 0.8
    texts = [(r[0], [*(r[1] or "").lower().split(), "\n"]) for r in _rows()]
    learnt = Counter(w for i, t in texts if i is not None and i % 3 for w in t)
    total, kinds = sum(learnt.values()), len(learnt)
    want = sorted((str(i), len(t), sum(w in learnt for w in t), round(sum(np.log10((learnt[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in t), 4)) for i, t in texts)
    got = score_texts(docs, learn="doc_id % 3 <> 0").collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == want


def test_quality_limits_follow_the_source(docs, spark):
    noisy = spark.createDataFrame([(2000 + k, " ".join(w + "%%%" for w in _prose(k, 80)), "en", "s0", 1) for k in range(3)], SCHEMA)
    got = {r.doc_id: r for r in judge_quality(docs.unionByName(noisy, allowMissingColumns=True), least=10).collect()}
    assert not any(got[2000 + k].kept or got[2000 + k].base_failed for k in range(3))
    assert all(got[10 * k + c].kept for k in range(12) for c in range(4))
    assert got[900].base_failed and got[900].n_words == 0 and got[0].word_chars == sum(map(len, _rows()[0][1].split()))


def test_repeated_lines_and_stuttering_are_judged(spark):
    plain = [(k, "\n".join(" ".join(_prose(100 * k + n, 12)) for n in range(12))) for k in range(60)]
    lines = "\n".join(line for n in range(20) for line in (" ".join(_prose(7000 + n, 12)), "yes", "no"))
    stutter = " ".join(w for n, w in enumerate(_prose(9000, 200)) for _ in range(1 + (n % 3 == 0)))
    docs = spark.createDataFrame([*plain, (100, lines), (101, stutter)], "doc_id long, text string").selectExpr("*", "'en' lang", "'web' source")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert all(got[k].kept for k, _ in plain)
    assert not any(got[k].kept or got[k].base_failed for k in (100, 101))


def test_grades_on_held_out_texts(spark):
    # Made-up ratings: one marker word each for the two lower grades.
    marks = {0: ["vile"], 1: ["junk"], 2: []}
    rows = [(k, " ".join([*_prose(k, 50), *marks[k % 3]]), k % 3) for k in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = train_grades(texts.select("doc_id", "text"), texts.where("doc_id < 300").select("doc_id", "grade"), levels=3)
    got = grade_texts(texts.where("doc_id >= 300"), model).collect()
    assert np.mean([sum(p >= 0.5 for p in r.tails) == r.grade for r in got]) > 0.95


def test_licence_notices(spark):
    text = "Intro text here\nreleased under the MIT license\n\nThis work is licensed under the\nGNU General Public License, version 3.\n\nMIT"
    got = scan_licences(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.line, r.n_lines, r.licence, r.dice) for r in got] == [(1, 1, 1, "MIT", 1.0), (1, 3, 2, "GPL-3.0", 1.0)]


def test_sibling_licences_keep_their_names(spark):
    # Sentences as authors write them, each with the names it may be given.
    notes = [
        ("This photo is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License.", "CC-BY-ND-3.0"),
        ("The dataset is licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
        ("This work is licensed under the Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.", "CC-BY-NC-ND-4.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "CC-BY-SA-3.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 2.5 License.", None),
        ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 1, or (at your option) any later version.", None),
        ("Use of this source code is governed by a MIT-style license that can be found in the LICENSE file.", "MIT"),
    ]
    got = {r.doc_id: r.licence for r in scan_licences(spark.createDataFrame([(k, t) for k, (t, _) in enumerate(notes)], "doc_id long, text string")).collect()}
    assert [got.get(k) for k in range(len(notes))] == [name for _, name in notes]


def test_licence_texts_and_notices_inside_passages(spark):
    full = {name: text for name, text in NOTICES if len(text) > 400}
    texts = ["Some words here. Released under the MIT License. And some more words follow in the same line."]
    texts += ["Copyright (c) 2020 Somebody\n\n" + full[x] for x in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "AGPL-3.0", "CC-BY-4.0")]
    texts += ["/*\n * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
              " * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version.\n */\nint main() {}"]
    texts += ["# SPDX-License-Identifier: Apache-2.0\nimport os", "released under the rules of the house and the general public"]
    got = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.licence) for r in sorted(got)] == list(enumerate(["MIT", "MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "AGPL-3.0", "CC-BY-4.0", "GPL-2.0", "Apache-2.0"]))
    assert {r.doc_id: (r.line, r.n_lines) for r in got}[7] == (1, 4)


def test_alignment_equals_the_plain_table():
    draw = random.Random(4)
    for _ in range(30):
        a, b = ([draw.randrange(4) for _ in range(draw.randrange(1, 9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = max(0, table[i][j] + (2 if x == y else -1), table[i][j + 1] - 1, table[i + 1][j] - 1)
        assert align(np.array(a), np.array(b))[0] == max(map(max, table))


def test_leaks_whole_edited_and_none(spark):
    items = [(k, " ".join(_prose(500 + k, 40))) for k in range(5)] + [(8, None), (9, " ")]
    edited = items[1][1].split()
    edited[5::9] = ["changed"] * len(edited[5::9])
    rows = [(1, "before " + items[0][1].upper() + " after"), (2, " ".join([*_prose(1, 50), *edited])), (3, " ".join(_prose(2, 90))), (4, None), (5, "")]
    got = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 0), (2, 1)]
    assert {r.doc_id: r.score for r in got}[1] == 1.0


def test_leaks_with_dense_edits_equal_all_alignments(spark):
    # Made-up edits: every n-th word changed, only a part kept, words put between.
    items = [(k, " ".join(_prose(600 + k, 40))) for k in range(4)] + [(7, "ka lo mi")]
    words = items[0][1].split()
    texts = [[("changed" if k % n == n - 1 else w) for k, w in enumerate(words)] for n in (7, 6, 5, 4, 3, 2)]
    texts += [words, words[:21], words[:19], [x for w in words for x in (w, "between")], ["ka", "lo", "so"], ["ka", "lo", "mi"]]
    rows = [(k, " ".join([*_prose(k, 300 * (k % 3)), *t, *_prose(50 + k, 90)])) for k, t in enumerate(texts)]
    number = {w: n for n, w in enumerate({w for _, t in items + rows for w in t.split()})}
    coded = lambda t: np.array([number[w] for w in t.split()])
    want = {(d, i): align(coded(x), coded(t))[0] / 2 / len(x.split()) for d, t in rows for i, x in items}
    want = {k: s for k, s in want.items() if s >= (0.5 if k[1] < 7 else 1)}
    assert {d for d, i in want if i == 0} == {0, 1, 2, 3, 4, 6, 7, 9}
    got = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.score for r in got} == want


def test_url_rules_and_model(spark):
    # Made-up addresses: the bad ones are long, with digits and hyphens.
    rows = [(f"https://shop{k}.org/a/{k}", 0) for k in range(60)] + [(f"http://win-4{k}-now-77.biz/{k}/{k}?a={k}&b=1", 1) for k in range(60)]
    known = spark.createDataFrame(rows, "url string, label int")
    asked = ["http://A.b.com/x", "http://com.evil/x", "http://b.com", "https://shop99.org/a/7", "http://win-499-now-77.biz/9/9?a=5&b=1", None, "no address"]
    out = judge_urls(spark.createDataFrame([(u, "mine") for u in asked], "url string, rule string"), {"com/": "allow", "b.com/x": "block"}, known)
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in out.collect()}
    assert got[asked[0]] == ("a.b.com", "/x", "b.com/x", "block")
    assert got[asked[1]][2] is None and got[asked[2]][:3] == ("b.com", "", None)
    assert got[asked[3]][3] == "allow" and got[asked[4]][3] == "block"
    assert got[None][:3] == ("", "", None) and len(got) == len(asked)


def test_pages_of_symbols_are_junk(spark):
    # Made-up pages; scripts and tags are no text.
    pages = [("a", "<p>good words</p><script>$$$$$$</script>"), ("b", "<p>b%%% a*** d###</p>"), ("c", None), ("d", "<br>"), ("e", "<style>x{}</style><b>100%</b> of all the words on this page are fine")]
    got = junk_pages(spark.createDataFrame(pages, "url string, html string")).collect()
    assert {r.url: r.label for r in got} == {"a": 0.0, "b": 1.0, "e": 0.0}


def test_kept_text_digest_is_stable(docs):
    digest = lambda: {hashlib.sha256((r.text or "").encode()).hexdigest() for r in drop_shared_lines(docs, 10).collect()}
    assert digest() == digest()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    rated = spark.createDataFrame([], "doc_id long, grade int")
    none = [
        near_duplicates(docs), drop_shared_lines(docs), mix_sources(docs), shard_rows(docs, ["source", "n_chars"], ["doc_id"]), score_texts(docs),
        judge_quality(docs), grade_texts(docs, train_grades(docs, rated, 3)), scan_licences(docs), find_leaks(docs, spark.createDataFrame([], "item_id long, text string")),
        judge_urls(spark.createDataFrame([], "url string"), {"com/": "allow"}),
    ]
    assert [x.count() for x in none] == [0] * len(none)
