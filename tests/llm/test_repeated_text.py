"""Removed repeats against a search over all strings, on small made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from comptoir.llm import repeated_text
from comptoir.llm.repeated_text import drop_repeated_text
from comptoir.llm.suffix_sort import Powers, PrefixHashes, same_bytes, sort_suffixes

LENGTH = 40


def _expected(rows):
    """By id: text length, removed ranges and remaining bytes."""
    seen, out = set(), {}
    for doc, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0])):
        text = (text or "").encode()
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - LENGTH + 1):
            if text[i : i + LENGTH] in seen:
                gone[i + 1 : i + LENGTH + 1] = True
            seen.add(text[i : i + LENGTH])
        edges = np.flatnonzero(np.diff(gone.astype(int))).tolist()
        out[doc] = (len(text), list(zip(edges[::2], edges[1::2], strict=True)), bytes(b for b, g in zip(text, gone[1:], strict=False) if not g))
    return out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    prose = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    passages = [prose(draw.randint(30, 300)) for _ in range(6)]
    rows = [(k, prose(draw.randint(0, 60)) + "".join(draw.choice(passages) + prose(draw.randint(0, 50)) for _ in range(draw.randint(0, 4)))) for k in range(80)]
    # One passage cut at many places, periodic texts, and odd rows.
    long = prose(400)
    rows += [(100 + k, prose(20) + long[5 * k : 5 * k + 150] + prose(20)) for k in range(50)]
    rows += [(200, "a" * 300), (201, "ab" * 90), (202, "b" + "a" * LENGTH), (203, "a" * (LENGTH - 1))]
    return [*rows, (300, None), (301, ""), (None, passages[0] + "first"), rows[3], rows[90], (302, prose(3000) + long + prose(2000))]


@pytest.mark.parametrize("part, block", [(1 << 20, 4096), (1 << 10, 3)])
def test_equals_a_search_over_all_strings(spark, rows, monkeypatch, part, block):
    # Small parts and blocks take the steps of very long texts and of anchors in very many texts.
    monkeypatch.setattr(repeated_text, "BLOCK", block)
    monkeypatch.setattr(repeated_text, "PART", part)
    clash = [F.lit("mine").alias(c) for c in ("id", "tie", "start", "end", "ranges", "kept", "gram")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).select("*", *clash)
    got = drop_repeated_text(docs, LENGTH).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in got} == _expected(rows)


def test_short_common_phrases_are_no_anchors():
    # Texts made up around one phrase of 25 bytes hold no equal string of 100.
    draw = random.Random(5)
    prose = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    texts = [(prose(80) + "in the course of the year" + prose(80)).encode() for _ in range(300)]
    text, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
    grams, _, start, *_ = repeated_text._pieces_of(text, sizes, 100, Powers(len(text)))
    owner = np.searchsorted(np.cumsum(sizes), start, side="right")
    assert len(set(zip(grams.tolist(), owner.tolist(), strict=True))) == len(set(grams.tolist()))


def test_no_rows(spark):
    assert drop_repeated_text(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffixes_are_sorted_by_their_first_bytes():
    draw = np.random.default_rng(2)
    text = np.concatenate([draw.integers(97, 99, 3000), np.full(200, 97), draw.integers(0, 256, 300)]).astype(np.uint8)
    start, group = draw.permutation(len(text) - 30)[:2500], draw.integers(0, 4, 2500)
    order = sort_suffixes(PrefixHashes(text, Powers(len(text))), start, group, 30)
    raw = text.tobytes()
    assert order.tolist() == sorted(range(2500), key=lambda k: (group[k], raw[start[k] : start[k] + 30]))
    assert same_bytes(text, np.array([3000, 3000]), np.array([3050, 0]), 30).tolist() == [True, False]
