"""Segment export in bounded batches adds up to the segment."""

import json

from comptoir.operators.export import check_acknowledged, segment_batches, send_batches


def test_batches_are_bounded_and_complete(spark):
    seg = spark.createDataFrame([(i,) for i in range(1, 1001)] + [(None,), (5,)], "contact_id long")
    b = segment_batches(seg, "contacts_engages_non_desabonnes", "contact_id", 64)
    rows = b.collect()
    assert all(r.taille <= 64 for r in rows)
    ids = [i for r in rows for i in json.loads(r.corps)["contacts"]]
    assert sorted(ids) == list(range(1, 1001))
    assert {json.loads(r.corps)["nom"] for r in rows} == {"contacts_engages_non_desabonnes"}
    acks = send_batches(b, lambda body: len(json.loads(body)["contacts"]))
    assert check_acknowledged(acks, 1000)
    short = send_batches(b, lambda body: len(json.loads(body)["contacts"]) - 1)
    assert not check_acknowledged(short, 1000)
