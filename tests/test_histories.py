"""Histories and order-file landing on real data against plain-Python replays."""

import datetime as dt
from comptoir.plans.finance import supplier_versions
from comptoir.plans.sales import customer_versions, scan_fixed_width, ORDER_LINE_SPEC
from comptoir.tables import Tables
from tests.compare import normalized


def test_supplier_history_equals_replay(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        feed = Tables(spark, f"{data_dir}/{scale}")["fournisseurs_cdc"].collect()
        changes = sorted(
            ((r.cdc_lsn.lower(), r.cdc_seqval.lower(), r) for r in feed if r.cdc_operation != 3),
            key=lambda x: (x[0], x[1]),
        )
        state, open_v, versions = {}, {}, []
        positions = sorted({c[0] for c in changes})
        by_pos = {}
        for lsn, seq, r in changes:
            by_pos.setdefault(lsn, []).append(r)
        for lsn in positions:
            for r in by_pos[lsn]:
                state[r.FournisseurID] = None if r.cdc_operation == 1 else (r.RaisonSociale, r.SIREN, r.IBAN)
            for key, vals in state.items():
                if vals is None:
                    continue
                cur = open_v.get(key)
                if cur is None or cur[0] != vals:
                    if cur is not None:
                        cur[2] = lsn
                    v = [vals, lsn, None]
                    versions.append((key, v))
                    open_v[key] = v
        expected = [(k, *v[0], v[1], v[2]) for k, v in versions]
        got = [tuple(r) for r in supplier_versions(Tables(spark, f"{data_dir}/{scale}")["fournisseurs_cdc"]).collect()]
        assert normalized(got) == normalized(expected), scale


def test_customer_history_equals_replay(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        raw = Tables(spark, f"{data_dir}/{scale}")["ventes_clients"]
        rows = raw.collect()
        runs = sorted({r._source_file for r in rows})
        open_v, versions = {}, []
        for f in runs:
            in_run = [r for r in rows if r._source_file == f]
            when = min(r._ingested_at for r in in_run)
            snap = {}
            for r in in_run:
                key = r.CLICOD.strip().upper()
                vals = (r.CLINOM, r.CLIVIL, r.CLICP)
                if key not in snap or tuple("" if v is None else v for v in vals) > tuple("" if v is None else v for v in snap[key]):
                    snap[key] = vals
            for key, vals in snap.items():
                cur = open_v.get(key)
                if cur is None or cur[0] != vals:
                    if cur is not None:
                        cur[2] = when
                    v = [vals, when, None]
                    versions.append((key, v))
                    open_v[key] = v
        expected = [(k, *v[0], v[1], v[2]) for k, v in versions]
        got = [tuple(r) for r in customer_versions(raw).collect()]
        assert normalized(got) == normalized(expected), scale


def test_order_files_cut_like_python(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        files = Tables(spark, f"{data_dir}/{scale}").landed("commandes_as400")
        expected, bad = [], set()
        for f in files.collect():
            lines = bytes(f.contenu).decode("cp1252", errors="replace").split("\r\n")
            if lines and lines[-1] == "":
                lines = lines[:-1]
            if any(len(line) != 65 for line in lines):
                bad.add(f.path)
                continue
            for line in lines:
                out, pos = [], 0
                for _, w in ORDER_LINE_SPEC:
                    out.append(line[pos:pos + w].strip())
                    pos += w
                expected.append((*out, f.path.rsplit("/", 1)[-1], f.recu_le))
        rows, rejected = scan_fixed_width(files, ORDER_LINE_SPEC, "cp1252", r"\r\n")
        assert normalized(map(tuple, rows.collect())) == normalized(expected), scale
        assert {r.path for r in rejected.collect()} == bad


def test_customer_history_is_unchanged_by_a_second_load(spark, data_dir):
    from comptoir.plans.sales import customer_history, customer_history_rerun

    for scale in ("sf0.001", "odd"):
        base = f"{data_dir}/{scale}"
        rows = lambda df: sorted(map(repr, df.collect()))
        assert rows(customer_history_rerun(spark, base)) == rows(customer_history(spark, base)), scale
