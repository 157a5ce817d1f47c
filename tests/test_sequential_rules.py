"""Web-event and bank-line models on real data against direct derivations."""

import datetime as dt

import duckdb

from comptoir.plans.finance import Finance
from comptoir.plans.marketing import WEB_FACT_COLUMNS, Marketing
from comptoir.tables import Tables
from tests.compare import normalized


def test_web_events_fact_equals_file_by_file_loop(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        m = Marketing(Tables(spark, f"{data_dir}/{scale}"))
        rows = m.stg_web_events.collect()
        files = sorted({(r.recu_le, r._source_file) for r in rows})
        stored_max = dt.datetime(1900, 1, 1)
        fact = []
        for arrived, path in files:
            batch = [r for r in rows if r._source_file == path]
            new = [r for r in batch if r.horodatage is not None and r.horodatage > stored_max]
            fact += new
            if new:
                stored_max = max(stored_max, max(r.horodatage for r in new))
        expected = [tuple(r[c] for c in WEB_FACT_COLUMNS) for r in fact]
        got = [tuple(r) for r in m.web_events_fact().collect()]
        assert normalized(got) == normalized(expected), scale


BANK_SQL = """
SELECT date_operation, libelle, libelle_normalise, montant_eur, devise, _source_file, _ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY date_operation, libelle, montant_eur
                               ORDER BY _ingested_at, _source_file, devise NULLS LAST) AS rn
  FROM (
    SELECT CAST(try_strptime(Date_operation, '%d/%m/%Y') AS DATE) AS date_operation, Libelle AS libelle,
           upper(regexp_replace(regexp_replace(trim(Libelle), '^(VIR|PRLV)\\s+', ''), '[^A-Za-z0-9]', '', 'g')) AS libelle_normalise,
           CASE WHEN regexp_full_match(replace(regexp_replace(Montant, '\\s', '', 'g'), ',', '.'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                THEN TRY_CAST(replace(regexp_replace(Montant, '\\s', '', 'g'), ',', '.') AS DECIMAL(18,2)) END AS montant_eur,
           Devise AS devise, _source_file, _ingested_at
    FROM raw))
WHERE rn = 1
"""


def test_bank_lines_equal_sql_over_landed_rows(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        fin = Finance(Tables(spark, f"{data_dir}/{scale}"))
        raw = fin.land_bank_rows(lineage="path").toPandas()
        if raw.empty:
            continue
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        con.register("raw_df", raw)
        con.execute("CREATE TABLE raw AS SELECT * FROM raw_df")
        expected = con.execute(BANK_SQL).fetchall()
        got = [tuple(r) for r in fin.stg_bank_lines.collect()]
        assert normalized(got) == normalized(expected), scale
