"""Role views: row predicates, column lists, zero-row grants and denials."""

import os

import pytest

from comptoir.operators.governance import AccessDenied, POLICIES, access_audit, publish_extracts, role_view


def test_role_views_and_extracts(spark, scratch):
    sales = spark.createDataFrame([("A", "VALIDEE"), ("B", "ANNULEE"), ("C", None)], "cmdnum string, statut string")
    # A NULL status fails the predicate, as a row policy in SQL would.
    assert role_view("sales_fact", sales, "commercial").count() == 1
    assert role_view("sales_fact", sales, "finance").count() == 3
    assert role_view("sales_fact", sales, "rh").count() == 0
    with pytest.raises(AccessDenied):
        role_view("sales_fact", sales, "marketing")
    sup = spark.createDataFrame([(1, "X", "123456789", "FR76", True)],
                                "fournisseur_id long, raison_sociale string, siren_normalise string, iban string, siren_valide boolean")
    assert "iban" not in role_view("stg_suppliers", sup, "direction").columns
    paths = publish_extracts("sales_fact", sales, scratch)
    assert set(paths) == set(POLICIES["sales_fact"].grants)
    assert spark.read.parquet(paths["commercial"]).count() == 1
    assert os.path.isdir(paths["rh"])
    audit = {(r.role, r.mart): (r.lignes_visibles, r.refuse) for r in access_audit({"sales_fact": sales}).collect()}
    assert audit[("commercial", "sales_fact")] == (1, False)
    assert audit[("rh", "sales_fact")] == (0, False)
    assert audit[("stock", "sales_fact")] == (None, True)
