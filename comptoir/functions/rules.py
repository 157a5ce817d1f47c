"""Ordered text-classification rules folded into one CASE expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def prefix_rules(
    value: Column,
    rules: Sequence[tuple[str, str, str]],
    default: str,
) -> Column:
    """Classify ``upper(trim(value))`` by the first matching rule.

    Each rule is ``(kind, text, label)`` with kind ``"prefix"`` or
    ``"exact"``.  A NULL value, or one no rule matches, gets ``default``.
    """
    u = F.upper(F.trim(value))
    expr = None
    for kind, text, label in rules:
        test = u.startswith(text) if kind == "prefix" else (u == text)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return F.coalesce(expr.otherwise(None), F.lit(default)) if expr is not None else F.lit(default)


# Order statuses: prefixes of the upper-cased, trimmed status text.
ORDER_STATUS_RULES = [
    ("prefix", "VAL", "VALIDEE"),
    ("prefix", "LIV", "LIVREE"),
    ("prefix", "ANN", "ANNULEE"),
]

# E-mail send statuses, French or English spellings.
SEND_STATUS_RULES = [
    ("prefix", "ENVOYE", "ENVOYE"),
    ("exact", "SENT", "ENVOYE"),
    ("prefix", "OUVERT", "OUVERT"),
    ("prefix", "OPEN", "OUVERT"),
    ("prefix", "CLIQUE", "CLIQUE"),
    ("prefix", "CLICK", "CLIQUE"),
    ("prefix", "DESABONNE", "DESABONNE"),
    ("prefix", "UNSUB", "DESABONNE"),
]
