"""Document-store exports: one extended-JSON document per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unwrap_extended_json(doc: Column) -> Column:
    """Replace ``{"$oid": x}`` and ``{"$date": x}`` wrappers by the text ``x``."""
    return F.regexp_replace(doc, r'\{\s*"\$(?:oid|date)"\s*:\s*("(?:[^"\\]|\\.)*")\s*\}', "$1")
