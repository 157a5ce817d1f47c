"""Column expressions used by the cleaning rules of every domain."""

from comptoir.functions.parsing import (
    cents_to_amount,
    company_id_valid,
    guarded_numeric,
    normalize_company_id,
    parse_date_fallback,
    parse_locale_amount,
)
from comptoir.functions.rules import prefix_rules
from comptoir.functions.text import (
    decode_cp1252,
    file_name,
    match_key,
    normalize_bank_label,
    normalize_email,
    nullif_empty,
    strip_whitespace,
)

__all__ = [
    "cents_to_amount",
    "company_id_valid",
    "decode_cp1252",
    "file_name",
    "guarded_numeric",
    "match_key",
    "normalize_bank_label",
    "normalize_company_id",
    "normalize_email",
    "nullif_empty",
    "parse_date_fallback",
    "parse_locale_amount",
    "prefix_rules",
    "strip_whitespace",
]
