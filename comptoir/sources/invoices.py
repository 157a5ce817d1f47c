"""Received invoices: structured XML files and OCR-like text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.text import decode_utf8, nullif_empty

INVOICE_COLUMNS = [
    "numero_facture",
    "date_facture",
    "fournisseur_nom",
    "fournisseur_siren",
    "montant_ht",
    "montant_tva",
    "montant_ttc",
    "canal",
    "_source_file",
    "_ingested_at",
]

# Parsing schema of an XML invoice file: the root holds Invoice elements.
# Amount elements carry a currency attribute, so their text is in _VALUE.
_AMOUNT = "struct<_VALUE:string,_currency:string>"
INVOICE_XML_SCHEMA = (
    "Invoice array<struct<InvoiceNumber:string,IssueDate:string,"
    "Seller:struct<Name:string,SIREN:string>,"
    f"TaxableAmount:{_AMOUNT},TaxAmount:{_AMOUNT},GrandTotalAmount:{_AMOUNT}>>"
)


def scan_invoice_xml(files: DataFrame) -> DataFrame:
    """One text row per ``Invoice`` element of landed XML files.

    Each file is parsed inside its own task with ``from_xml``; XML entities
    are decoded by the parser.  An empty or missing SIREN is NULL.
    """
    parsed = files.select(
        "path",
        "recu_le",
        F.explode(F.from_xml(decode_utf8(F.col("contenu")), INVOICE_XML_SCHEMA)["Invoice"]).alias("i"),
    )
    return parsed.select(
        F.col("i.InvoiceNumber").alias("numero_facture"),
        F.col("i.IssueDate").alias("date_facture"),
        F.col("i.Seller.Name").alias("fournisseur_nom"),
        nullif_empty(F.col("i.Seller.SIREN")).alias("fournisseur_siren"),
        F.col("i.TaxableAmount._VALUE").alias("montant_ht"),
        F.col("i.TaxAmount._VALUE").alias("montant_tva"),
        F.col("i.GrandTotalAmount._VALUE").alias("montant_ttc"),
        F.lit("facturx").alias("canal"),
        F.col("path").alias("_source_file"),
        F.col("recu_le").alias("_ingested_at"),
    )


# Separator between invoices in a scanned text file.
SCAN_BLOCK_SEPARATOR = "\n\n---\n\n"


def _first(block, pattern: str):
    return nullif_empty(F.regexp_extract(block, pattern, 1))


def scan_invoice_text(files: DataFrame) -> DataFrame:
    """One row per non-blank block of landed OCR-like invoice text files.

    Fields are read from labelled lines and end with their line, so a label
    without a value gives NULL; an amount containing ``?`` or ``X``
    is unreadable and NULL.  Net and VAT amounts are not in these files.
    """
    blocks = files.select(
        "path",
        "recu_le",
        F.explode(F.split(decode_utf8(F.col("contenu")), r"\n\n---\n\n")).alias("b"),
    ).where(F.trim(F.regexp_replace("b", r"\s", " ")) != "")
    b = F.col("b")
    amount = _first(b, r"Montant TTC:[ \t]*([0-9.,?X]+)[ \t]*EUR")
    return blocks.select(
        _first(b, r"FACTURE N\.[ \t]*(\S+)").alias("numero_facture"),
        _first(b, r"Date:[ \t]*(\S+)").alias("date_facture"),
        _first(b, r"Fournisseur:[ \t]*([^\n]+)").alias("fournisseur_nom"),
        _first(b, r"SIREN:[ \t]*(\S+)").alias("fournisseur_siren"),
        F.lit(None).cast("string").alias("montant_ht"),
        F.lit(None).cast("string").alias("montant_tva"),
        F.when(~amount.rlike("[?X]"), amount).alias("montant_ttc"),
        F.lit("non_structure").alias("canal"),
        F.col("path").alias("_source_file"),
        F.col("recu_le").alias("_ingested_at"),
    )
