"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cp1252_high_range() -> tuple[str, str]:
    """Latin-1 and Windows-1252 readings of the bytes 0x80-0x9F.

    The two code pages agree everywhere else, so decoding as ISO-8859-1 and
    translating these characters gives Windows-1252 text without a charset
    setting.  Bytes that Windows-1252 leaves undefined keep their Latin-1
    reading.
    """
    src, dst = [], []
    for byte in range(0x80, 0xA0):
        try:
            char = bytes([byte]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(byte))
        dst.append(char)
    return "".join(src), "".join(dst)


_CP1252_FROM, _CP1252_TO = _cp1252_high_range()


def decode_cp1252(binary: Column) -> Column:
    """Decode Windows-1252 bytes into a string, fully on the JVM."""
    return F.translate(F.decode(binary, "ISO-8859-1"), _CP1252_FROM, _CP1252_TO)


def decode_utf8(binary: Column) -> Column:
    """Decode UTF-8 bytes; malformed sequences become U+FFFD instead of failing.

    A failing decode would abort a whole job over one bad file, and Spark may
    evaluate the decode on rows that a later filter drops.
    """
    return F.make_valid_utf8(binary.cast("string"))


def decode_text(binary: Column, encoding: str) -> Column:
    """Decode bytes with ``encoding``; never fails on malformed input."""
    enc = encoding.lower().replace("-", "").replace("_", "")
    if enc in ("cp1252", "windows1252"):
        return decode_cp1252(binary)
    if enc == "utf8":
        return decode_utf8(binary)
    return F.decode(binary, encoding)


def nullif_empty(c: Column) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.when(c != "", c)


def strip_whitespace(c: Column) -> Column:
    """Remove every white-space character."""
    return F.regexp_replace(c, r"\s", "")


def match_key(c: Column) -> Column:
    """Name match key: keep ASCII letters and digits only, then upper-case.

    Accented letters are deleted, not folded, so ``Lefèvre`` gives ``LEFVRE``.
    """
    return F.upper(F.regexp_replace(c, "[^A-Za-z0-9]", ""))


def normalize_email(c: Column) -> Column:
    """Trim spaces and lower-case an e-mail address."""
    return F.lower(F.trim(c))


def normalize_bank_label(c: Column) -> Column:
    """Drop a leading ``VIR`` or ``PRLV`` word and its spaces, then the match key.

    The prefix must be followed by white space, so ``VIREMENT`` is kept.
    """
    return match_key(F.regexp_replace(F.trim(c), r"^(VIR|PRLV)\s+", ""))


def file_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(path, "([^/]*)$", 1)
