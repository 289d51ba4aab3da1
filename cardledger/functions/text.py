"""Column expressions for list text, card names, filters and CSV fields.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never call back into Python.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's UNICODE_CHARACTER_CLASS \s) plus the four
# information separators U+001C..U+001F, which Python's str.strip also removes.
WS = r"[\s\x{1C}-\x{1F}]"

# The same white space as a plain character set, for trim().
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Line breaks that Python's str.splitlines honours.
LINE_BREAK = r"\r\n|[\n\r\x{0B}\x{0C}\x{1C}\x{1D}\x{1E}\x{85}\x{2028}\x{2029}]"

BOM = "﻿"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (as str.strip does)."""
    return F.trim(_c(c), F.lit(WS_CHARS))


def drop_bom(c: Column | str) -> Column:
    """Remove one leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(_c(c), r"^\x{FEFF}", "")


def name_key(c: Column | str) -> Column:
    """Join key of a card name.

    Leading and trailing U+0020 spaces are removed and only ASCII A-Z is
    lower-cased, so 'Æther' and 'æther' stay different keys. Spark's lower()
    would fold every letter, hence translate().
    """
    return F.translate(F.trim(_c(c)), string.ascii_uppercase, string.ascii_lowercase)


def parse_filter(value: str | None) -> list[str]:
    """Split a comma-separated filter argument into upper-cased, stripped items.

    Empty items are dropped; no items means no filter.
    """
    if value is None:
        return []
    if isinstance(value, (list, tuple)):
        value = ",".join(value)
    return [item.strip().upper() for item in value.split(",") if item.strip()]


def format_price(c: Column | str) -> Column:
    """Two decimals, no thousands separator, half-even from the binary value.

    format_number rounds the exact binary value half-even (0.125 -> 0.12,
    2.675 -> 2.67); null and zero both give 0.00.
    """
    return F.call_function("format_number", F.coalesce(_c(c), F.lit(0.0)), F.lit("0.00"))


def csv_field(c: Column | str) -> Column:
    """Quote a CSV field only when it holds a comma, quote, CR or LF.

    Inner double quotes are doubled; null becomes the empty field.
    """
    v = F.coalesce(_c(c).cast("string"), F.lit(""))
    needs_quotes = v.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(v)


def label30(c: Column | str) -> Column:
    """First 30 characters of a name, for previews."""
    return F.substring(_c(c), 1, 30)


def rarity_label(c: Column | str) -> Column:
    """'None' for a null or empty rarity, else the rarity itself."""
    return F.coalesce(F.nullif(_c(c), F.lit("")), F.lit("None"))
