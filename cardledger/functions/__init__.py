"""Column expressions shared by the operators."""

from cardledger.functions.prices import series_mean, valid_iso_date
from cardledger.functions.text import (
    csv_field,
    drop_bom,
    format_price,
    label30,
    name_key,
    parse_filter,
    rarity_label,
    strip_ws,
)

__all__ = [
    "csv_field",
    "drop_bom",
    "format_price",
    "label30",
    "name_key",
    "parse_filter",
    "rarity_label",
    "series_mean",
    "strip_ws",
    "valid_iso_date",
]
