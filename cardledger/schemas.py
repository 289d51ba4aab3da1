"""Typed schemas of the catalog feed, the price feed and the stored tables.

Every reader is given an explicit schema: inference would turn uuids and
dates into fields and read a whole feed just to guess types.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
DBL = T.DoubleType()
ARR = T.ArrayType(T.StringType())
LEGALITIES = T.MapType(T.StringType(), T.StringType())
SERIES = T.MapType(T.StringType(), T.DoubleType())

# Stored card column -> (feed field name, Spark type), in stored column order.
# The two set columns come from the parent set and collection_name from the
# caller, so they have no feed field.
CARD_FIELDS: list[tuple[str, str | None, T.DataType]] = [
    ("uuid", "uuid", STR),
    ("name", "name", STR),
    ("set_code", None, STR),
    ("set_name", None, STR),
    ("collection_name", None, STR),
    ("number", "number", STR),
    ("mana_cost", "manaCost", STR),
    ("mana_value", "manaValue", DBL),
    ("type", "type", STR),
    ("text", "text", STR),
    ("power", "power", STR),
    ("toughness", "toughness", STR),
    ("loyalty", "loyalty", STR),
    ("colors", "colors", ARR),
    ("color_identity", "colorIdentity", ARR),
    ("rarity", "rarity", STR),
    ("artist", "artist", STR),
    ("flavor_text", "flavorText", STR),
    ("converted_mana_cost", "convertedManaCost", DBL),
    ("layout", "layout", STR),
    ("frame_version", "frameVersion", STR),
    ("border_color", "borderColor", STR),
    ("is_reprint", "isReprint", T.IntegerType()),
    ("printings", "printings", ARR),
    ("types", "types", ARR),
    ("subtypes", "subtypes", ARR),
    ("supertypes", "supertypes", ARR),
    ("keywords", "keywords", ARR),
    ("legalities", "legalities", LEGALITIES),
    ("edhrecRank", "edhrecRank", T.LongType()),
    ("edhrecSaltiness", "edhrecSaltiness", DBL),
]

CARD_COLUMNS: list[str] = [c for c, _, _ in CARD_FIELDS]

CARD_SCHEMA = T.StructType([T.StructField(c, t, True) for c, _, t in CARD_FIELDS])

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("uuid", STR, True),
        T.StructField("average_price", DBL, True),
        T.StructField("last_updated", T.DateType(), True),
    ]
)

# One card as the catalog feed writes it (feed field names and types).
FEED_CARD_SCHEMA = T.StructType(
    [
        T.StructField("uuid", STR),
        T.StructField("name", STR),
        T.StructField("number", STR),
        T.StructField("manaCost", STR),
        T.StructField("manaValue", DBL),
        T.StructField("convertedManaCost", DBL),
        T.StructField("type", STR),
        T.StructField("text", STR),
        T.StructField("power", STR),
        T.StructField("toughness", STR),
        T.StructField("loyalty", STR),
        T.StructField("colors", ARR),
        T.StructField("colorIdentity", ARR),
        T.StructField("rarity", STR),
        T.StructField("artist", STR),
        T.StructField("flavorText", STR),
        T.StructField("layout", STR),
        T.StructField("frameVersion", STR),
        T.StructField("borderColor", STR),
        T.StructField("isReprint", T.BooleanType()),
        T.StructField("printings", ARR),
        T.StructField("types", ARR),
        T.StructField("subtypes", ARR),
        T.StructField("supertypes", ARR),
        T.StructField("keywords", ARR),
        T.StructField("legalities", LEGALITIES),
        T.StructField("edhrecRank", T.LongType()),
        T.StructField("edhrecSaltiness", DBL),
    ]
)

# One set as a catalog feed line carries it (JSON Lines: one set per line).
FEED_SET_SCHEMA = T.StructType(
    [
        T.StructField("code", STR),
        T.StructField("name", STR),
        T.StructField("releaseDate", STR),
        T.StructField("type", STR),
        T.StructField("cards", T.ArrayType(FEED_CARD_SCHEMA)),
    ]
)

# The landed catalog table: one row per set per feed file.
CATALOG_SETS_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", STR),
        T.StructField("set_key", STR),
        T.StructField("code", STR),
        T.StructField("name", STR),
        T.StructField("release_date", STR),
        T.StructField("type", STR),
        T.StructField("cards", T.ArrayType(FEED_CARD_SCHEMA)),
    ]
)

_FINISHES = T.StructType([T.StructField("normal", SERIES), T.StructField("foil", SERIES)])
_PROVIDER = T.StructType(
    [
        T.StructField("currency", STR),
        T.StructField("retail", _FINISHES),
        T.StructField("buylist", _FINISHES),
    ]
)
PAPER_SCHEMA = T.StructType(
    [T.StructField("tcgplayer", _PROVIDER), T.StructField("cardkingdom", _PROVIDER)]
)

# The landed price table: one row per printing per feed file.
PRICE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", STR),
        T.StructField("uuid", STR),
        T.StructField("paper", PAPER_SCHEMA),
    ]
)

PROVIDERS = ["tcgplayer", "cardkingdom"]
SIDES = ["retail", "buylist"]
FINISHES = ["normal", "foil"]

LIST_LINES_SCHEMA = T.StructType(
    [
        T.StructField("list_path", STR),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", STR),
    ]
)
