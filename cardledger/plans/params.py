"""Default arguments of the query runners.

Filtered queries need some filter to show; the runners default to these
example arguments, written the way a user types them (mixed case, spaces),
so the default run also exercises the argument parsing.
"""

EXAMPLE_SETS = "AAAB, aaac"
EXAMPLE_FORMATS = "Modern, PAUPER"

# Feed files of the first (setup) and the later (update) load.
FIRST_CATALOG_FEED = "feeds/catalog_2026-11-30.jsonl.gz"
LATER_CATALOG_FEED = "feeds/catalog_2026-12-07.jsonl.gz"
FIRST_PRICE_FEED = "feeds/prices_2026-11-30.jsonl.gz"
LATER_PRICE_FEED = "feeds/prices_2026-12-07.jsonl.gz"

# Load date stamped on prices by the example loads.
EXAMPLE_AS_OF = "2026-12-10"
