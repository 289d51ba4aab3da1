"""Writers of CSV exports and other text files."""
