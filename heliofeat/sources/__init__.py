"""Reading, typing and validating logger exports; the curated readings table."""
