"""Row-level column expressions for cleaning and parsing values."""
