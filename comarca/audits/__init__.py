"""Data quality audits of what cleaning and joins drop, duplicate or impute."""
