"""Data quality reports on the completeness and validity of ingested data."""
