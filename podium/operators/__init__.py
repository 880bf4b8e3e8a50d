"""DataFrame -> DataFrame operators for cleaning, enrichment, statistics and quality checks."""
