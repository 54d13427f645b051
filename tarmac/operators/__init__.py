"""DataFrame operators: deduplication, airport enrichment, checks, summaries, graphs, models."""
