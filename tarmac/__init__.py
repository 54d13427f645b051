"""tarmac: airline punctuality analytics as composable Spark DataFrame jobs.

Raw carrier on-time records are landed with lineage (bronze), cleaned, flagged,
deduplicated and enriched with airport data (silver), and summarised into
airline, route, airport and delay-cause tables (gold). Every step is a plain
function from DataFrames to a DataFrame, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
