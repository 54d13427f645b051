"""Column-level building blocks: each returns a Spark Column expression."""
