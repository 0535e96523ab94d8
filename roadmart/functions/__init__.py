"""Column-level building blocks: each function returns a Spark Column."""
