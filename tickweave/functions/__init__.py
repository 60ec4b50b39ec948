"""Column functions and small per-row helpers used inside Spark jobs."""
