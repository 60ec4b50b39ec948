"""Spark jobs that compose the operators into end-to-end queries over the capture tables."""
