"""Curation of raw point-feature snapshots and change feeds into versioned tables on Spark."""
