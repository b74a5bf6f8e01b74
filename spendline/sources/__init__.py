"""Input table readers and result storage."""
