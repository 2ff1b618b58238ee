"""Data sinks: files in several formats, per-run partitions and versioned tables."""
