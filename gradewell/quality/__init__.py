"""Read-only data quality profiling of raw evaluations."""
