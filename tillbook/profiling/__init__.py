"""Data profiling for the feeds, before any quality rules are applied."""
