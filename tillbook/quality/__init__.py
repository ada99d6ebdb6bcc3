"""Data quality rules, check suites, the quality gate and violation listings."""
