"""Generic joins, ranking and running aggregates for large, skewed datasets."""
