"""Predefined queries and job runs over a data directory.

Every function takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains the tables
in :data:`reelwright.schemas.TABLE_SCHEMAS` as ``NAME.parquet``. Jobs write to a scratch directory,
streams run until all available input is processed, and the result is read back from the output.

Each ``..._SQL`` constant is the DuckDB SQL equivalent of the function above it, over the same
tables. Tests use it as the reference implementation for that function.
"""
