"""Sources and sinks: page folders, Parquet tables, the versioned store, CSV and scratch space."""
