"""Data sources and sinks: Parquet folders, the warehouse, carrier files, databases and exports."""
