"""End-to-end jobs over a folder of input tables stored as ``<name>.parquet``."""
