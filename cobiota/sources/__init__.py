"""Readers for Parquet snapshots, abundance matrices and network files."""
