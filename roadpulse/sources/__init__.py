"""Readers and writers: Parquet tables, landed GeoJSON, CSV and table versions."""
