"""Ingest invoice lines from CSV exports through message topics into audited Parquet tables."""

__version__ = "0.1.0"
