"""Readers for text files and Parquet tables, and storage for job output tables."""
