"""Readers for Parquet tables, the booking database, stored JSON pages and the response log."""
