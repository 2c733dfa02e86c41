"""Readers: the stored tables, the landing folder (CSV files and zip archives) and the feed."""
