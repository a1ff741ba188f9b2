"""Data sources: delivered tables and landing folders."""
