"""Restartable ETL jobs that load deliveries into the warehouse."""
