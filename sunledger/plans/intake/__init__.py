"""Ingestion jobs for source tables, databases, delivered files, archives and corrections."""
