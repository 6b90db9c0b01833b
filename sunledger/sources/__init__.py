"""Readers for source tables, databases and delivery files, and writers for job output."""
