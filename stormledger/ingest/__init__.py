"""Ingestion of landed files into the two raw tables and the compact historical extract."""
