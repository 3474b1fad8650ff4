"""Readers and writers: input tables, landed CSV files, versioned tables and scratch space."""
