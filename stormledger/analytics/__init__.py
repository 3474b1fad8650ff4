"""Temporal, spatial and impact analytics over the tornado event table."""
