"""Build the event fact table, its dimension and the data marts from the raw tables."""
