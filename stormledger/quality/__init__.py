"""Data quality: generic checks, validation rules for event tables, and the suite that must pass before publishing."""
