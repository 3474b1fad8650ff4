"""Operators that turn a raw text corpus into training data. See ``README.md`` in this package for usage."""
