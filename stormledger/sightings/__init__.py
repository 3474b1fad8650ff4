"""Preliminary report analysis: correction detection, clustering by tornado, and matching to confirmed events."""
