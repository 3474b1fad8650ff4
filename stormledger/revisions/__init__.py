"""Change tracking for confirmed events across revisions of the yearly files."""
