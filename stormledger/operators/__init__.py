"""Generic DataFrame operators with no storm-specific logic.

Each returns exact results and stays distributed across many tasks, even under heavy key skew.
"""
