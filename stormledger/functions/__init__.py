"""Column expressions for strings, numbers, timestamps, locations and events.

All of them use built-in Spark expressions. Invalid input returns null instead of raising an error, and
results do not depend on the session time zone or ANSI mode.
"""
