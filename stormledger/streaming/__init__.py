"""Structured Streaming jobs that incrementally update tables from the feeds.

Reports can arrive weeks late or with an incorrect future timestamp, and none may be dropped, so these jobs don't
use watermarks. Results are independent of batch boundaries, arrival order and restarts.
"""
