"""Structured Streaming jobs that incrementally update stored tables.

Each job has its own ``location`` for its tables, its checkpoint and any state frozen on its first
run. Recreating a job with the same location and the same ``txns`` history resumes it. Watermarks
are not used, because purchases can arrive weeks late and must still be counted.
"""
