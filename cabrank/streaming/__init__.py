"""Ride topics and the Structured Streaming jobs that consume them.

Each `start_*` function returns its running query, whose `awaitTermination` raises the exception if the job
fails. Restarting the job with the same `StreamRun` resumes it without data loss or duplicates.
"""
