"""Structured Streaming jobs that update tables incrementally as rows arrive.

They are called like the batch jobs, plus a `Feed` that configures the input. A job restarted with the same `output`
folder resumes from its checkpoint. Results are independent of arrival order, batch sizes and restarts.
"""
