"""Structured Streaming jobs that process files as they arrive in a directory.

Each ``start_*`` function returns a running query. Restarting it with the same ``output``
resumes from the checkpoint there, without losing or duplicating rows. No watermarks are used,
so late rows are always included.
"""
