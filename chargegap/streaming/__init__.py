"""Streaming jobs that incrementally update tables as feed pages and station records arrive."""
