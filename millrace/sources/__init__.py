"""Data sources: stored logs, text files, file-backed tables, topics and generators."""
