"""Sinks for files, stored tables, topics, document indexes and databases.

No sink overwrites or deletes anything.
"""
