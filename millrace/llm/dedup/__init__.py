"""Document-level and substring-level corpus deduplication."""
