"""Jobs that export rows to topics, key-value stores, indexes, databases and shards."""
