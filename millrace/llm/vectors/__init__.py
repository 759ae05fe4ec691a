"""Near-duplicate detection and nearest neighbour search over embeddings."""
