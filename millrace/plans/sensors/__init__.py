"""Jobs that process water-level sensor readings."""
