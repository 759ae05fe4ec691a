"""General-purpose DataFrame transformations, independent of any specific log schema."""
