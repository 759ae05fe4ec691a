"""LLM training data preparation: extraction, filtering, deduplication and tokenization.

Nothing else in the library depends on this package. `queries` applies each operator to a stored
table; the operators themselves take and return DataFrames.
"""
