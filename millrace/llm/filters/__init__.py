"""Per-document content filters: language identification, secret detection, main text extraction."""
