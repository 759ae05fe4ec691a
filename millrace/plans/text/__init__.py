"""Jobs that process lines of text input."""
