"""Jobs that parse raw lines into typed tables and quarantine invalid records."""
