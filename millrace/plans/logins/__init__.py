"""Jobs that detect attacks on user accounts."""
