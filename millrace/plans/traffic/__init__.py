"""Jobs that analyse page views, purchases and the underlying web requests."""
