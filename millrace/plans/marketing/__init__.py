"""Jobs that analyze ad clicks and app downloads."""
