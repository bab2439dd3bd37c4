"""Jobs that validate a book feed, load it into the catalog and report on both."""
