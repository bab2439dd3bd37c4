"""Word counts over lines of text."""
