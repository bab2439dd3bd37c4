"""Jobs that process shop events with timezone-naive timestamps."""
