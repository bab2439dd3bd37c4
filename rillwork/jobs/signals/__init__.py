"""Jobs for signals (named measurements): event time, late data and rule-based pattern matching."""
