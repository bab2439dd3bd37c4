"""Jobs that apply business rules to payments."""
