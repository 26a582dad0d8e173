"""Column-level functions: JSON, text, numbers and calendars."""
