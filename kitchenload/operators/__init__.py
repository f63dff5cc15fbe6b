"""Generic DataFrame operators; each takes column names and grouping keys."""
