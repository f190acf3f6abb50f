"""Column expressions: review rules, time arithmetic, JSON-line parsing and file names."""
