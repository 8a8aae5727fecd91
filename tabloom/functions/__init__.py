"""Column expressions for parsing and formatting cell values and CSV, JSON and XML text."""
