"""Table sources: declared schemas and readers for the stored tables."""
