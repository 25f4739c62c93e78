"""I/O for CSV files, databases, saved tables and models, and shared scratch storage."""
