"""Reading and writing tables and files, and synthetic data."""
