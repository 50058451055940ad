"""Column expressions shared by the cleaning, checks and reports."""
