"""Operators over raw lines and stored rows: dedup, cleaning, conforming, upserts, checks."""
