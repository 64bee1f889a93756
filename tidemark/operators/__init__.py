"""Relational operators on change feeds and tables."""
