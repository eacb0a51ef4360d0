"""Data loading for the store: dimensions, daily facts, history and relational databases."""
