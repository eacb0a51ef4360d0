"""Reproducible random sampling of the shop's tables, for panels, experiments and test loads."""
