"""Data quality: constraint checks on the feeds, audits of the stored tables, and duplicate detection."""
