"""The weekly business report: its three sections, the report archive, and the jobs that populate it."""
