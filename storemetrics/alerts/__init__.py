"""KPI monitoring: threshold checks, the alert log, digests, incidents and per-city anomaly detection."""
