"""Dashboard metrics: KPIs, active users, sales, conversion, popularity and city breakdowns."""
