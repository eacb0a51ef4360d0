"""Business definitions shared by all jobs: customer activity, sales and the four KPIs."""
