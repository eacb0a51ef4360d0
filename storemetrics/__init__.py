"""Spark analytics for an online shop: ingestion, KPIs, alerts, weekly reports and dashboards.

A job is a function ``job(spark, data_dir, **options) -> DataFrame``. Jobs are registered in
``storemetrics.jobs`` and run with ``python -m storemetrics``.
"""

__version__ = "0.1.0"
