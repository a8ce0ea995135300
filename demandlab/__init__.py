"""demandlab: demand analytics and replenishment planning on Spark DataFrames.

The library turns irregular sales reports or exported sales lines into a clean
transaction table, a gap-free monthly demand panel, descriptive demand reports,
per-item forecasts and order quantities.  Every operator is a lazy
``DataFrame -> DataFrame`` function; the ``plans`` modules compose them into the
jobs a data team schedules, each taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
