"""Quality analytics for contact centres, built on Apache Spark.

An evaluation is the grade given to an agent for a single customer contact. This package ingests
evaluations from raw CSV files into a cleaned table, and uses it to build KPIs, rankings,
trends, dashboard tables and models.
"""

__version__ = "0.1.0"
