"""callmetrics: service-level analytics for urgent-care call handling on
Apache Spark.

Return lines and decoded workbooks become daily, weekly and national tables
with stored KPIs; reports, dashboard datasets, measures and data-quality
checks are composed from them as DataFrame transformations.
"""

__version__ = "0.1.0"
