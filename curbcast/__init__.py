"""Hourly demand forecasting per zone on Apache Spark.

Packages, from the lowest layer up: ``functions`` provides column expressions, ``operators`` and ``models`` provide
DataFrame transformations, ``sources`` handles I/O, ``plans`` and ``streaming`` define schedulable jobs, and
``queries`` contains predefined queries over a directory of tables.
"""

__version__ = "0.1.0"
