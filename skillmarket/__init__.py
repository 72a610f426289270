"""Job-posting and skill-demand analytics on Apache Spark.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame transformations,
``sources`` handles I/O, ``plans`` and ``streaming`` contain the jobs that keep tables up to date, and
``queries`` runs any of them against a directory of input tables.
"""

__version__ = "0.1.0"
