"""Product-catalog jobs for Apache Spark that convert stored shop pages into import feeds.

``plans`` and ``streaming`` contain the jobs, which operate on directories. ``operators`` contains
the underlying DataFrame transformations, ``functions`` the column expressions, and ``sources``
the readers and writers.
"""

__version__ = "0.1.0"
