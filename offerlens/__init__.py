"""Price comparison and deal analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` and ``models`` contain DataFrame transformations,
``sources`` reads and writes files, ``streaming`` updates tables incrementally, and ``plans``
composes them into jobs that can be run from Python or from the command line.
"""

__version__ = "0.1.0"
