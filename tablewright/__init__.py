"""tablewright: Spark-native table preparation, profiling and modelling.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``),
end-to-end jobs over named tables (``plans``) and incremental ingest jobs
(``streaming``).  Everything runs as Spark SQL / MLlib plans; Python code runs
inside tasks only where markup has to be parsed (HTML pages).
"""

__version__ = "0.1.0"
