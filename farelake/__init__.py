"""farelake: Spark jobs that turn landed taxi-trip files into clean, enriched
trip tables and monthly reporting marts.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers (``sources``), writers
(``sinks``), batch jobs that chain them (``plans``) and Structured Streaming
variants of the jobs (``streaming``).  Nothing here creates or stops a
``SparkSession`` on import.
"""

__all__ = ["schema"]
