"""tracklang: clean track metadata and learn its language with Spark.

The package is a set of DataFrame -> DataFrame operators (``operators``),
column expressions (``functions``), readers (``sources``), end-to-end batch
jobs (``plans``) and Structured Streaming jobs (``streaming``).
"""

__version__ = "0.1.0"
