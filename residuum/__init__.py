"""Analyse the drivers of home valuation error with Spark.

``functions`` contains column expressions, ``operators`` schema-agnostic DataFrame operators and
``sources`` readers and writers. ``plans`` and ``streaming`` combine them into the batch and
streaming jobs of the valuation-error study.
"""

__version__ = "0.1.0"
