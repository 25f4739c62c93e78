"""Batch jobs for the valuation-error study.

Each job takes a SparkSession and the source data directory, and returns a DataFrame. Jobs that
also produce tables or fitted models write them to ``output_dir``, which defaults to a new scratch
directory that exists for the lifetime of the application.
"""
