"""Batch jobs, grouped by domain.

Each job takes a SparkSession and a table source and returns a DataFrame. Jobs that write tables also take an
`output` directory. All other parameters are keyword arguments with defaults.
"""
