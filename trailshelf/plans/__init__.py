"""Predefined jobs that run on a warehouse folder. Each takes ``(spark, folder)`` and returns a DataFrame."""
