"""Queries and jobs that apply the operators and models to film ratings and house sales.

A query takes ``(spark, data_dir)`` and returns a DataFrame. A job also writes tables to an
``output`` directory, and can be rerun to resume after an interruption.
"""
