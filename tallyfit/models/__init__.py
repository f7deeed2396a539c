"""Regression models. Spark aggregates the rows; only model-sized statistics are collected."""
