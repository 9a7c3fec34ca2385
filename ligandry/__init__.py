"""Compound-library analytics on Spark: load, describe, filter, screen, group and model."""
