"""Forecasting models that are fitted and applied as Spark jobs."""
