"""Batch job entry points.

Every job takes a Spark session and an input directory, and returns a DataFrame. Jobs that persist
output write named tables under `output_dir`, which defaults to shared scratch space that lasts for
the lifetime of the application. Jobs that apply a saved model load it from `model_dir`, which
defaults to the data directory.
"""
