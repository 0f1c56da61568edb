"""Data preparation, training and evaluation for supervised models on Spark DataFrames."""

__version__ = "0.1.0"
