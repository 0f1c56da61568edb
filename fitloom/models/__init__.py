"""Estimators and fitted models that can be saved and used as ``pyspark.ml`` pipeline stages."""
