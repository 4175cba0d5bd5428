"""Spark-side functions of change decoding, conversion, cleaning and money."""
