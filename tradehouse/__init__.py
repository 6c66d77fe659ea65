"""A batch and streaming warehouse for e-commerce trade data, built on PySpark."""

__version__ = "0.1.0"
