"""Sales, stock and movement reporting for retail point-of-sale data, built on PySpark."""

__version__ = "0.1.0"
