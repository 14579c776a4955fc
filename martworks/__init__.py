"""Build and maintain an e-commerce dimensional warehouse with PySpark."""

__version__ = "0.1.0"
