"""Load, validate, maintain and analyse retail order, product and customer data on Apache Spark."""

__version__ = "0.1.0"
