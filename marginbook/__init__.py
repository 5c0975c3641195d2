"""Daily profit and loss per product for marketplace sellers, computed on Spark."""

__version__ = "0.1.0"
