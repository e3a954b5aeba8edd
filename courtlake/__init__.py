"""courtlake: a basketball statistics warehouse and its analytics, built on PySpark."""

__version__ = "0.1.0"
