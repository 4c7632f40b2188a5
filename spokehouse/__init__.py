"""A PySpark retail sales lakehouse that builds a star schema and reports from CSV feeds."""

__version__ = "0.2.0"
