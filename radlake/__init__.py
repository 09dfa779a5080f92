"""PySpark jobs for medical imaging metadata analytics."""

__version__ = "0.1.0"
