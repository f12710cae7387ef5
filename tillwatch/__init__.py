"""Feature engineering and rare-event classification for payment data with PySpark."""

__version__ = "0.2.0"
