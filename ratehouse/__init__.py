"""A Spark exchange-rate warehouse that builds history, checks and reports from daily rate files."""

__version__ = "0.1.0"
