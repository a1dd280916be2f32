"""Network flow, log, metric and trace analytics on Apache Spark."""

__version__ = "0.1.0"
