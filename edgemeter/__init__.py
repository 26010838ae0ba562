"""Usage metering for a content delivery network, on Apache Spark."""

__version__ = "0.1.0"
