"""Score social-media creators against their peers, on Apache Spark."""

__version__ = "0.1.0"
