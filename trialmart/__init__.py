"""Load, maintain and analyse a clinical study registry on Apache Spark."""

__version__ = "0.1.0"
