"""Load, audit and analyse music listening history on Spark."""

__version__ = "0.1.0"
