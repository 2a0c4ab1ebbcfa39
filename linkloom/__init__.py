"""Build, update and search a link graph from a wiki's SQL dumps using Spark."""

__version__ = "0.1.0"
