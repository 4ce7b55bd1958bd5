"""Track political advertising on Spark: ingest archive polls, publish them, report on spend."""

__version__ = "0.1.0"
