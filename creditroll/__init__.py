"""Parse, index, search and analyse film credits from wiki dumps on Spark."""

__version__ = "0.1.0"
