"""scorebook: scoreboard pages, score feeds and result archives to standings on Spark."""

__version__ = "0.1.0"
