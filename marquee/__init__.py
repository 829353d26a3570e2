"""marquee: a Spark-native movie recommendation engine.

Every job is a DataFrame-to-DataFrame function that computes a table for all
users at once: cleaned interactions and time splits, feature tables, candidate
retrieval, blending, ranking, feedback state, slate shaping and offline metrics.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
