"""Text cleaning, sentiment, features, classifiers and topics for large corpora, on Spark."""

__version__ = "0.1.0"
