"""Starsift: cleaning, statistics, models and live views for product reviews, on Spark."""

__version__ = "0.1.0"
