"""Models trained on cleaned reviews, using Spark ML or DataFrame jobs."""
