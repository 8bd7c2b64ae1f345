"""Fixtures for the corpus operators."""

import pytest

from starsift.llm import exchange, jobs
from tests.llm.corpora import tiny_batches


@pytest.fixture
def finely_divided(spark, monkeypatch):
    """Simulate a large corpus by lowering limits to force many batches, tasks, buckets and relays."""
    monkeypatch.setattr(jobs, "_LEAST_TASK_BYTES", 1)
    monkeypatch.setattr(exchange, "BUCKET_BYTES", 5_000)
    monkeypatch.setattr(exchange, "MOST_DIRECT_BUCKETS", 8)
    with tiny_batches(spark):
        yield
