"""Model results run over generated tables, and their metrics follow from the rows they score."""

from __future__ import annotations

import hashlib

import pytest

from marketlens.plans import results


def test_split_follows_seed_and_share(spark, sf001):
    for row in results.train_test_split(spark, sf001, seed=7, test_share=35).collect():
        digest = hashlib.md5(f"7:{row.customer_unique_id}".encode()).hexdigest()
        assert row.split == ("test" if int(digest[:8], 16) % 100 < 35 else "train")
