"""Surrogate keys on a cluster for which no secret is set."""

from __future__ import annotations

import pytest

from linepulse.config import DEFAULT_KEY_SECRET, STORE_CONF, key_secret


@pytest.fixture()
def cluster(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    spark.conf.set(STORE_CONF, f"{scratch_dir}/store")
    yield spark
    spark.conf.unset(STORE_CONF)


def test_secret_is_random_and_kept_with_the_store(cluster, scratch_dir):
    first = key_secret(cluster)
    assert len(first) == 64 and first != DEFAULT_KEY_SECRET
    assert key_secret(cluster) == first
    cluster.conf.set(STORE_CONF, f"{scratch_dir}/other")
    assert key_secret(cluster) != first
