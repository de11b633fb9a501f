"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from corate import build_session
from corate.operators import itemsets, minhash, packing, pairs, product, search, skew
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with a non-UTC time zone to catch results that depend on the time zone."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.buffer.pageSize": "1m",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "3",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


def shrink_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower size thresholds so that small inputs exercise the code paths for large and skewed data."""
    monkeypatch.setattr(itemsets, "USERS_PER_LANE", 10)
    monkeypatch.setattr(packing, "MAX_COLLECTED", 5)
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 4)
    monkeypatch.setattr(product, "STRIPE_WIDTH", 8)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(skew, "BROADCAST_VALUES", 0)
    monkeypatch.setattr(skew, "PAGE_SIZE", 7)
    monkeypatch.setattr(minhash, "MAX_PACKED_SIZE", 10)
    monkeypatch.setattr(minhash, "FIRST_WIDTH", 2)


@pytest.fixture
def tiny_limits(monkeypatch):
    shrink_limits(monkeypatch)


def force_top_k_pruning(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force every top-k search to prune candidates using truncated matrix rows."""
    monkeypatch.setattr(product, "HEAD_WIDTH", 12)
    monkeypatch.setattr(search, "MAX_HEAD_SHARE", 1)
    monkeypatch.setattr(search, "MIN_TERMS_SAVED", 0)


@pytest.fixture
def always_bound(monkeypatch):
    force_top_k_pruning(monkeypatch)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
