"""Shared fixtures: a local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="venuescope-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("venuescope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="venuescope-run-")


@pytest.fixture(scope="session")
def small_tables(spark):
    """A folder with the five source tables of 30 users, who each list one friend and have ten check-ins."""
    folder = tempfile.mkdtemp(prefix="venuescope-tables-")
    places = [(i, 10.0 + i / 10, 20.0) for i in range(1, 31)]
    visits = [(i, i % 30 + 1, i * 7 % 20 + 1, 10.0, 20.0, f"2012-04-{i % 28 + 1:02} 17:43:50") for i in range(300)]
    for name, rows, columns in (
            ("users", places, "id long, latitude double, longitude double"),
            ("venues", places[:20], "id long, latitude double, longitude double"),
            ("checkins", visits, "id long, user_id long, venue_id long, latitude double, longitude double, created_at string"),
            ("ratings", [(user, venue, i % 6) for i, user, venue, *_ in visits[:200]], "user_id long, venue_id long, rating long"),
            ("socialgraph", [(i, i % 30 + 1) for i in range(1, 31)], "first_user_id long, second_user_id long")):
        spark.createDataFrame(rows, columns).write.parquet(f"{folder}/{name}.parquet")
    return folder
