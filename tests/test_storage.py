"""Snapshots, datasets and the batch jobs: reruns replace, nested rows survive storage."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir
from venuescope.plans import answers
from venuescope.sources.tables import conform, read_sources
from venuescope.storage import data_root, remove_own_folder


def test_fractional_ratings_are_kept(spark):
    rows = spark.createDataFrame([(1, 2, 3.5)], "user_id long, venue_id long, rating double")
    assert conform("ratings", rows).first()["rating"] == 3.5


def test_output_folder_depends_on_the_working_directory_for_relative_paths_only(spark, scratch_dir, monkeypatch):
    inputs = ["s3a://bucket/export", "/data/export", "export"]
    before = [data_root(spark, i) for i in inputs]
    monkeypatch.chdir(scratch_dir)
    assert [data_root(spark, i) == b for i, b in zip(inputs, before)] == [True, True, False]


def test_views_hold_stored_tables(spark):
    folder = data_dir("sf0.001")
    counts = {r["view_name"]: r["rows"] for r in answers.sql_views(spark, folder).collect()}
    src = read_sources(spark, folder)
    assert counts["checkins"] == src.checkins.count()
    assert counts["checkins_agg"] == answers.enriched_checkins(spark, folder).count()
    assert counts["social_graph_rollup"] == src.socialgraph.select("first_user_id").distinct().count()
    plan = spark.table("profiles")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan


def test_folders_of_others_are_not_removed(spark, scratch_dir):
    remove_own_folder(spark, scratch_dir)
    assert os.path.isdir(scratch_dir)
