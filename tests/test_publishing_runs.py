"""Publishing entry points configured through session settings."""

from __future__ import annotations

import tempfile

import pytest


def test_missing_store_setting_is_reported(spark, sf001):
    from clickstack import runs

    with pytest.raises(ValueError):
        runs.publish_channel_backfill(spark, sf001)


def test_document_snapshots_are_kept_per_source(spark, data_root):
    from clickstack import runs

    a = runs._document_snapshots(spark, str(data_root / "sf0.01"))
    b = runs._document_snapshots(spark, str(data_root / "odd"))
    assert a != b


def test_configured_document_snapshots_are_kept_per_source(spark, data_root):
    from clickstack import runs

    spark.conf.set("spark.clickstack.snapshots", "/shared/snapshots")
    try:
        a = runs._document_snapshots(spark, str(data_root / "sf0.01"))
        b = runs._document_snapshots(spark, str(data_root / "odd"))
    finally:
        spark.conf.unset("spark.clickstack.snapshots")
    assert a != b and a.startswith("/shared/snapshots/") and b.startswith("/shared/snapshots/")
