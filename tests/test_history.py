"""Tests for the farm line history (SCD Type 2) and point-in-time queries of farm returns."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from padron.farms.history import HISTORY, returns_as_of
from padron.farms.queries import farm_line_history, farm_returns_as_of
from padron.folders import Folder
from padron.sinks.tables import load
from padron.sources.tables import FARM_CELLS
from tests.support import assert_same_rows, lines, read_rows, write_tables

pytestmark = pytest.mark.side_by_side


def make_delivery(delivery_id, day, *holders, source="Norte"):
    """Build the rows for one version of a sheet. A holder of None produces a blank row; '' omits the row."""
    saved_at = datetime(2024, 3, day, tzinfo=timezone.utc)
    metadata = {
        "delivery_id": delivery_id,
        "saved_at": saved_at,
        "received_at": saved_at.replace(month=5, day=30 - day),
    }
    return [
        line | metadata
        for line in lines(source, "holder", *zip(holders))
        if line["holder"] != ""
    ]


@pytest.fixture(scope="module")
def retyped(tmp_path_factory):
    returns = lines("Norte", "holder", ["Ana"], ["Beto"], ["Ciro"], [None]) + lines(
        "Sur", "holder", ["Dora"]
    )
    deliveries = [
        *make_delivery(9, 1, "Ana", "Berto", "", None) * 2,
        *make_delivery(3, 2, "Ana", "Berto", "Ciro", " "),
        *make_delivery(7, 1, "Ana"),
        *make_delivery(7, 2, "", "Beto", "Ciro"),
        *make_delivery(1, 4, "Eva", source="Nuevo"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("retyped"),
        farm_returns=returns,
        farm_deliveries=deliveries,
    )


def test_line_history_has_expected_versions_and_validity_intervals(spark, retyped):
    history = farm_line_history(spark, retyped).select(
        "source",
        "row_pos",
        "version_no",
        "delivery_id",
        F.day("valid_from"),
        F.day("valid_to"),
        "holder",
    )
    assert sorted(history.collect()) == [
        ("Norte", 0, 0, None, None, None, "Ana"),
        ("Norte", 1, 0, None, None, 1, "Beto"),
        ("Norte", 1, 1, 9, 1, 2, "Berto"),
        ("Norte", 1, 3, 7, 2, None, "Beto"),
        ("Norte", 2, 0, None, None, 1, "Ciro"),
        ("Norte", 2, 2, 3, 2, None, "Ciro"),
        ("Norte", 3, 0, None, None, 2, None),
        ("Norte", 3, 2, 3, 2, 2, " "),
        ("Nuevo", 0, 1, 1, 4, None, "Eva"),
        ("Sur", 0, 0, None, None, None, "Dora"),
    ]


def test_version_is_valid_from_saved_at_inclusive(as_if_huge, retyped, tmp_path):
    spark = as_if_huge(task_rows=2)
    farm_line_history(spark, retyped, tmp_path)

    def get_holders(as_of):
        return [
            line.holder
            for line in sorted(farm_returns_as_of(spark, tmp_path, as_of).collect())
        ]

    assert get_holders("2024-02-29T23:59:59.999999") == [
        "Ana",
        "Beto",
        "Ciro",
        None,
        "Dora",
    ]
    assert (
        get_holders("2024-03-01")
        == get_holders("2024-02-29T21:00-03:00")
        == ["Ana", "Berto", None, "Dora"]
    )
    assert get_holders("2024-03-02") == ["Ana", "Beto", "Ciro", "Dora"]
    assert get_holders("") == ["Ana", "Beto", "Ciro", "Eva", "Dora"]


def test_stored_history_reconstructs_snapshot_at_each_delivery(
    spark, awkward, tmp_path
):
    farm_line_history(spark, awkward, tmp_path)
    history = load(spark, Folder.at(spark, tmp_path), HISTORY)
    deliveries = read_rows(awkward, "farm_deliveries")
    save_times = {
        (row["source"], row["delivery_id"]): row["saved_at"]
        for row in sorted(deliveries, key=lambda r: r["saved_at"])
    }
    for as_of in set(save_times.values()):
        current_delivery_ids = dict(
            key
            for time, key in sorted((time, key) for key, time in save_times.items())
            if time <= as_of
        )
        expected = {
            (line["source"], line["row_pos"]): {
                name: line[name] for name in ("source", "row_pos", *FARM_CELLS)
            }
            for line in read_rows(awkward, "farm_returns") + deliveries
            if line.get("delivery_id") == current_delivery_ids.get(line["source"])
        }
        assert_same_rows(returns_as_of(history, as_of), list(expected.values()))
