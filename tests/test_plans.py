"""Tests for the query plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from padron.farms import queries as farms
from padron.land import queries as land
from padron.legacy import queries as legacy
from padron.linkage import queries as linkage
from padron.population import queries as population
from padron.rolls import queries as rolls

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(capsys, monkeypatch):
    """Return a function that captures the plans of all intermediate checkpoints and writes, then the final plan."""
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: df.explain("formatted") or checkpoint(df)
    )
    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: df.explain("formatted") or write(df))
    )

    def capture_plans(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plans


@pytest.mark.parametrize(
    "job",
    [
        farms.farm_tenure_table,
        farms.farm_threshold_sensitivity,
        farms.farm_incomplete_allocation,
        farms.farm_line_history,
        land.land_concentration,
        legacy.farm_tenure_tables_added,
        linkage.holder_owner_links,
        rolls.roll_csv_scan,
        rolls.family_report,
        rolls.roll_child_spans,
    ],
    ids=lambda job: job.__name__,
)
def test_table_jobs_avoid_python_udfs_and_cross_joins(spark, tiny, explain, job):
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop", explain(job(spark, tiny))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny, explain):
    plan = explain(population.rural_age_pyramid(spark, tiny))
    assert "EqualTo(setting,Rural)" in plan
    assert (
        "ReadSchema: struct<district:string,setting:string,age:string,sex:string>"
        in plan
    )


def test_parcel_area_is_parsed_once(spark, tiny, explain):
    assert explain(land.owner_totals(spark, tiny)).count("RLIKE") == 1


def test_top_landowners_applies_partial_limit_before_shuffle(spark, tiny, explain):
    assert "row_number(), 10, Partial" in explain(land.top_landowners(spark, tiny))


def test_large_roll_windows_are_not_partitioned_by_source_alone(
    as_if_huge, tiny, explain
):
    plan = explain(rolls.household_reconstruction(as_if_huge(task_rows=100), tiny))
    windows = re.findall(r"windowspecdefinition\((.*?) ASC", plan)
    assert windows and not any(
        re.fullmatch(r"source#\d+, (line_no|row_pos)#\d+L", window)
        for window in windows
    )


def test_codegen_methods_stay_below_jit_size_limit(spark, tiny, explain):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        explain(farms.farm_mechanization_cube(session, tiny), "codegen"),
    )
    assert sizes and max(map(int, sizes)) < HUGE_METHOD_LIMIT
