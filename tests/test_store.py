"""Tests for stored tables: atomic replacement, idempotent retries, and failed writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import make_df, collect_sorted_tuples
from wryscope.sources.files import MissingInputError


def make_failing_df(spark):
    return spark.range(100, 108, numPartitions=4).filter(
        F.assert_true(F.col("id") < 107).isNull()
    )


def test_read_returns_latest_snapshot_and_subsequent_appends(spark, workspace):
    table = workspace.table("numbers")
    table.append(spark.range(0, 2), "early")
    table.replace(spark.range(2, 4))
    table.append(spark.range(4, 5), "late")
    assert collect_sorted_tuples(table.read()) == [(2,), (3,), (4,)]
    assert collect_sorted_tuples(table.read_tagged("late")) == [(4,)]
    assert table.latest_tag() == "late"


def test_append_with_same_tag_is_idempotent(spark, workspace):
    table = workspace.table("numbers")
    for _ in range(2):
        table.append(spark.range(2), "same")
    assert table.read().count() == 2


def test_failed_write_preserves_existing_data(spark, workspace):
    table = workspace.table("numbers")
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark))
    with pytest.raises(PySparkException):
        table.append(make_failing_df(spark), "delivery")
    assert collect_sorted_tuples(table.read()) == [(0,)]
    table.append(spark.range(1, 2), "delivery")
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_replace_does_not_delete_files(spark, workspace):
    table = workspace.table("numbers")
    previous_df = table.replace(spark.range(3))
    notes_path = Path(table.location, "notes.txt")
    notes_path.write_text("not written by the library")
    table.replace(spark.range(1))
    assert (
        previous_df.count() == 3 and notes_path.exists() and table.read().count() == 1
    )


def test_missing_table_error_includes_path(workspace):
    with pytest.raises(MissingInputError, match="tables/absent"):
        workspace.table("absent").read()


def test_append_rejects_path_traversal_in_tag(spark, workspace):
    with pytest.raises(ValueError, match="may hold only"):
        workspace.table("numbers").append(spark.range(1), "../elsewhere")


def test_report_writes_single_sorted_csv_with_rounded_values(spark, workspace):
    shares_df = make_df(
        spark, [("b", 2 / 3), ("c", 0.0625), ("a", None)], "name string, share double"
    )
    workspace.report("shares", shares_df, ["name"], decimals=3)
    (csv_path,) = Path(workspace.csv("shares").location).glob("*/*.csv")
    assert csv_path.read_text() == "name,share\na,\nb,0.667\nc,0.062\n"
