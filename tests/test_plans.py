"""Plan shape and sinks of the batch jobs."""

import glob
import os

import pytest

from panelfeed.plans import panel
from panelfeed.sinks import write_csv
from panelfeed.sources.csv import read_csv
from tests.conftest import data_dir


def _plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [panel.indicator_panel_frame, panel.period_snapshot_frame])
def test_batch_jobs_stay_in_the_jvm(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_panel_scans_read_only_needed_columns(spark):
    plan = _plan(panel.indicator_panel_frame(spark, data_dir("sf0.01")))
    assert "indicator_name" not in plan and "special_notes" not in plan and "y1966" not in plan
    assert "EqualTo(indicator_code,MRT.CHR.MA)" in plan


def test_panel_csv_round_trip(spark, tmp_path):
    base = data_dir("sf0.01")
    typed = panel.indicator_panel(spark, base, out_dir=str(tmp_path))
    back = read_csv(spark, str(tmp_path / "csv"))
    assert back.columns[:9] == panel.PANEL_TEXT_COLUMNS
    assert back.columns[9:] == [h for _, _, h in panel.DOCTOR_COLUMNS]
    assert back.count() == typed.count()
    text = panel.panel_text(*(spark.read.parquet(f"{base}/{t}.parquet")
                              for t in ("indicator_wide", "area_meta", "doctor_counts")))
    renamed = text.withColumnsRenamed({raw: h for raw, _, h in panel.DOCTOR_COLUMNS})
    assert back.exceptAll(renamed).count() == 0 and renamed.exceptAll(back).count() == 0


def test_snapshot_csv_is_one_file(spark, tmp_path):
    panel.period_snapshot(spark, data_dir("sf0.01"), out_dir=str(tmp_path))
    parts = glob.glob(os.path.join(str(tmp_path), "csv", "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.readline().startswith("countryCode,countryName,indicatorName,indicatorCode,1990,2000,2010,2020")


def test_unquoted_csv_refuses_delimiters(spark, tmp_path):
    df = spark.createDataFrame([("a,b",)], "v string")
    with pytest.raises(ValueError):
        write_csv(df, str(tmp_path / "x"), quoted=False)
    write_csv(spark.createDataFrame([("ab",)], "v string"), str(tmp_path / "y"), quoted=False)


def test_panel_table_in_catalog_partitioned_by_year(spark, tmp_path):
    base = data_dir("sf0.01")
    name = "panel_partitioned_test"
    got = panel.indicator_panel(spark, base, out_dir=str(tmp_path), table=name, partition_by=["Year"])
    table = spark.table(name)
    assert table.count() == got.count()
    assert os.path.isdir(str(tmp_path / "table" / "Year=2000"))
    plan = _plan(table.where("Year = '2000'"))
    assert "PartitionFilters: [isnotnull(Year" in plan
    spark.sql(f"DROP TABLE {name}")
