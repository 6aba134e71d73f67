"""The panel job on headed CSV exports equals the panel on the stored tables."""

import pytest

from panelfeed.plans import panel
from panelfeed.sinks import write_csv
from panelfeed.sources.exports import DIMENSION_HEADERS, DOCTOR_HEADERS, INDICATOR_HEADERS
from panelfeed.sources.tables import read_table
from tests.conftest import data_dir


def _export(df, mapping, path, pad_last=False):
    renamed = {v: k for k, v in mapping.items()}
    cols = [renamed.get(c, c[1:] if c.startswith("y") and c[1:].isdigit() else c) for c in df.columns]
    if pad_last:
        cols[-1] = cols[-1] + "\t\t\t\t\t"
    write_csv(df.toDF(*cols), path)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_panel_from_exports_equals_panel_from_tables(spark, tmp_path, scale):
    base = data_dir(scale)
    wide = read_table(spark, base, "indicator_wide")
    codes = ["MRT.CHR.MA", "SCD.RTE.MA", "MRT.CHR.FE", "SCD.RTE.FE"]
    paths = []
    for code in codes:
        p = str(tmp_path / f"indicator_{code}")
        _export(wide.where(wide.indicator_code == code).drop("y1966"), INDICATOR_HEADERS, p)
        paths.append(p)
    _export(read_table(spark, base, "area_meta"), DIMENSION_HEADERS, str(tmp_path / "dim"), pad_last=True)
    _export(read_table(spark, base, "doctor_counts"), DOCTOR_HEADERS, str(tmp_path / "doctors"))
    got = panel.indicator_panel_from_exports(spark, paths, str(tmp_path / "dim"), str(tmp_path / "doctors"),
                                             out_dir=str(tmp_path / "out"))
    want = panel.indicator_panel(spark, base, out_dir=str(tmp_path / "want"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_snapshot_from_exports_equals_snapshot_from_tables(spark, tmp_path):
    base = data_dir("sf0.01")
    wide = read_table(spark, base, "indicator_wide").where("indicator_code = 'MRT.CHR.MA'")
    _export(wide, INDICATOR_HEADERS, str(tmp_path / "ind"))
    _export(read_table(spark, base, "area_meta"), DIMENSION_HEADERS, str(tmp_path / "dim"), pad_last=True)
    got = panel.period_snapshot_from_exports(spark, str(tmp_path / "ind"), str(tmp_path / "dim"),
                                             out_dir=str(tmp_path / "out"))
    want = panel.period_snapshot(spark, base, out_dir=str(tmp_path / "want"))
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
