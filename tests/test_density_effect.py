"""Doctor density against the panel's measures, on small tables that the test builds."""

from panelfeed.plans.indicators import doctor_density_effect, doctors_ranking
from panelfeed.plans.panel import PANEL_MEASURES
from panelfeed.sources.tables import TABLE_SCHEMAS


def write(spark, folder, name, rows):
    columns = TABLE_SCHEMAS[name].fieldNames()
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], TABLE_SCHEMAS[name]).write.parquet(
        f"{folder}/{name}.parquet")


def test_undefined_lines_are_null(spark, tmp_path):
    # Group, doctors per 10,000 and measure of each area in 2010.
    areas = [("line", "1", "3"), ("line", "2", "5"), ("line", "4", "9"), ("same x", "2", "1"), ("same x", "2", "8"),
             ("same y", "1", "4"), ("same y", "3", "4"), ("one", "1", "1"), ("none", None, "7"), (None, "1", "2"), (None, "3", "1")]
    wide = [{"country_name": f"N{i}", "country_code": f"C{i}", "indicator_name": "n", "indicator_code": code, "y2010": y}
            for i, (_, _, y) in enumerate(areas) for code in PANEL_MEASURES]
    write(spark, tmp_path, "indicator_wide", wide + wide[:4])
    write(spark, tmp_path, "area_meta", [{"area_code": f"C{i}", "income_group": g} for i, (g, _, _) in enumerate(areas)])
    write(spark, tmp_path, "doctor_counts", [{"country": f"N{i}", "year": "2010", "doctors_per_10000": x}
                                             for i, (_, x, _) in enumerate(areas)])
    got = doctor_density_effect(spark, str(tmp_path)).collect()
    assert len(got) == 4 * 6
    want = {"line": (3, 1.0, 2.0, 1.0), "same x": (2, None, None, None), "same y": (2, None, 0.0, 4.0), "one": (1, None, None, None),
            "none": (0, None, None, None), None: (2, -1.0, -0.5, 2.5)}
    for r in got:
        assert tuple(None if v is None else round(v, 12) for v in r[2:]) == want[r.income_group]


def test_ranking_takes_four_digit_years_only(spark, tmp_path):
    write(spark, tmp_path, "doctor_counts", [{"country": "A", "year": "2001", "doctors_per_10000": "3"},
                                             {"country": "B", "year": "2001\n", "doctors_per_10000": "9"}])
    assert [tuple(r) for r in doctors_ranking(spark, str(tmp_path)).collect()] == [(2001, "A", 3.0, 1)]
