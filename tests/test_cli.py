"""The command line lists the jobs and runs one into a Parquet folder."""

from starkiln.__main__ import available, main
from starkiln.sources.tables import Warehouse


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(available())
    assert {"refresh_warehouse", "branch_year_report", "csv_scan"} <= listed


def test_run_writes_the_result(spark, small):
    out = Warehouse.scratch(spark, "cli").root + "/out"
    assert main(["run", "monthly_branch_revenue", small, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["Branch_ID", "Year", "Month", "revenue", "units", "sale_lines"]
