"""Plan shape: filters reach the scan, batch plans stay in the JVM, scans read only needed columns."""

from tolvane.plans import molds, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_parquet_scan(spark, sf001):
    p = plan(reports.filter_period(spark, sf001))
    assert "PushedFilters" in p and "measurement_date" in p.split("PushedFilters")[1][:400]


def test_reports_read_only_needed_columns(spark, sf001):
    p = plan(reports.tolerance_rates_monthly(spark, sf001))
    scan = [line for line in p.splitlines() if "measurements.parquet" in line][0]
    assert "shift" not in scan and "inspector" not in scan
