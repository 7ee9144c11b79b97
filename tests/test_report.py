import pytest

from tests.conftest import ODD, SF01
from tillroll.operators import kpis, quality
from tillroll.plans import jobs


def test_csv_report_holds_the_same_rows_as_the_parquet_report(spark):
    for folder in (SF01, ODD):
        as_csv = {r.table_name: (r.week_label, r.rows) for r in jobs.weekly_report_csv(spark, folder).collect()}
        as_parquet = {r.table_name: (r.week_label, r.rows) for r in jobs.write_report_tables(spark, folder).collect()}
        assert as_csv == as_parquet
