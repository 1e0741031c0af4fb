"""End-to-end tests from CSV files to the dashboard. All data and data errors are synthetic."""

import shutil
from datetime import date
from decimal import Decimal

import pytest

from tests.support import write_files
from tillstar.cli import main
from tillstar.jobs import JOBS

FIRST_BATCH_FILES = {
    "orders.csv": "header\n1,1,1,,1,2024-01-05 10:00:00,20\n2,1,1,,1,N/A,5\n",
    "order_items.csv": "header\r\n1,1,2,10.00\r\n2,1,1,5\r\n",
    "products.csv": 'header\n1,"Tea, green",,SKU-1,10,2020-01-01\n',
    "product_categories.csv": "header\n1,1\n",
    "categories.csv": "category_id,category_name,description\n1,Drinks,\n",
    "customers.csv": "header\n1,Ann\n",
    "shippers.csv": "header\n1,Post\n",
    "order_statuses.csv": "header\n1,Pending,\n",
}
SECOND_BATCH_FILES = {
    "orders.csv": "header\n3,1,1,,1,2025-02-01\n",
    "order_items.csv": "header\n3,1,1.0,7\n",
}
EXPECTED_JANUARY_ROW = (date(2024, 1, 1), Decimal(20), 2, 1, 1, 1)
EXPECTED_FEBRUARY_ROW = (date(2025, 2, 1), Decimal(7), 1, 1, 1, 0)


def interrupt(*_):
    raise RuntimeError("made-up interruption")


@pytest.fixture
def landing(tmp_path):
    write_files(tmp_path / "landing/Batch1", FIRST_BATCH_FILES)
    return tmp_path / "landing"


def test_cli_loads_and_queries_warehouse(spark, landing, tmp_path, capsys):
    main(["load-batch", str(tmp_path / "warehouse"), str(landing / "Batch1")])
    query = """SELECT day_name, name, sum(extended_price) FROM fact_order_item
        JOIN dim_date ON order_date_key = date_key JOIN dim_product USING (product_key)
        GROUP BY 1, 2 ORDER BY 1"""
    main(["sql", str(tmp_path / "warehouse"), query])
    assert "|Fri     |Tea, green|20.00" in capsys.readouterr().out


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    main(["jobs"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
    main(["run", "email_violations", odd_dir, "--save", str(tmp_path / "result")])
    assert not spark.read.parquet(str(tmp_path / "result")).isEmpty()
    with pytest.raises(SystemExit):
        main(["run", "email_violations", odd_dir, "--output-dir", str(tmp_path)])


def test_cli_ingests_watched_folder(spark, tmp_path, capsys):
    landing_dir = write_files(
        tmp_path / "drops", {"batch_no=1/a.csv": SECOND_BATCH_FILES["order_items.csv"]}
    )
    main(["watch", "order_lines", landing_dir, str(tmp_path / "lines")])
    assert (
        "|3       |1         |1       |7.00      |1       |" in capsys.readouterr().out
    )
