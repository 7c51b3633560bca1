"""Tests for physical plans, to catch scalability problems that results on small tables would not reveal."""

import re
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from starmill.ingest import queries as ingest
from starmill.marts import queries as marts
from starmill.marts.facts import RELATIONSHIPS
from starmill.marts.sales import ATTRIBUTES
from starmill.marts.star import Star
from starmill.quality import queries as quality
from starmill.reports import queries as reports
from tests.support import get_executed_plan, collect_rows


@pytest.fixture(autouse=True)
def whole_scan_descriptions(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.mark.parametrize(
    "query",
    [
        ingest.dedupe_last_wins,
        ingest.batch_load_audit,
        marts.stage_ratings,
        marts.orders_with_weather,
        quality.check_relationships,
        quality.compare_relations,
        reports.revenue_breakdown,
        reports.sales_by_period,
        reports.sales_year_over_year,
        reports.sql_query,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(
    spark, odd_dir, query
):
    plan = get_executed_plan(query(spark, odd_dir))
    assert not re.search(
        "EvalPython|InArrow|InPandas|CartesianProduct|NestedLoop", plan
    )
    assert not re.search(r"windowspecdefinition\([^,]* (ASC|DESC)", plan)


def test_revenue_breakdown_pushes_down_filters_and_prunes_scans(spark, odd_dir):
    plan = get_executed_plan(reports.revenue_breakdown(spark, odd_dir))
    assert "GreaterThanOrEqual(orderdate,2011-01-01T00:00)" in plan
    assert (
        "struct<salesorderid:bigint,orderqty:smallint,unitprice:decimal(19,4),productid:bigint>"
        in plan
    )
    assert not re.search(r"md5|(person|store|creditcard)\.parquet", plan)


def test_top_customers_applies_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(reports.top_customers_by_country(spark, odd_dir)),
    )


def test_json_payload_is_parsed_once(spark, odd_dir):
    assert (
        get_executed_plan(marts.weather_daily(spark, odd_dir)).count("from_json") == 1
    )


def test_yearly_report_pushes_down_date_and_order_id_ranges(spark, odd_dir):
    plan = get_executed_plan(reports.revenue_breakdown(spark, odd_dir))
    assert "LessThan(orderdate,2012-01-01T00:00)" in plan and "rowguid" not in plan
    assert "GreaterThanOrEqual(salesorderid,1)" in plan
    assert reports.revenue_breakdown(spark, odd_dir, year=1999).isEmpty()


def test_dashboard_pushes_year_filter_below_join(spark, configure, sample_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_lines = get_executed_plan(
        reports.monthly_sales_filtered(spark, sample_dir)
    ).splitlines()
    (header_scan,) = [
        line for line in plan_lines if "FileScan" in line and "salesorderheader" in line
    ]
    assert re.search(r"DataFilters: \[[^]]*LIKE 20_2", header_scan)


def test_sql_year_filter_prunes_fact_table_partitions(spark, sample_dir):
    plan = get_executed_plan(reports.sql_query(spark, sample_dir))
    assert re.search(r"PartitionFilters: \[[^]]*order_year#\d+ = 2012", plan)
    assert not re.search("md5|salesorderheader", plan)


def test_wide_table_has_all_non_key_dimension_columns(spark, odd_dir):
    star = Star.of_extracts(spark, odd_dir)
    assert list(ATTRIBUTES) == [
        name
        for rel in RELATIONSHIPS
        for name in star[rel.dimension].drop(rel.key).columns
    ]
    with pytest.raises(ValueError, match="unknown attributes"):
        reports.revenue_breakdown(spark, odd_dir, by=["colour"])


def test_category_sales_are_sorted_descending_with_nulls_last(spark, sample_dir):
    sales = [
        row[1]
        for row in collect_rows(reports.monthly_sales_by_category(spark, sample_dir))
    ]
    assert sales == sorted(sales, key=lambda amount: (amount is None, -(amount or 0)))


def test_export_is_globally_sorted_in_file_name_order(spark, configure, sample_dir):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files = sorted(
        Path(urlsplit(uri).path)
        for uri in reports.sorted_sales_export(spark, sample_dir).inputFiles()
    )
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, len(positions) + 1))
