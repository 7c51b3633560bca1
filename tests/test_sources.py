"""Tests for loading typed seeds and previewing database tables."""

from datetime import datetime
from decimal import Decimal

import pytest

from starmill.runtime import parse_schema
from starmill.sources.queries import preview_table
from starmill.sources.seeds import SEEDS, load_seeds, read_seed
from starmill.storage import Folder
from tests.support import assert_same_rows, run_duckdb_query, write_files, collect_rows

SEED_SCHEMA = "code string, live boolean, price decimal(19,4), at timestamp_ntz"


def test_read_seed_applies_schema_by_column_name_per_file(spark, tmp_path):
    files = {
        "a.csv": "at,spare,price,live,code\n2011-03-13 02:30:00.25,x,1.0001,t,NA \n",
        "b.csv": 'live,code,price,at\r\nf,"a,""\x00""\r\n\\",,\r\n',
        "_SUCCESS": "",
    }
    write_files(Folder(tmp_path / "s.csv"), files)
    assert_same_rows(
        read_seed(spark, tmp_path, "s", parse_schema(SEED_SCHEMA)),
        [
            ("NA ", True, Decimal("1.0001"), datetime(2011, 3, 13, 2, 30, 0, 250000)),
            ('a,"\x00"\r\n\\', False, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("code,live,price,at\nx,t,cheap,\n", "price does not fit"),
        ("code,live,price\nx,t,1\n", "s.csv: the header lacks"),
        ("code,live,price,at\nx,t,1,,surplus\n", "s.csv: record 1 is longer"),
        ("", "no s.csv with a header"),
    ],
    ids=["misfit", "lacking", "ragged", "empty"],
)
def test_read_seed_rejects_invalid_csv(spark, tmp_path, content, complaint):
    write_files(Folder(tmp_path), {"s.csv": content})
    with pytest.raises(Exception, match=complaint):
        read_seed(spark, tmp_path, "s", parse_schema(SEED_SCHEMA)).collect()


def test_reloading_seed_overwrites_table(spark, warehouse, tmp_path):
    write_files(
        Folder(tmp_path),
        {
            "salescustomer.csv": "territoryid,storeid,personid,customerid\n4,3,,1\n4,3,,1\n"
        },
    )
    for _ in range(2):
        load_seeds(
            warehouse, Folder(tmp_path), {"salescustomer": SEEDS["salescustomer"]}
        )
    assert collect_rows(spark.table("sales.salescustomer")) == [(1, None, 3, 4)] * 2


def test_preview_returns_up_to_ten_source_rows(spark, data_dir):
    orders = set(
        collect_rows(
            run_duckdb_query(
                data_dir,
                "SELECT salesorderid, orderdate, status, customerid, totaldue FROM salesorderheader",
            )
        )
    )
    preview_rows = collect_rows(preview_table(spark, data_dir))
    assert (
        len(preview_rows)
        == len(orders.intersection(preview_rows))
        == min(10, len(orders))
    )
