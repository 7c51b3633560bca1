"""Small versions of all source tables in which nearly every row covers an edge case.

All data is synthetic, including the names, card types and intentionally malformed files.
"""

import gzip
import hashlib
import json
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starmill.runtime import parse_schema
from starmill.sources.extracts import SCHEMAS
from tests.support import make_batch_files

LARGE_INT = 2**62 + 1
SPECIAL_CHARS_TEXT = ' a "b", c\\ \r\nNA é東 '


def _make_rows(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def _make_weather_payload(
    city="Alby",
    time="2011-03-13 02:30",
    descriptions=("Rain", "Fog"),
    temperature=1.5,
    wind=3,
):
    location = {"name": city, "localtime": time, "utc_offset": "-8.0"}
    current = {
        "temperature": temperature,
        "wind_speed": wind,
        "weather_descriptions": descriptions,
    }
    return json.dumps(
        {"request": {"unit": "m"}, "location": location, "current": current}
    )


def _make_sales_tables():
    return {
        "salesorderheader": _make_rows(
            "salesorderid orderdate status customerid creditcardid shiptoaddressid billtoaddressid territoryid "
            "subtotal totaldue shipdate duedate onlineorderflag accountnumber",
            (
                1,
                "2011-03-13 02:30:00.000001",
                5,
                10,
                7,
                100,
                100,
                1,
                "20.01",
                "21",
                "2011-03-20 23:59",
                None,
                True,
                SPECIAL_CHARS_TEXT,
            ),
            (
                2,
                "2011-12-31 23:59:59.999999",
                None,
                11,
                None,
                101,
                None,
                1,
                None,
                None,
                None,
                "2012-01-05",
                False,
                "",
            ),
            (
                3,
                "2012-01-01",
                5,
                99,
                8,
                999,
                100,
                2,
                "5",
                "-3",
                None,
                None,
                None,
                "007",
            ),
            (
                4,
                "2012-02-29 12:00",
                5,
                None,
                None,
                None,
                None,
                None,
                "0",
                "0",
                None,
                None,
                True,
                None,
            ),
            (5, None, 9, 12, 7, 102, 101, 2, "1", "1", None, None, True, "#1"),
            (
                6,
                "2011-01-01",
                0,
                12,
                9,
                103,
                103,
                1,
                "3",
                "999999999999999.9999",
                None,
                None,
                False,
                '"',
            ),
            (7, "2013-01-02", 1, 13, 9, 100, 100, 1, "0", "2", None, None, False, "\\"),
            (
                8,
                "2012-03-11 02:30",
                5,
                10,
                6,
                100,
                100,
                3,
                "0",
                "2",
                None,
                None,
                False,
                " ",
            ),
            (
                LARGE_INT,
                "2011-03-14",
                2,
                -4,
                5,
                100,
                100,
                1,
                "0",
                "2",
                None,
                None,
                False,
                "null",
            ),
        ),
        "salesorderdetail": _make_rows(
            "salesorderid salesorderdetailid modifieddate productid orderqty unitprice unitpricediscount qualityscore",
            (1, 1, "2011-03-13", 1, 1, "10", None, 50),
            (1, 1, "2011-03-13", 1, 1, "10", None, 50),
            (1, 2, "2011-03-13", None, 2, None, "0.5", 50),
            (2, 3, "2011-12-31 23:59:59.999999", 2, -3, "0.3333", "0.1234", None),
            (2, 3, "2012-01-01", None, None, "0.3333", "0", 7),
            (3, 4, "2012-01-01", 77, 1, "5", "0", None),
            (3, 5, "2012-06-01", 1, -1, "5", "1", None),
            (4, 6, "2012-03-01", 3, 32767, "999999999999999.9999", "0.0001", 0),
            (4, 7, "2012-03-01", 4, 32767, "999999999999999.9999", "0.5", 100),
            (5, 8, "2011-01-01", 1, 1, "0.0099", "0.995", 1),
            (8, 9, "2012-03-11 02:30", 5, 4, "0", None, 3),
            (8, 12, "2012-03-11 02:30", 1, 4, "2", None, 3),
            (LARGE_INT, 10, "2011-03-14", 2, None, "1", None, 3),
            (404, 11, "2011-01-01", 1, 1, "1", None, 1),
        ),
        "product": _make_rows(
            "productid name productsubcategoryid color class",
            (1, SPECIAL_CHARS_TEXT, 20, "NA", "H "),
            (2, None, 21, None, ""),
            (3, "Twin", None, "Red", None),
            (4, "Twin", 30, "Red", None),
            (5, "Rope", 22, "Red", None),
        ),
        "code_lists": _make_rows(
            "id list_name parent_id name",
            (10, "productcategory", None, "Camp Gear"),
            (11, "productcategory", None, "Camp Gear "),
            (20, "productsubcategory", 10, "Tents"),
            (21, "productsubcategory", 40, None),
            (22, "productsubcategory", 11, "Tents"),
            (30, "stateprovince", 40, "North"),
            (31, "stateprovince", 10, "North"),
            (40, "countryregion", None, "NA"),
        ),
        "address": _make_rows(
            "addressid stateprovinceid city",
            (100, 30, "Alby"),
            (101, 31, "alby"),
            (102, 20, None),
            (103, None, SPECIAL_CHARS_TEXT),
        ),
        "salescustomer": _make_rows(
            "customerid personid storeid territoryid",
            (10, 1, 1, 1),
            (11, 2, None, None),
            (12, 9, 9, 2),
            (14, None, 2, 2),
        ),
        "person": _make_rows(
            "businessentityid firstname middlename lastname",
            (1, "Ann", None, " Lee"),
            (2, None, None, None),
        ),
        "store": _make_rows(
            "businessentityid storename", (1, 'Bits, "Bobs" '), (2, None)
        ),
        "creditcard": _make_rows(
            "creditcardid cardtype modifieddate",
            (7, "Blue", "2011-11-06 09:30:00.5Z"),
            (6, None, None),
            (1, "blue", None),
        ),
    }


def _make_feed_tables():
    june_batch = "20250601T000000Z_0"
    late_batch = "20251015T000000Z_0"
    august_batch = "20250831T000000Z_0"
    october_batch = "20251001T000000Z_0"
    payloads = [
        _make_weather_payload(),
        _make_weather_payload(temperature=None, descriptions=["Sun"]),
        _make_weather_payload(
            time="2011-03-13 23:59", descriptions=[None], wind=None, temperature=-4
        ),
        _make_weather_payload(city='É"\\', time="2012-02-29 00:00"),
        _make_weather_payload(city=None),
        _make_weather_payload(time="2011-02-29 10:00"),
        _make_weather_payload(time="2011-3-13 2:30"),
        _make_weather_payload(time="2011-03-13 24:00"),
        _make_weather_payload(descriptions=[]),
        _make_weather_payload(descriptions="Rain"),
        _make_weather_payload(descriptions=None),
        _make_weather_payload()[:-1],
        _make_weather_payload() + "}",
        _make_weather_payload() + " trailing",
        f"[{_make_weather_payload()}]",
        _make_weather_payload().replace('"', "'"),
        "\n " + _make_weather_payload(city="alby", time="2011-12-31 08:00") + "\n",
        '{"location": 5, "current": []}',
        "<html>",
        "null",
        "",
        None,
    ]
    return {
        "rating_records": _make_rows(
            "run_date batch_id file_name record_no userid movieid rating ts",
            ("20250601", june_batch, "r_10.csv", 1, "1", "1", "1.0", "1"),
            ("20250601", june_batch, "r_2.csv", 1, "1", "1", "2.0", None),
            ("20250601", june_batch, "r_2.csv", 2, "01", "1", "4", "1748736000.0"),
            ("20250601", june_batch, "r_2.csv", 3, "", "1", "4", "n/a"),
            ("20250601", june_batch, "r_2.csv", 4, None, "1", "4", "5"),
            ("20250601", june_batch, "r_2.csv", 5, " ", "NA", None, None),
            ("20250601", june_batch, "r_2.csv", 10, "2", "1", "4.5", "9999999999"),
            ("20250601", june_batch, "r_2.csv", 11, "3", "2", "04.50", "12345678901"),
            ("20250602", late_batch, "r_1.csv", 1, "2", "2", "0.5", "1759276800"),
            ("20250602", late_batch, "r_1.csv", 2, "4", "1", "1.5", "7"),
            ("20250602", late_batch, "r_1.csv", 3, None, None, "", ""),
            ("20250831", august_batch, "r_1.csv", 1, "1", "1", "2.0", None),
            ("20250831", august_batch, "r_1.csv", 2, "4", "1", " 3.5", "8"),
            ("20250831", august_batch, "r_1.csv", 3, "5", "1", "5\n", "8"),
            ("20251001", october_batch, "r_1.csv", 1, "1", "1", None, None),
            ("20251001", october_batch, "r_1.csv", 2, " ", "NA", None, None),
            (
                "20251001",
                october_batch,
                "r_1.csv",
                3,
                "6",
                "1234567890123456789",
                "5",
                "1",
            ),
            ("20251001", october_batch, "r_1.csv", 4, "6", "2", "5.5", "1"),
            ("20251001", october_batch, "r_1.csv", 5, "7", "2", "0", "1"),
        ),
        "weather_payloads": [
            {
                "fetch_id": 100 - i,
                "fetched_at": f"{2011 + i % 2}-01-01",
                "payload": payload,
            }
            for i, payload in enumerate(payloads)
        ],
    }


def make_edge_case_lake():
    def make_manifest(**parts):
        entries = [
            {
                "path": f"parts/{name}.csv",
                "size": len(text),
                "md5": hashlib.md5(text.encode()).hexdigest(),
                "rows": text.count("\n") - 1,
            }
            for name, text in parts.items()
        ]
        return json.dumps(
            {
                "namespace": None,
                "table": "t",
                "run_date": "d",
                "batch_id": "b",
                "files": entries,
            }
        )

    def prefix_paths(location, files):
        zone, *table_parts = location.split("/")
        prefix = (
            f"{zone}/namespace={table_parts[0]}/table={table_parts[1]}"
            if table_parts
            else zone
        )
        return {f"{prefix}/{name}": content for name, content in files.items()}

    orders_header = "id,store_id,customer,status,order_total,tax_paid,is_fulfilled,order_date,ordered_at\n"
    ratings_header = "userId,movieId,rating,timestamp\n"
    initial_movies_csv = "movieId,title,genres\n1,A,x\n2,B,\n,lost,x\n"
    return {
        **prefix_paths(
            "manual_drop/films/tags",
            {
                "_a 100%.csv": '\ufefftag,userId,movieId,timestamp\r\n"x\r\n""y""",1,1,5\r\n\r\nNA,01,1,5\r\n"",2,1,5',
                "b%20.csv": 'userId,movieId,timestamp,tag\n1,1,5\n ,1,5, a\\\n,1,5,z\n3,1,5,5" disk\n',
                "empty.csv": "",
                "header.csv": "userId,movieId,timestamp",
                "loud.CSV": "userId\n1\n",
                "old/c.csv": "userId\n1\n",
                "folder.csv/": "",
            },
        ),
        **prefix_paths(
            "manual_drop/films/movies",
            {
                "m_10.csv": "title,movieId,run time.min,year\nNew,1,90,1999\nOther,9,,\n",
                "m_2.csv": "movieId,note\n2,plain\n",
            },
        ),
        **prefix_paths("manual_drop/films/links", {"keyless.csv": "imdbId\n007\n"}),
        **prefix_paths(
            "manual_drop/films/ratings", {"long.csv": ratings_header + "1,2,3,4,5\n"}
        ),
        **prefix_paths(
            "manual_drop/overseas/titles",
            {"t.csv": "movieId,title\n5,表\n".encode("cp932")},
        ),
        **prefix_paths(
            "manual_drop/shop/raw_orders",
            {
                "a.csv": f'a "title, unclosed\n{orders_header}o9,s,c,done,1,2,t,,\n',
                "b.csv": f"\n\n{orders_header}o8\n",
                "c.csv": "title only",
            },
        ),
        **prefix_paths("manual_drop/shop/memos", {"m.csv": "a\rb\r\nc"}),
        **prefix_paths("manual_drop/legacy/coupons", {"c.csv": "code\n1\n"}),
        **prefix_paths("manual_drop/shop/scans", {"s.txt": b"\xff\r\r\n\\x0A"}),
        "db_ingestion/stray.csv": "x\n",
        **prefix_paths(
            "db_ingestion/films/movies",
            {
                "m_10.csv": "movieId,note,title,note\n1,a,One,b\n2,c,Two,d\n01,e,Padded,f\n3,g,Three,h\n",
                "m_2.csv": '\ufeffgenres,movieId,note\n"x|y",2,only\n,,\nz, ,\n',
                "old/m.csv": "movieId\n99\n",
                "m_3.csv.tmp": "movieId\n98\n",
            },
        ),
        **prefix_paths(
            "db_ingestion/films/links",
            {"l.csv": "movieId,imdbId,tmdbId\n1,007,12.0\n2,,1.5\n77,1,1\n"},
        ),
        **prefix_paths(
            "db_ingestion/films/tags",
            {
                "tags_2025.csv": "userId,movieId,tag,timestamp\n1,1,old,5\n9,1,,6\n",
                "zz.csv": "userId,movieId,tag,timestamp\n2,1,last,5\n",
            },
        ),
        **prefix_paths(
            "db_ingestion/films/ratings",
            {
                "ratings_20251001_a 1%.csv": ratings_header + "1,1,5,9\n2,1,4,9\n",
                "ratings_20250601_b.csv": ratings_header + "1,1,1,1\n3,1,,1\n",
            },
        ),
        **prefix_paths(
            "db_ingestion/overseas/titles",
            {
                "t.csv": 'movieId,title,genres\r\n1,"①㈱髙,表",ｶﾅ\u3000\r\n'.encode(
                    "cp932"
                )
            },
        ),
        **prefix_paths(
            "db_ingestion/shop/raw_orders",
            {
                "o.csv": f"export,,\n{orders_header}o1,s,c,new,1299.0,-5,TRUE,2025-09-30 00:00:00,2025-03-09 02:30:00.25\n"
                'o2,,,,"1,299",N/A,yes,2025-09-31 00:00:00,2025-09-30\n'
                "o3,s,c,x, 1,1e3,F,2025-09-30T00:00:00,2025-09-30 24:00:00\n"
            },
        ),
        **prefix_paths(
            "downloads",
            {
                "r 1%.csv": '"Till\nreport",,,,,,,\n\nentry,month,day,amount,memo\n'
                '1,2025-09,1,5,"a,""b""",,\n2,2025-09,31,5,x, \n'
                '3,2024-02,29\n4,2025-9,1,,,,x,\n""\n5,2025-09,001,,,""\n6,2025-09, 1\n7,2025-13,01\n8,2025-09,0\n',
                "meta_only.csv": "Till report\n",
                "wide.csv": "\ufeffmeta\r\nentry,day,month,\r\n1,02,2025-01,,,\r\n",
                "empty.csv": "",
            },
        ),
        **prefix_paths(
            "sheets",
            {
                "a.csv": "city,addressline1,addressid,addressline1\nX, 1 Way ,7,later\n  ,gone,8,\n,,,\n\t,,9\n",
                "b.csv": "addressid\n1\n1\n",
            },
        ),
        **prefix_paths(
            "series",
            {
                "a.csv": "country,year,gdp,population,estimated,published\n"
                '"A, B",2001,10,5000000000,true,2002-03-31\n"A, B",2003,,1,false,\n,2000,7,,,\n',
                "b.csv": 'year,country,gdp\n2002,"A, B",20.5\n2004,"A, B",40\n,"A, B",1\n2002,"A, B",20.5\n2000,NA,\n',
            },
        ),
        **make_batch_files(
            "films/movies",
            "20250601",
            "b1",
            {"a.csv.gz": gzip.compress(initial_movies_csv.encode())},
            make_manifest(a=initial_movies_csv, gone="x\n"),
        ),
        **make_batch_files(
            "films/movies",
            "20250803",
            "b2",
            {
                "m_10.csv": "movieId,title\n1,Z\n",
                "m_9.csv": "movieId,title\n1,A2\n2,B\n",
            },
            make_manifest(m_9="movieId\n"),
        ),
        **make_batch_files(
            "films/movies",
            "20250804",
            "b3",
            {
                "a.csv": initial_movies_csv,
                "a.csv.gz": gzip.compress(initial_movies_csv.encode()),
                "_e.csv": "",
            },
        ),
        **make_batch_files(
            "films/movies",
            "20250902",
            "b4",
            {
                "a.csv": "movieId,title\n1,Early\n",
                "deep/b.csv": "x\n",
                "notes.txt": "x",
            },
        ),
        **make_batch_files(
            "films/movies",
            "20250902",
            "b5",
            {"a.csv": "movieId,title,genres,note,note\n1,A,x,p,q\n"},
        ),
        **make_batch_files(
            "films/movies", "20250931", "b6", {"a.csv": "movieId,title\n1,Never\n"}
        ),
        **make_batch_files(
            "films/movies", "20251001", "b7.tmp", {"a.csv": "movieId,title\n1,Draft\n"}
        ),
        **make_batch_files(
            "films/ratings", "20250831", "b1", {"r.csv": ratings_header + "8,8,1,1\n"}
        ),
        **make_batch_files(
            "films/ratings",
            "20250901",
            "b2",
            {"r.csv": "movieId,userId,rating\n1,1,\n5,5,2\n"},
        ),
        **make_batch_files(
            "films/ratings",
            "20250903",
            "b3.bak",
            {"r.csv": ratings_header + "9,9,1,1\n"},
        ),
        **make_batch_files("legacy/coupons", "20250101", "b1", {}),
        **make_batch_files("legacy/coupons", "20250102", "b2", {"": ""}, "{}"),
        **make_batch_files(
            "legacy/coupons",
            "20250103",
            "b3",
            {"c.csv": ""},
            '{"files": [], "Table": 1',
        ),
        **make_batch_files(
            "legacy/coupons",
            "20250104",
            "b4",
            {"c.csv": "x"},
            '{"files": [], "Table": 1}',
        ),
        **make_batch_files("legacy/coupons", "20250105", "b5", {"c.csv": "x"}, "[]"),
        **make_batch_files(
            "legacy/coupons", "20250106", "b6", {"c.csv": "x"}, '{"files": []} x'
        ),
        **make_batch_files("legacy/coupons", "20250107", "b7", {"c.csv": "x"}, b"\xff"),
        **make_batch_files(
            "legacy/coupons",
            "20250108",
            "b8",
            {"c.csv": "x"},
            '{"files": "parts/c.csv"}',
        ),
        **make_batch_files("legacy/coupons", "2025019", "b9", {"c.csv": "x"}, ""),
        "landing/namespace=legacy/table=coupons/run_date=unknown/batch_id=b0/": "",
        "landing/namespace=legacy/table=coupons/run_date=20250101/batch_id=file": "x",
        "landing/readme.txt": "x",
    }


def write_tables(output_dir, tables):
    """Write every source table to Parquet, leaving tables not in ``tables`` empty.

    Missing fields are null. Timestamps and decimals may be passed as strings.
    """
    type_parsers = (
        (pa.types.is_timestamp, datetime.fromisoformat),
        (pa.types.is_decimal, Decimal),
    )
    for table_name, schema_ddl in SCHEMAS.items():
        schema = to_arrow_schema(parse_schema(schema_ddl))
        column_parsers = {
            field.name: parser
            for field in schema
            for matches_type, parser in type_parsers
            if matches_type(field.type)
        }
        rows = [
            {
                key: (
                    column_parsers[key](value)
                    if key in column_parsers and value is not None
                    else value
                )
                for key, value in row.items()
            }
            for row in tables.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def make_edge_case_inbox():
    links_files = {
        "a.csv": "movieId,imdbId\n1,plain\n2,plain\n",
        "a.csv.gz": gzip.compress(b"movieId,imdbId\n1,first")
        + gzip.compress(b" and second member\n"),
        "b.csv": "movieId,extra\n1,x\n2,x,\n",
        "c.csv": b"movieId\n3\n\xff\n",
        "d.csv.gz": "movieId\n4\n",
        "e.csv.gz": b"",
        "f.csv": "movieid\n5\n",
        "_g 1%.csv": "",
    }
    files = {
        f"inbox/namespace=films/table=links/{name}": content
        for name, content in links_files.items()
    }
    return files | {"inbox/namespace=films/table=movies/open.csv": 'movieId\n"1\n'}


def make_edge_case_restatements():
    original_csv = "date,name,item\nmon,A,old\nmon,a,old\n,,old\n"
    restated_csv = b"name,date,item,remark\nA,mon,new,x\nA,mon,new,x\n,,new,\n"
    return {
        **make_batch_files(
            "shop/takings", "20250901", "20250901", {"a.csv": original_csv}
        ),
        **make_batch_files(
            "shop/takings",
            "20250902",
            "20251002",
            {"a.csv": restated_csv, "a.csv.gz": gzip.compress(restated_csv)},
        ),
        **make_batch_files(
            "shop/takings",
            "20250801",
            "20251003",
            {"a.csv": "date,name,amount\nmon,a,1\ntue,a,2\n"},
        ),
        **make_batch_files(
            "shop/takings", "20250903", "20251004.tmp", {"a.csv": "date,name\nmon,A\n"}
        ),
    }


def write_edge_case_tables(output_dir):
    modification_times = (
        "2025-09-02 11:59:59.999999",
        "2025-09-02 12:00:00",
        "2025-10-30",
        "2025-08-31",
    )

    def make_file_rows(files):
        return [
            {
                "file_path": path,
                "file_bytes": content.encode() if isinstance(content, str) else content,
                "modified_at": modification_times[i % len(modification_times)],
            }
            for i, (path, content) in enumerate(files.items())
        ]

    files_by_table = {
        "lake_files": make_edge_case_lake(),
        "inbox_files": make_edge_case_inbox(),
        "restated_files": make_edge_case_restatements(),
    }
    return write_tables(
        output_dir,
        {
            **_make_sales_tables(),
            **_make_feed_tables(),
            **{name: make_file_rows(files) for name, files in files_by_table.items()},
        },
    )
