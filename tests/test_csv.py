"""Tests for exact CSV parsing, including files split into byte ranges. The malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from starmill.runtime import create_small_dataframe
from starmill.sources import csv_blocks
from starmill.sources.csv_blocks import CsvFormat, mask_quotes, split_fields
from starmill.sources.csv_headers import (
    check_files,
    count_headings,
    build_unified_fields,
)
from starmill.sources.csv_regular import scan_regular
from starmill.sources.csv_scan import (
    RANGE_BYTES_SETTING,
    SOURCE_COLUMN,
    scan_csv,
    scan_ragged,
)
from starmill.sources.errors import BadFileError, surfacing_bad_files
from starmill.sources.inference import infer_types
from tests.support import assert_same_rows, get_executed_plan, write_files, collect_rows

EDGE_CASE_FRAGMENTS = [
    "a",
    "é表",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\n\n",
    " ",
    "\\",
    ',"',
    '"\n',
    '\n"',
]


def as_csv(records, **dialect):
    text = io.StringIO(newline="")
    csv.writer(text, **dialect).writerows(records)
    return text.getvalue()


def scan_rows(lake, files, columns=("k", "v"), fmt=CsvFormat()):
    write_files(lake.root / "in", files)
    with surfacing_bad_files():
        return collect_rows(
            scan_csv(lake.files("in", "*"), columns, fmt)
            .orderBy(SOURCE_COLUMN)
            .drop(SOURCE_COLUMN)
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=4).map("".join),
            min_size=1,
            max_size=4,
        ),
        max_size=6,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n"]),
)
def test_block_parser_round_trips_stdlib_csv_output(records, quoting, line_ending):
    block = mask_quotes(
        as_csv(records, quoting=quoting, lineterminator=line_ending), CsvFormat()
    )
    assert (block.ends_in_quotes, block.has_stray_text, block.count_records()) == (
        False,
        False,
        len(records),
    )
    assert split_fields([block], CsvFormat())[1].to_pylist() == records


@pytest.mark.parametrize(
    ("range_bytes", "block_bytes"), [(1, 1 << 20), (7, 3), (64, 16), (1 << 20, 5)]
)
@pytest.mark.parametrize("encoding", ["utf-8-sig", "cp932"])
def test_byte_range_splits_preserve_records_and_record_numbers(
    lake, configure, monkeypatch, range_bytes, block_bytes, encoding
):
    configure({RANGE_BYTES_SETTING: str(range_bytes)})
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", block_bytes)
    rng, expected = random.Random(range_bytes), []
    fragments = [fragment.replace("é", "") for fragment in EDGE_CASE_FRAGMENTS]
    for name in "abcdef":
        records = [
            [
                "".join(rng.choices(fragments, k=rng.randrange(4)))
                for _ in range(rng.randint(1, 3))
            ]
            for _ in range(25)
        ]
        lines = [
            as_csv([record], lineterminator=rng.choice(["\n", "\r\n", "\n\n"]))
            for record in records
        ]
        text = 'a "title\n"two\nlines",b\n' + "".join(lines) + '5" disk,x\n"last"'
        write_files(lake.root / "in", {f"{name}.csv": text.encode(encoding)})
        expected += [
            (f"{name}.csv", number, record)
            for number, record in enumerate([*records, ['5" disk', "x"], ["last"]], 1)
        ]
    records = scan_ragged(lake.files("in"), CsvFormat(encoding, skip_lines=1))
    assert_same_rows(records.select(f"{SOURCE_COLUMN}.*", "fields"), expected)


def test_large_file_is_split_across_tasks(lake, configure):
    configure({RANGE_BYTES_SETTING: str(1 << 20)})
    write_files(
        lake.root / "in",
        {
            "large.csv": "k,v\n"
            + "".join(f'{n},"{"x" * 200}\n"\n' for n in range(1, 150_001))
        },
    )
    df = scan_csv(lake.files("in"), ["k"], CsvFormat()).withColumn(
        "task", spark_partition_id()
    )
    match_count, task_count = df.selectExpr(
        f"count_if(k = {SOURCE_COLUMN}.record_no)", "count(DISTINCT task)"
    ).first()
    assert (match_count, df.count()) == (150_000, 150_000)
    assert task_count > 1


def test_gzip_and_wide_encodings_are_read_without_splitting(lake, configure):
    configure({RANGE_BYTES_SETTING: "4"})
    content = "k;v\n1;'a;''上'''\n2;\"\n".encode("utf-16")
    actual = scan_rows(
        lake,
        {"a.csv": content, "b.csv.gz": gzip.compress(content)},
        fmt=CsvFormat("utf-16", ";", "'"),
    )
    assert actual == [("1", "a;'上'"), ("2", '"')] * 2


def test_only_lf_terminates_records_and_long_fields_are_not_truncated(lake):
    long_field = "é\n" * 2_000_000
    assert scan_rows(lake, {"a.csv": f'k,v\n1,a\rb\x00\n2,"{long_field}"\n'}) == [
        ("1", "a\rb\x00"),
        ("2", long_field),
    ]


@pytest.mark.parametrize(
    ("name", "content", "complaint"),
    [
        ("long.csv", "k,v\n1,a\n2,b,\n", "record 2 is longer than the header"),
        ("open.csv", 'k,v\n1,"a\n2,b\n', "never closed"),
        ("stray.csv", 'k,v\n1,"a"b\n', "follows a closing quote"),
        ("bytes.csv", b"k,v\n1,\xff\n", "can't decode"),
        ("cut.csv.gz", gzip.compress(b"k,v\n1,a\n" * 99)[:-9], "ended before"),
    ],
    ids=["long", "open", "stray", "bytes", "cut"],
)
def test_malformed_file_raises_error_with_file_name(lake, name, content, complaint):
    with pytest.raises(BadFileError, match=f"in/{name}: .*{complaint}"):
        scan_rows(lake, {"good.csv": "k,v\n1,a\n", name: content})


def test_check_files_reports_first_error_per_file_across_byte_ranges(lake, configure):
    configure({RANGE_BYTES_SETTING: "16"})
    valid = b"k,v\n" + b'1,"a\nb"\n' * 20
    write_files(
        lake.root / "in",
        {
            "a.csv": valid,
            "b.csv": valid + b"1,2,3\n" * 9,
            "c.csv": valid + b"\xff\n" + valid,
        },
    )
    a, b, c = sorted(collect_rows(check_files(lake.files("in"), CsvFormat(), ["k"])))
    assert (a, b) == (
        ("in/a.csv", 20, None),
        ("in/b.csv", None, "record 21 is longer than the header"),
    )
    assert c[1] is None and "can't decode" in c[2]


def test_exact_and_regular_readers_match_on_regular_files(lake):
    rng = random.Random(5)
    files = {"empty.csv": "", "header.csv": "v,k\n"}
    for name, line_ending, header in [
        ("a [1]+%20*.csv", "\n", "kvw"),
        ("b.csv", "\r\n", "vk"),
        ("c.csv", "\n", "kw"),
    ]:
        fragments = [
            "a",
            ",",
            '"',
            "\n",
            "\r\n",
            "\r",
            " ",
            "\\",
            "#",
            "é表",
            "NA",
            "null",
            "\t",
            "\x00",
        ]
        records = [
            ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in header]
            for _ in range(400)
        ]
        files[name] = as_csv([[*header], *records], lineterminator=line_ending)
    write_files(
        lake.root / "in",
        files | {"d.csv.gz": gzip.compress(f"\ufeff{files['b.csv']}".encode())},
    )
    exact, regular = (
        scan(lake.files("in", "*"), ["k", "v"], CsvFormat())
        for scan in (scan_csv, scan_regular)
    )
    assert "InArrow" not in get_executed_plan(regular)
    exact, regular = (
        collect_rows(
            df.orderBy(SOURCE_COLUMN).select(f"{SOURCE_COLUMN}.name", "k", "v")
        )
        for df in (exact, regular)
    )
    assert regular == exact
    write_files(lake.root / "in", {"_hidden.csv": "k\n"})
    with pytest.raises(BadFileError, match="_hidden.csv"):
        scan_regular(lake.files("in"), ["k"], CsvFormat())


def test_record_and_header_limits_are_configurable_and_reported_in_errors(lake):
    write_files(
        lake.root,
        {"wide/a.csv": "a,b,c\n", "long/a.csv": '"k\n' + "and on\n" * 9 + '"\n'},
    )
    with pytest.raises(BadFileError, match="max_headings=2"):
        count_headings(lake.files("wide"), CsvFormat(max_headings=2), ["name"])
    with pytest.raises(BadFileError, match="max_record_bytes=20"):
        count_headings(lake.files("long"), CsvFormat(max_record_bytes=20), ["name"])


def test_missing_folder_returns_no_records(lake):
    assert scan_rows(lake, {}) == []


def test_duplicate_column_names_are_suffixed_in_all_files(lake):
    files = {"a.csv": "k,x,y\n1,a,b\n", "b.csv": "x,k,x\nc,2,d\n"}
    write_files(lake.root / "in", files)
    fields = build_unified_fields(
        count_headings(lake.files("in"), CsvFormat(), ["name"])
    )
    assert [field.name for field in fields] == ["k", "x_1", "x_2", "y"]
    assert scan_rows(lake, files, fields) == [
        ("1", "a", None, "b"),
        ("2", "c", "d", None),
    ]


@pytest.mark.parametrize(
    "headings", [{"a": 2, "a_1": 1}, {"Note": 1, "note": 1}, {SOURCE_COLUMN: 1}]
)
def test_colliding_column_names_are_rejected(headings):
    with pytest.raises(BadFileError, match="collide"):
        build_unified_fields(headings)


def test_type_inference_is_lossless(spark):
    columns = {
        "int": ["1", "-20"],
        "bigint": ["1", "5000000000"],
        "double": ["1", "2.5e3"],
        "boolean": ["TRUE", None],
        "date": ["2024-02-29", None],
        "timestamp_ntz": ["2024-02-29", "2024-02-29 10:00:00.5"],
        "padded": ["007", "1"],
        "too_long": ["1" * 25, "1.5"],
        "no_such_day": ["2025-02-29", "2025-02-28"],
        "unknown": [None, None],
    }
    string_df = create_small_dataframe(
        spark, zip(*columns.values()), ", ".join(f"{name} string" for name in columns)
    )
    assert list(infer_types(string_df).values()) == [
        *list(columns)[:6],
        *["string"] * 4,
    ]
