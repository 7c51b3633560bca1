"""In-memory reference implementation of the file jobs in plain Python. It shares no code with the library."""

import csv
import gzip
import hashlib
import io
import json
import re
import zlib
from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import fmean

import pyarrow.parquet as pq

# Per feed: key columns, encoding and number of preamble lines to skip.
FEEDS = {
    ("films", "ratings"): (("userId", "movieId"), "utf-8", 0),
    ("films", "tags"): (("userId", "movieId", "timestamp"), "utf-8", 0),
    ("films", "movies"): (("movieId",), "utf-8", 0),
    ("films", "links"): (("movieId",), "utf-8", 0),
    ("overseas", "titles"): (("movieId",), "cp932", 0),
    ("shop", "raw_orders"): (("id",), "utf-8", 1),
}
RATINGS, TAGS, MOVIES, LINKS, TITLES, ORDERS = FEEDS
ORDER_COLUMNS = "id store_id customer status order_total tax_paid is_fulfilled order_date ordered_at".split()


def parse_csv(content, encoding="utf-8", skip_lines=0):
    text = io.StringIO(content.decode(encoding).removeprefix("\ufeff"), newline="")
    for _ in range(skip_lines):
        text.readline()
    return [record for record in csv.reader(text, strict=True) if record]


def as_dicts(records):
    """Return data records as dicts keyed by column name, using the leftmost column for duplicate names."""
    header = records[0] if records else []
    return [
        {
            name: (record + [""] * len(header))[header.index(name)] or None
            for name in header
        }
        for record in records[1:]
    ]


def figures(content):
    return (
        len(content),
        hashlib.md5(content).hexdigest(),
        max(len(content.splitlines()) - 1, 0),
    )


def decompress_if_gzip(name, content):
    return gzip.decompress(content) if name.endswith(".gz") else content


def try_cast(text, pattern, convert):
    try:
        return (
            convert(text)
            if text is not None and re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def run_day(text):
    return try_cast(text, r"\d{8}", date.fromisoformat)


def align_headers(headers):
    """Return the unified column list and each header renamed to match it."""
    max_counts = Counter()
    for header in headers:
        max_counts |= Counter(header)
    unified = [
        name if count == 1 else f"{name}_{n}"
        for name, count in max_counts.items()
        for n in range(1, count + 1)
    ]
    renamed = [
        [
            name if max_counts[name] == 1 else f"{name}_{header[: i + 1].count(name)}"
            for i, name in enumerate(header)
        ]
        for header in headers
    ]
    return unified, renamed


def merge(feed, contents):
    """Return the non-key columns and the last record per key. Raise ValueError for an invalid file."""
    key_columns, encoding, skip_lines = FEEDS[feed]
    files = [
        records
        for records in (
            parse_csv(content, encoding, skip_lines) for content in contents
        )
        if records
    ]
    unified, headers = align_headers([records[0] for records in files])
    rows = {}
    for header, records in zip(headers, files):
        if set(key_columns) - set(header) or max(map(len, records)) > len(header):
            raise ValueError("bad file")
        for row in as_dicts([header, *records[1:]]):
            if all(row[name] for name in key_columns):
                rows[tuple(row[name] for name in key_columns)] = row
    return [name for name in unified if name not in key_columns], rows


def get_latest_file_by_key(feed, files):
    """Map each key to the name of the last file that contains it, in name order."""
    return {
        key: name for name in sorted(files) for key in merge(feed, [files[name]])[1]
    }


def is_valid_file(feed, name, content):
    try:
        merge(feed, [decompress_if_gzip(name, content)])
    except (ValueError, OSError, EOFError, csv.Error, zlib.error):
        return False
    return bool(content) or not name.endswith(".gz")


def unpivot_rows(columns, rows):
    return [
        (*key, name, row.get(name)) for key, row in rows.items() for name in columns
    ]


class PlainLake:
    def __init__(self, data_dir, table="lake_files"):
        file_table = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
        self.data_dir = data_dir
        self.times = dict(zip(file_table["file_path"], file_table["modified_at"]))
        self.files = dict(
            sorted(zip(file_table["file_path"], file_table["file_bytes"]))
        )
        files_by_batch = defaultdict(dict)
        for path, content in self.files.items():
            match = re.fullmatch(
                "landing/namespace=([^/]*)/table=([^/]*)/run_date=([^/]*)/batch_id=([^/]*)/(.*)",
                path,
            )
            if match and not match[4].endswith((".tmp", ".bak")):
                files_by_batch[match.groups()[:4]][match[5]] = content
        self.batches = dict(sorted(files_by_batch.items()))

    def folder(self, zone, feed=None):
        """Return (path, name, content) for each CSV file directly in a folder, sorted by name."""
        prefix = f"{zone}/namespace={feed[0]}/table={feed[1]}" if feed else zone
        split_paths = (
            (path, *path.rpartition("/")[::2])
            for path in self.files
            if path.endswith(".csv")
        )
        return [
            (path, name, self.files[path])
            for path, parent, name in split_paths
            if parent == prefix
        ]

    def numbered(self, zone, feed=None, meta=0):
        csv_options = FEEDS[feed][1:] if feed else ()
        for path, name, content in self.folder(zone, feed):
            for record_no, row in enumerate(
                as_dicts(parse_csv(content, *csv_options)[meta:]), 1
            ):
                yield path, name, record_no, row

    def parts(self, batch):
        return {
            rel_path[6:]: decompress_if_gzip(rel_path, content)
            for rel_path, content in self.batches[batch].items()
            if re.fullmatch(r"parts/[^/]*\.csv(\.gz)?", rel_path)
        }

    def distinct_parts(self, batch):
        parts = self.parts(batch)
        return {
            name.removesuffix(".gz"): (name, content)
            for name, content in sorted(parts.items(), reverse=True)
        }

    def manifest(self, batch):
        try:
            manifest = json.loads(
                self.batches[batch].get("manifest.json", b"").decode()
            )
        except ValueError:
            return None
        return manifest if isinstance(manifest, dict) else None

    def problems(self, batch):
        if "manifest.json" not in self.batches[batch]:
            return [("manifest_missing", "")]
        if not any(rel_path.startswith("parts/") for rel_path in self.batches[batch]):
            return [("parts_missing", "")]
        if (manifest := self.manifest(batch)) is None:
            return [("manifest_broken", "")]
        missing_keys = {"namespace", "table", "run_date", "batch_id", "files"} - set(
            manifest
        )
        return [("key_missing", key) for key in missing_keys] + [("no_csv", "")] * (
            not self.parts(batch)
        )

    def raw(self, feed):
        return merge(
            feed, [content for _, _, content in self.folder("db_ingestion", feed)]
        )

    def replayed(self, feed, since=""):
        batches = [
            batch for batch in self.batches if batch[:2] == feed and batch[2] >= since
        ]
        parts = (
            part
            for batch in batches
            for _, part in sorted(self.distinct_parts(batch).items())
        )
        return merge(feed, [content for _, content in parts])

    def flow(self, feed):
        if any(self.problems(batch) for batch in self.batches if batch[:2] == feed):
            return "invalid", None
        if feed not in FEEDS:
            return "no_spec", None
        files = {
            name: content for _, name, content in self.folder("db_ingestion", feed)
        }
        prefix = f"{feed[1]}_20251101_batch_id=20251101T120000Z_00000000_"
        files |= {
            prefix + name: content
            for _, name, content in self.folder("manual_drop", feed)
        }
        try:
            return "loaded", merge(feed, [files[name] for name in sorted(files)])[1]
        except ValueError:
            return "bad_file", None

    @staticmethod
    def path_of(batch):
        return "landing/namespace={}/table={}/run_date={}/batch_id={}".format(*batch)

    @staticmethod
    def all_cells(load):
        rows = []
        for feed, (key, *_) in FEEDS.items():
            rows += [
                (feed[1], *cell[:-2], *[None] * (3 - len(key)), *cell[-2:])
                for cell in unpivot_rows(*load(feed))
            ]
        return rows

    def dropped(self, feed, columns):
        return [
            (name, number, *map(row.get, columns))
            for _, name, number, row in self.numbered("manual_drop", feed)
        ]

    def csv_text_scan(self):
        return self.dropped(TAGS, ["userId", "movieId", "tag", "timestamp"])

    def csv_preamble_skip(self):
        return self.dropped(ORDERS, ORDER_COLUMNS)

    def csv_union_aligned(self):
        return self.dropped(MOVIES, ["movieId", "year", "genres", "title", "director"])

    def csv_encoded_scan(self):
        return [
            (path, record_no, *map(row.get, ["movieId", "title", "genres"]))
            for feed in (TITLES, MOVIES)
            for path, _, record_no, row in self.numbered("db_ingestion", feed)
        ]

    def csv_header_catalog(self):
        rows = []
        for feed, (_, *csv_options) in FEEDS.items():
            parsed = {
                path: parse_csv(content, *csv_options)
                for path, _, content in self.folder("manual_drop", feed)
            }
            headers = {path: records[0] for path, records in parsed.items() if records}
            unified, renamed = align_headers(list(headers.values()))
            for (path, header), names in zip(headers.items(), renamed):
                rows += [
                    (path, i + 1, header[i], name, unified.index(name) + 1)
                    for i, name in enumerate(names)
                ]
        return rows

    def csv_file_check(self):
        rows = []
        for feed, (key_columns, *csv_options) in FEEDS.items():
            for path, _, content in self.folder("manual_drop", feed):
                header, *records = parse_csv(content, *csv_options) or [key_columns]
                missing_columns = [name for name in key_columns if name not in header]
                too_long = [
                    record_no
                    for record_no, record in enumerate(records, 1)
                    if len(record) > len(header)
                ]
                if missing_columns:
                    rows.append(
                        (
                            path,
                            None,
                            f"the header lacks the required columns {missing_columns}",
                        )
                    )
                elif too_long:
                    rows.append(
                        (path, None, f"record {too_long[0]} is longer than the header")
                    )
                else:
                    rows.append((path, len(records), None))
        return rows

    def raw_table_columns(self):
        rows = []
        for feed, (_, *csv_options) in FEEDS.items():
            files = [
                parse_csv(content, *csv_options)
                for _, _, content in self.folder("db_ingestion", feed)
            ]
            unified, _ = align_headers([records[0] for records in files if records])
            rows += [
                ("raw", feed[1], position, name, "string")
                for position, name in enumerate(unified, 1)
            ]
        return rows

    def csv_inferred_scan(self):
        parsers = {
            "country": str,
            "year": int,
            "gdp": float,
            "population": int,
            "estimated": "true".__eq__,
            "published": date.fromisoformat,
        }
        return [
            tuple(row.get(name) and parse(row[name]) for name, parse in parsers.items())
            for *_, row in self.numbered("series")
        ]

    def series_moving_average(self):
        series, rows = defaultdict(list), []
        for country, year, gdp, *_ in self.csv_inferred_scan():
            series[country].append((year, gdp))
        for country, points in series.items():
            points.sort(key=lambda point: [(value is None, value) for value in point])
            for i, point in enumerate(points):
                window_values = [
                    gdp for _, gdp in points[max(i - 2, 0) : i + 1] if gdp is not None
                ]
                rows.append(
                    (country, *point, fmean(window_values) if window_values else None)
                )
        return rows

    def select_by_header(self):
        return [
            (path, record_no, row.get("addressline1"), row.get("addressid"))
            for path, _, record_no, row in self.numbered("sheets")
            if (next(iter(row.values())) or "").strip(" ")
        ]

    def safe_date(self):
        def parse_date(row):
            return try_cast(
                f"{row['month']}-{row['day']}",
                r"\d{4}-\d\d-\d\d?",
                lambda text: date(*map(int, text.split("-"))),
            )

        return [
            (path, record_no, row["month"], row["day"], parse_date(row))
            for path, _, record_no, row in self.numbered("downloads", meta=1)
        ]

    def download_repair(self):
        rows = []
        for path, _, content in self.folder("downloads"):
            records = parse_csv(content)
            for record_no, fields in enumerate(records, 1):
                should_trim = record_no > 2 and set(fields[len(records[1]) :]) == {""}
                rows.append(
                    (
                        path,
                        record_no,
                        fields[: len(records[1])] if should_trim else fields,
                        should_trim,
                    )
                )
        return rows

    def land_batch(self):
        matches = (
            (
                re.fullmatch(
                    r"manual_drop/namespace=([^/]*)/table=([^/]*)/([^/]*\.csv)", path
                ),
                path,
            )
            for path in self.files
        )
        return [
            (
                match[1],
                match[2],
                "20251101",
                f"parts/{match[3]}",
                *figures(self.files[path]),
            )
            for match, path in matches
            if match
        ]

    def manifest_verify(self):
        rows = []
        for batch in self.batches:
            entries = (self.manifest(batch) or {}).get("files")
            if not isinstance(entries, list):
                continue
            listed = {
                entry["path"]: (entry["size"], entry["md5"], entry["rows"])
                for entry in entries
            }
            present = {
                f"parts/{name}": figures(content)
                for name, (_, content) in self.distinct_parts(batch).items()
            }
            for path in listed | present:
                if path in listed and path in present:
                    mismatches = [a != b for a, b in zip(listed[path], present[path])]
                    rows.append(
                        (
                            self.path_of(batch),
                            path,
                            "changed" if any(mismatches) else "ok",
                            *mismatches,
                        )
                    )
                else:
                    rows.append(
                        (
                            self.path_of(batch),
                            path,
                            "missing" if path in listed else "extra",
                            None,
                            None,
                            None,
                        )
                    )
        return rows

    def batch_promote(self):
        return [
            (
                *batch[:2],
                "{1}_{2}_batch_id={3}_".format(*batch) + name,
                f"{self.path_of(batch)}/parts/{stored_name}",
                figures(content)[1],
            )
            for batch in {batch[:3]: batch for batch in self.batches}.values()
            for name, (stored_name, content) in self.distinct_parts(batch).items()
        ]

    def landing_clean(self):
        retained = {
            path: content
            for path, content in self.files.items()
            if path.startswith("landing/")
        }
        for batch, batch_files in self.batches.items():
            is_protected = (
                batch
                in [other for other in self.batches if other[:2] == batch[:2]][-3:]
            )
            for rel_path in batch_files if run_day(batch[2]) else ():
                path = f"{self.path_of(batch)}/{rel_path}"
                if batch[2] <= "20250803" and not is_protected:
                    del retained[path]
                elif (
                    batch[2] <= "20250902"
                    and re.fullmatch(r"parts/[^/]*\.csv", rel_path)
                    and f"{rel_path}.gz" not in batch_files
                ):
                    retained[f"{path}.gz"] = gzip.compress(retained.pop(path))
        return [
            (path, *figures(decompress_if_gzip(path, content))[:2])
            for path, content in retained.items()
            if not path.endswith("/")
        ]

    def ingest_csv(self):
        return unpivot_rows(*self.raw(MOVIES))

    def schema_evolve(self):
        columns, existing = self.raw(MOVIES)
        incoming_columns, incoming = merge(
            MOVIES, [content for _, _, content in self.folder("manual_drop", MOVIES)]
        )
        modes = {
            "add": list(dict.fromkeys(columns + incoming_columns)),
            "ignore": columns,
        }
        return [
            (mode, *cell)
            for mode, names in modes.items()
            for cell in unpivot_rows(names, existing | incoming)
        ]

    def ingest_flow(self):
        return [
            (*key, row.get("tag")) for key, row in (self.flow(TAGS)[1] or {}).items()
        ]

    def ingest_auto(self):
        outcomes = [
            (*feed, count, *self.flow(feed))
            for feed, count in Counter(row[:2] for row in self.land_batch()).items()
        ]
        return [
            (*outcome, None if rows is None else len(rows))
            for *outcome, rows in outcomes
        ]

    def ingest_all_tables(self):
        return self.all_cells(self.raw)

    def ingest_incremental(self):
        sources = {}
        for feed in FEEDS:
            files = {
                path: content for path, _, content in self.folder("db_ingestion", feed)
            }
            for key, path in get_latest_file_by_key(feed, files).items():
                run_no = 1 if self.times[path] < datetime(2025, 9, 1) else 2
                sources[feed[1], *key, *[None] * (3 - len(key))] = (
                    path.rpartition("/")[2],
                    run_no,
                )
        return [(*cell, *sources[cell[:4]]) for cell in self.ingest_all_tables()]

    def ingest_quarantine(self):
        def load_valid_files(feed):
            pattern = rf"inbox/namespace={feed[0]}/table={feed[1]}/[^/]*\.csv(\.gz)?"
            files = [
                file
                for file in inbox.items()
                if re.fullmatch(pattern, file[0]) and is_valid_file(feed, *file)
            ]
            return merge(feed, [decompress_if_gzip(*file) for file in files])

        inbox = PlainLake(self.data_dir, "inbox_files").files
        return self.all_cells(load_valid_files)

    def ingest_replace_mode(self):
        lake, target_rows = PlainLake(self.data_dir, "restated_files"), {}
        for batch in lake.batches:
            batch_rows = defaultdict(list)
            for row in (
                row
                for _, content in lake.distinct_parts(batch).values()
                for row in as_dicts(parse_csv(content))
            ):
                values = tuple(map(row.get, ["item", "quantity", "amount", "remark"]))
                batch_rows[row.get("date"), row.get("name")].append(values)
            target_rows |= batch_rows
        return [
            (*key, *values)
            for key, records in target_rows.items()
            for values in records
        ]

    def daily_cycle(self):
        rows = []
        for feed in FEEDS:
            paths = {name: path for path, name, _ in self.folder("db_ingestion", feed)}
            paths |= {
                name: path
                for *table, name, path, _ in self.batch_promote()
                if tuple(table) == feed
            }
            files = {
                name: decompress_if_gzip(path, self.files[path])
                for name, path in paths.items()
            }
            live_row_counts = Counter(get_latest_file_by_key(feed, files).values())
            for name, path in paths.items():
                location = (
                    "archive"
                    if self.times[path] < datetime(2025, 9, 2, 12)
                    else "load_set"
                )
                rows.append(
                    (
                        feed[1],
                        name,
                        location,
                        figures(files[name])[1],
                        live_row_counts[name],
                    )
                )
        return rows

    def replay_all(self):
        return self.all_cells(self.replayed)

    def replay_since(self):
        replayed = self.replayed(RATINGS, "20250901")[1]
        return [
            (*key, row.get("rating"), row.get("timestamp"), key in replayed)
            for key, row in (self.raw(RATINGS)[1] | replayed).items()
        ]

    def stage_orders(self):
        def cents_to_dollars(text):
            return try_cast(text, r"-?\d+(\.\d+)?", lambda cents: float(cents) / 100)

        def parse_timestamp(text):
            return try_cast(
                text,
                r"\d{4}-\d\d-\d\d (?!24)\d\d:\d\d:\d\d(\.\d+)?",
                datetime.fromisoformat,
            )

        boolean_values = {"t": True, "true": True, "f": False, "false": False}
        rows = []
        for row in self.raw(ORDERS)[1].values():
            *passthrough, total, tax, fulfilled, order_date, ordered_at = map(
                row.get, ORDER_COLUMNS
            )
            rows.append(
                (
                    *passthrough,
                    cents_to_dollars(total),
                    cents_to_dollars(tax),
                    boolean_values.get((fulfilled or "").lower()),
                    parse_timestamp(order_date) and parse_timestamp(order_date).date(),
                    parse_timestamp(ordered_at),
                )
            )
        return rows

    def movie_rating_mart(self, staged_ratings):
        ratings = defaultdict(list)
        for _, movie, rating, _ in staged_ratings:
            ratings[str(movie)].append(rating)
        links, rows = self.raw(LINKS)[1], []
        tag_counts = Counter(
            row["movieId"] for row in self.raw(TAGS)[1].values() if row.get("tag")
        )
        for (movie,), row in self.raw(MOVIES)[1].items():
            if re.fullmatch("[1-9][0-9]{0,17}", movie):
                link = links.get((movie,), {})
                tmdb = try_cast(
                    link.get("tmdbId"),
                    r"\d{1,18}(\.0)?",
                    lambda text: int(text.removesuffix(".0")),
                )
                mean = fmean(ratings[movie]) if ratings[movie] else None
                rows.append(
                    (
                        int(movie),
                        row.get("title"),
                        link.get("imdbId"),
                        tmdb,
                        len(ratings[movie]),
                        mean,
                        tag_counts[movie],
                    )
                )
        return rows

    def dimension_history(self):
        snapshots, rows = defaultdict(dict), []
        for batch in self.batches:
            if batch[:2] == MOVIES and run_day(batch[2]):
                for content in self.parts(batch).values():
                    for row in as_dicts(parse_csv(content)):
                        snapshots[row.get("movieId")][run_day(batch[2])] = (
                            row.get("title"),
                            row.get("genres"),
                        )
        snapshots.pop(None, None)
        for movie, by_day in snapshots.items():
            versions = []
            for day, attrs in by_day.items():
                if not versions or versions[-1][0] != attrs:
                    versions.append((attrs, day))
            valid_to = [day for _, day in versions[1:]] + [None]
            rows += [
                (movie, i + 1, *attrs, day, valid_to[i], valid_to[i] is None)
                for i, (attrs, day) in enumerate(versions)
            ]
        return rows
