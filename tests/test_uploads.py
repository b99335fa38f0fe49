"""Test upload parsing and validation against Python's standard CSV and JSON parsers."""

import csv
import io
import json
import math
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.functions.documents import (
    MISSING_TOKENS,
    parse_csv_records,
    is_json,
    parse_json_records,
    quote_json_numbers,
)
from shelfrank.queries import ingestion, quality
from shelfrank.schemas import INTERACTION_COLUMNS, PRODUCT_COLUMNS
from shelfrank.sources import uploads
from shelfrank.sources.tables import read_table, table_path
from tests.awkward_data import write_tables
from tests.comparison import assert_rows

HEADER = ",".join(INTERACTION_COLUMNS)
RECORD = "007,P1,4,2026-07-01 10:21:00,1,s"
PRODUCT = '{"product_id": "P1", "name": "Wok", "category": "pans", "price": 4.5, "popularity_score": 5}'

# Synthetic test files, most of them intentionally malformed.
CSV_FILES = [
    "",
    "\ufeff",
    "\n\r\n",
    HEADER,
    f"\ufeff\r\n{HEADER}\r\n\r\n{RECORD}\r\n{RECORD},surplus",
    f'{HEADER}\n"a,b","say ""hi""",NA,"N/A",1.0,"two\r\n\r\nlines"\nshort\n \n""\n,,,,,\n',
    f'{HEADER}\nback\\,"\\", 4e0 ,2026-02-30 00:00:00, 1,mid"quote\n"left"over,P1,5,,,"never closed\nmore',
    "rating,rating, user_id,USER_ID,\n4,5,a,b,c\nnull,5,a,b,c\nNaN,5,a,b,c",
    f"{HEADER}\nU1,P1,4,2026-07-01 10:21:00,1,\"{'long, ""text"" ' * 5000}\"",
]
JSON_FILES = [
    "",
    "null",
    "[]",
    "[{}]",
    "[null]",
    PRODUCT,
    f"[{PRODUCT}]",
    f" [\n{PRODUCT},\n{PRODUCT}\n]\n",
    f"[{PRODUCT}",
    f"[{PRODUCT},]",
    f"[{PRODUCT}] trailing",
    f"[{PRODUCT}],[{PRODUCT}]",
    f"[{PRODUCT}, 1]",
    f"[{PRODUCT}, {PRODUCT.replace('4.5', '"4.5"')}]",
    f"[{PRODUCT}, {PRODUCT.replace('4.5', '4.50').replace(': 5', ': 5.0')}]",
    '[{"a": 1, "b": {"x": 1, "y": [2]}, "c": null}, {"b": {"y": [2], "x": 1}, "a": 1}]',
    '[{"product_id": 12, "name": {"en":"Wok"}, "category": true, "price": " 1e1", "popularity_score": "NaN"}]',
    '[{"Product_id": "P1", "maker": {"name": "inner"}, "category": "\\u00e9\\n\\ud83d\\ude00", "price": [1]}]',
    "[{'product_id': 'P1'}]",
    '[{"price": NaN}]',
    f'[{PRODUCT}]],"x":[[]',
    f'[{PRODUCT}]],"content":[[{PRODUCT}]',
    f'[{PRODUCT}]],"closed":true}}}} <html>',
    '[{"price": 100, "tags": [1e7]}, {"price": 1e2, "tags": [10000000]}, {"price": 1e2, "tags": ["10000000"]}]',
    '[{"maker": {"name": "a", "name": "b"}}, {"maker": {"name": "b"}}]',
]


@pytest.fixture(scope="module")
def files(medium_dir):
    source_files = pq.read_table(table_path(medium_dir, "source_files")).to_pylist()
    return [
        *(tuple(row.values()) for row in source_files),
        *(
            (f"{index}.csv", "interactions", text)
            for index, text in enumerate(CSV_FILES)
        ),
        *((f"{index}.json", "products", text) for index, text in enumerate(JSON_FILES)),
    ]


@pytest.fixture(scope="module")
def data_dir(spark, files, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("uploads"), {"source_files": files})


@pytest.fixture(scope="module")
def csv_files(files):
    """Map each CSV path to its header and records, truncating or padding each record to the header length."""
    parsed = {}
    for path, dataset, text in files:
        if dataset == "interactions":
            header, *records = split_csv(text.removeprefix("\ufeff")) or [[]]
            padded = (
                (record + [""] * len(header))[: len(header)] for record in records
            )
            parsed[path] = header, [
                tuple(None if cell in MISSING_TOKENS else cell for cell in row)
                for row in padded
            ]
    return parsed


@pytest.fixture(scope="module")
def json_files(files):
    """Map each JSON path to its records, or to None if the file is not a valid JSON array of objects."""

    def parse_records(text):
        try:
            records = json.loads(text, parse_constant=int)
        except ValueError:
            return None
        return (
            records
            if isinstance(records, list)
            and all(isinstance(record, dict) for record in records)
            else None
        )

    return {
        path: parse_records(text)
        for path, dataset, text in files
        if dataset == "products"
    }


def split_csv(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def get_field_by_name(header, record, name):
    return record[header.index(name)] if name in header else None


def number(value):
    text = str(value)
    is_decimal = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def parse_exact_timestamp(text):
    try:
        parsed = datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return parsed if str(parsed) == text else None


def outside(value, is_in_range):
    return number(value) is None or not is_in_range(number(value))


def repeats(rows):
    return sum(row in rows[:index] for index, row in enumerate(rows))


def get_distinct_keys(records):
    return sorted({key for record in records or () for key in record})


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(['"', '""', ",", "\n", "\r\n", "a", " ", "\\"])).map(
            "".join
        ),
        min_size=40,
    )
)
def test_csv_parsing_matches_stdlib(table, texts):
    documents_df = table("text string", *((text,) for text in texts))
    assert_rows(
        documents_df.select("text", parse_csv_records(F.col("text"))),
        [(text, split_csv(text)) for text in texts],
    )


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e9, 1e9)
    | st.text('id"\\:1.5', max_size=6),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["id", "a"]), children),
)
SUFFIXES = st.lists(
    st.sampled_from([*'][}{,:" 1', '],"x":[1', '],"content":[1', "]}}", "<html>"]),
    max_size=4,
)


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(JSON_VALUES.map(json.dumps), min_size=10, max_size=20),
    st.lists(SUFFIXES.map("".join), min_size=20),
)
def test_json_validation_with_trailing_content_matches_stdlib(table, values, suffixes):
    def is_valid(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    texts = [value + suffix for value in values for suffix in suffixes]
    text_col = F.col("text")
    actual_df = table("text string", *zip(texts)).select(
        text_col, is_json(text_col), is_json(quote_json_numbers(text_col, ["id"]))
    )
    assert_rows(actual_df, [(text, is_valid(text), is_valid(text)) for text in texts])


def test_numeric_ids_preserve_original_text(table):
    valid_ids = ["1.50", "1e2", "-0", "-0.0E+1", "12345678901234567890123", "7"]
    malformed_ids = ["01.5", "1.", "1e", "-"]
    documents_df = table(
        "id string, text string",
        *((raw_id, f'[{{"id" : {raw_id} }}]') for raw_id in valid_ids + malformed_ids),
    )
    ids_df = documents_df.select(
        "id", parse_json_records(quote_json_numbers(F.col("text"), ["id"]))[0]["id"]
    )
    assert_rows(
        ids_df,
        [
            (raw_id, raw_id if raw_id in valid_ids else None)
            for raw_id in valid_ids + malformed_ids
        ],
    )


def test_interaction_records(spark, data_dir, csv_files):
    expected = []
    for path, (header, records) in csv_files.items():
        for record_no, record in enumerate(records, start=1):
            user_id, product_id, rating, timestamp, flag, session_id = (
                get_field_by_name(header, record, name) for name in INTERACTION_COLUMNS
            )
            flag = int(flag) if re.fullmatch(r" *[+-]?[0-9]+ *", flag or "") else None
            expected.append(
                (
                    path,
                    record_no,
                    user_id,
                    product_id,
                    number(rating),
                    parse_exact_timestamp(timestamp),
                    flag,
                    session_id,
                )
            )
    assert_rows(ingestion.read_csv_files(spark, data_dir), expected)


def test_product_records(spark, data_dir, json_files):
    def to_string(value):
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    converters = dict(
        zip(PRODUCT_COLUMNS, (to_string, to_string, to_string, number, number))
    )
    expected = [
        (
            path,
            record_no,
            *(convert(record.get(name)) for name, convert in converters.items()),
        )
        for path, records in json_files.items()
        for record_no, record in enumerate(records or (), start=1)
    ]
    assert_rows(ingestion.read_json_records(spark, data_dir), expected)


def test_unreadable_product_files_are_listed(spark, data_dir, json_files):
    unreadable_df = uploads.unreadable_files(
        uploads.parse_product_files(read_table(spark, data_dir, "source_files"))
    )
    assert_rows(
        unreadable_df,
        [(path,) for path, records in json_files.items() if records is None],
    )


def test_required_columns(spark, data_dir, csv_files, json_files):
    def build_expected_row(path, entity, required_columns, actual_columns):
        missing = sorted(set(required_columns) - set(actual_columns))
        issue = (
            f"Schema mismatch - missing {entity} columns: {', '.join(missing)}"
            if missing
            else None
        )
        return path, f"{entity}s", missing, issue

    expected = [
        *(
            build_expected_row(path, "interaction", INTERACTION_COLUMNS, header)
            for path, (header, _) in csv_files.items()
        ),
        *(
            build_expected_row(
                path, "product", PRODUCT_COLUMNS, get_distinct_keys(records)
            )
            for path, records in json_files.items()
        ),
    ]
    assert_rows(quality.check_required_columns(spark, data_dir), expected)


def test_interaction_file_validation(spark, data_dir, csv_files):
    expected = []
    for path, (header, records) in csv_files.items():
        violation_counts = (
            sum(record.count(None) for record in records),
            len(records) - len(set(records)),
            sum(
                outside(
                    get_field_by_name(header, record, "rating"),
                    lambda rating: 1 <= rating <= 5,
                )
                for record in records
            ),
            sum(
                parse_exact_timestamp(
                    get_field_by_name(header, record, "event_timestamp")
                )
                is None
                for record in records
            ),
        )
        expected.append(
            (
                path,
                len(records),
                *violation_counts,
                not any(violation_counts) and set(INTERACTION_COLUMNS) <= set(header),
            )
        )
    assert_rows(quality.validate_csv_files(spark, data_dir), expected)


def test_product_file_validation(spark, data_dir, json_files):
    expected = [
        (path, *[None] * 5, False)
        for path, records in json_files.items()
        if records is None
    ]
    for path, records in json_files.items():
        if records is not None:
            rows = [
                [record.get(key) for key in get_distinct_keys(records)]
                for record in records
            ]
            violation_counts = (
                sum(row.count(None) for row in rows),
                repeats(rows),
                sum(
                    outside(record.get("price"), lambda price: price > 0)
                    for record in records
                ),
                sum(
                    outside(
                        record.get("popularity_score"), lambda score: 0 <= score <= 5
                    )
                    for record in records
                ),
            )
            has_required_columns = set(PRODUCT_COLUMNS) <= set(
                get_distinct_keys(records)
            )
            expected.append(
                (
                    path,
                    len(rows),
                    *violation_counts,
                    has_required_columns and not any(violation_counts),
                )
            )
    assert_rows(quality.validate_json_files(spark, data_dir), expected)


def test_reads_uploads_from_directory(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "a.csv").write_text(f"{HEADER}\n{RECORD}\n")
    (tmp_path / "b.json").write_text(f"[{PRODUCT}]")
    (tmp_path / "notes.txt").write_text("ignored")
    uploads_df = uploads.read_uploads(spark, str(tmp_path))
    assert_rows(
        uploads_df.drop("file_path"),
        [("interactions", f"{HEADER}\n{RECORD}\n"), ("products", f"[{PRODUCT}]")],
    )
