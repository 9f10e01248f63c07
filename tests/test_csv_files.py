"""Test CSV ingestion and export against Python's csv module, using synthetic valid and malformed files."""

import csv
import io
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, get_current_version_path
from tests.shops import EDGE_CASE_DESCRIPTIONS, create_df, make_line, write_tables
from tests.spreadsheets import HEADER
from tillroll.plans.cleaning import cleaned_csv_export
from tillroll.plans.ingest import csv_ingest
from tillroll.sources.csv_files import read_csv_uploads
from tillroll.sources.uploads import BadUploadError

HEADER_LINE = ",".join(HEADER)
BOM = "\N{BYTE ORDER MARK}"


def records_without_dates(uploads: list[tuple]) -> list[tuple]:
    rows = []
    for upload_id, _, text in uploads:
        # Append a sentinel record. A record with an unclosed quote absorbs it, so the last record is always dropped.
        records = [
            record
            for record in csv.reader(io.StringIO(text.removeprefix(BOM) + "\nend", ""))
            if record
        ][:-1]
        if records[:1] == [HEADER]:
            valid_records = (
                record[:4] + record[5:]
                for record in records[1:]
                if len(record) == len(HEADER)
            )
            rows += [
                (upload_id, *(field or None for field in record))
                for record in valid_records
            ]
    return rows


def test_sample_files_match_python_csv_reader(spark, larger_shop):
    uploads = [
        tuple(row.values())
        for row in pq.read_table(f"{larger_shop}/csv_files.parquet").to_pylist()
    ]
    assert_same_rows(
        csv_ingest(spark, larger_shop).drop("invoice_date"),
        records_without_dates(uploads),
    )


def test_random_files_match_python_csv_reader(spark):
    rng = random.Random(3)
    fields = [
        "",
        '""',
        "a",
        " é ",
        "\\",
        '"\\"',
        '12" wide',
        '"x,y"',
        '"1\n\n2"',
        '"1\r\n2"',
        '""""',
        '"a""b"',
        ' "a"',
        '"a"b',
    ]

    def generate_csv_text() -> str:
        newline = rng.choice(["\n", "\r\n"])
        records = [
            ",".join(rng.choices(fields, k=rng.choice([0, 1, 7, 8, 8, 8, 9])))
            for _ in range(rng.randrange(8))
        ]
        header = rng.choice(
            [
                HEADER_LINE,
                HEADER_LINE,
                newline + HEADER_LINE,
                '"' + '","'.join(HEADER) + '"',
                HEADER_LINE.replace(",", ";"),
                HEADER_LINE + ",",
            ]
        )
        suffix = rng.choice(
            [
                "",
                newline,
                newline * 2,
                newline + '1,2,3,4,5,6,7,"open' + newline + "1,2,3,4,5,6,7,8",
            ]
        )
        return rng.choice(["", BOM]) + newline.join([header, *records]) + suffix

    uploads = [
        (upload_id, f"{upload_id}.csv", generate_csv_text()) for upload_id in range(400)
    ]
    lines_df = read_csv_uploads(create_df(spark, "csv_files", uploads)).lines
    assert_same_rows(lines_df.drop("invoice_date"), records_without_dates(uploads))


def test_long_fields_are_not_truncated(spark):
    long_text = 'a"\r,\n' * 200_000
    escaped_text = long_text.replace('"', '""')
    uploads = [
        (
            1,
            "long.csv",
            f'{HEADER_LINE}\n1,lone\rreturn,"{escaped_text}",4,1/5/2023 9:30,6,7,8',
        )
    ]
    (row,) = read_csv_uploads(create_df(spark, "csv_files", uploads)).lines.collect()
    assert (row.stock_code, row.description, row.invoice_date) == (
        "lone\rreturn",
        long_text,
        datetime(2023, 1, 5, 9, 30),
    )


def test_malformed_input_is_quarantined_with_reason_or_raises_in_strict_mode(
    spark, tmp_path
):
    uploads = [
        (1, "a.csv", f'{HEADER_LINE}\n1,2,3,4,soon,6,7,8\n1,2\n1,2,3,4,5,6,7,"8\n'),
        (2, "b.csv", BOM + "\n"),
        (3, "c.csv", "1,2,3,4,5,6,7,8\n1,2,3,4,5,6,7,8\n"),
        (4, "d.csv", HEADER_LINE),
    ]
    data_dir = write_tables(tmp_path, csv_files=uploads)
    assert_same_rows(
        csv_ingest(spark, data_dir, f"{data_dir}/out"),
        [(1, "1", "2", "3", "4", None, "6", "7", "8")],
    )
    assert_same_rows(
        pq.read_table(f"{data_dir}/out/quarantine"),
        [
            (1, "a.csv", 2, "2 fields instead of 8", "1,2"),
            (1, "a.csv", 3, "unclosed quote", '1,2,3,4,5,6,7,"8\n'),
            (2, "b.csv", None, "empty file", None),
            (3, "c.csv", 0, "unexpected header", "1,2,3,4,5,6,7,8"),
        ],
    )
    with pytest.raises(BadUploadError, match="a.csv: 2 fields"):
        csv_ingest(spark, data_dir, strict=True)


def test_export_round_trips_through_csv_reader_and_rerun_replaces_it(spark, tmp_path):
    cleaned_csv_export(
        spark,
        write_tables(tmp_path / "old", invoice_lines=[make_line("old")]),
        str(tmp_path),
    )
    lines = [
        make_line(
            str(i), description, 10, "2024-03-10 02:30:00.900", 0.0001, 1, None, "S"
        )
        for i, description in enumerate(EDGE_CASE_DESCRIPTIONS)
    ]
    cleaned_csv_export(
        spark,
        write_tables(
            tmp_path / "new", invoice_lines=[*lines, make_line("0", price=0.0)]
        ),
        str(tmp_path),
    )

    records = []
    for part_path in get_current_version_path(tmp_path / "cleaned_csv_export").glob(
        "*.csv"
    ):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header[0] == "invoice_no" and header[-1] == "total_sales"
        records += data_rows
    descriptions = [
        "Unknown Description" if text is None else text
        for text in EDGE_CASE_DESCRIPTIONS
    ]
    expected = [
        (str(i), "S", text, "10", "2024-03-10 02:30:00", "0.0001", "1", "", "0.001")
        for i, text in enumerate(descriptions)
    ]
    assert_same_rows(
        records,
        [
            *expected,
            ("0", "Mug", "Mug", "1", "2024-01-01 00:00:00", "0", "1", "France", "0"),
        ],
    )
