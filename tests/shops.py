"""Synthetic input tables for the tests."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_lines
from tillroll.sources.tables import create_small_dataframe

LINE_FIELDS = [
    ("invoice_no", pa.string()),
    ("stock_code", pa.string()),
    ("description", pa.string()),
    ("quantity", pa.int64()),
    ("invoice_date", pa.timestamp("us")),
    ("unit_price", pa.float64()),
    ("customer_id", pa.int64()),
    ("country", pa.string()),
]
UPLOAD_FIELDS = [("upload_id", pa.int64()), ("file_name", pa.string())]
SCHEMAS = {
    "invoice_lines": pa.schema(LINE_FIELDS),
    "invoice_feed": pa.schema(
        [("batch_no", pa.int32()), ("received_at", pa.timestamp("us")), *LINE_FIELDS]
    ),
    "invoice_text": pa.schema(
        [(name, pa.string()) for name, _ in [*LINE_FIELDS, ("order_note", None)]]
    ),
    "workbook_files": pa.schema([*UPLOAD_FIELDS, ("file_bytes", pa.binary())]),
    "csv_files": pa.schema([*UPLOAD_FIELDS, ("file_text", pa.string())]),
    "product_catalog": pa.schema(
        [
            ("stock_code", pa.string()),
            ("category", pa.string()),
            ("list_price", pa.float64()),
        ]
    ),
    "segment_labels": pa.schema(
        [("customer_id", pa.int64()), ("segment_no", pa.int32())]
    ),
    "prediction_log": pa.schema(
        [
            ("run_no", pa.int32()),
            ("model_name", pa.string()),
            ("customer_id", pa.int64()),
            ("actual", pa.int32()),
            ("predicted", pa.int32()),
        ]
    ),
}

NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_DESCRIPTIONS = [
    "Mug",
    "mug",
    " Mug ",
    "",
    None,
    "Unknown Description",
    'Tray, 12" wide',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "#hash",
    '"',
    "Cr\N{LATIN SMALL LETTER E WITH GRAVE}me",
    "Cre\N{COMBINING GRAVE ACCENT}me",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A} wide",
    "\U0001f381 gift",
    "long " * 300,
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Append the given rows to each named table in ``folder`` as one new Parquet file."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def create_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table from rows, using the named table's schema."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row, strict=True)) for row in rows],
        SCHEMAS[table_name],
    )


def create_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows, using the named table's schema."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def create_cleaned_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a cleaned DataFrame from typed raw invoice lines."""
    return clean_lines(create_df(spark, "invoice_lines", rows))


def create_rfm_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (recency, frequency, monetary, segment_no) rows, assigning customer IDs from 0."""
    rows_with_ids = [(str(customer_id), *row) for customer_id, row in enumerate(rows)]
    return create_small_dataframe(
        spark,
        rows_with_ids,
        "customer_id string, recency long, frequency long, monetary double, segment_no int",
    )


def make_separable_rfm_rows(
    rows_per_segment: int, segment_numbers: tuple[int, ...] = (0, 1, 2)
) -> list[tuple]:
    """Generate rows for ``create_rfm_df`` in well-separated segments, ordered from highest to lowest spend."""
    rng = random.Random(1)

    def add_jitter(value: float) -> float:
        return value * rng.uniform(0.8, 1.2)

    return [
        (
            round(add_jitter(recency)),
            round(add_jitter(frequency)),
            add_jitter(monetary),
            segment_no,
        )
        for segment_no, (recency, frequency, monetary) in zip(
            segment_numbers, [(5, 40, 9000), (40, 8, 900), (300, 1, 60)], strict=False
        )
        for _ in range(rows_per_segment)
    ]


def make_line(
    invoice="1",
    product="Mug",
    quantity=1,
    at="2024-01-01",
    price=1.0,
    customer=1,
    country="France",
    code=None,
):
    """Build a typed raw invoice line."""
    invoice_date = datetime.fromisoformat(at) if isinstance(at, str) else at
    return (
        invoice,
        code or product,
        product,
        quantity,
        invoice_date,
        price,
        customer,
        country,
    )


def make_feed_batch(batch_no: int, lines: list[tuple]) -> list[tuple]:
    """Convert invoice lines to feed rows by prepending the batch number and received timestamp."""
    return [
        (batch_no, datetime(2025, 1, 1) + timedelta(weeks=batch_no), *row)
        for row in lines
    ]


def make_segmented_tables() -> dict[str, list[tuple]]:
    """Generate tables for 150 customers, segmented by ID modulo 3 into weekly, occasional and one-time buyers.

    Every tenth customer has no valid label, and the data includes duplicate lines, null customer IDs and null dates.
    The feed adds one new weekly buyer.
    """
    rng = random.Random(2)
    end_date = datetime(2024, 12, 31)
    purchase_patterns = [
        (range(0, 360, 7), 30.0),
        (range(30, 360, 75), 10.0),
        ([300], 5.0),
    ]
    lines = [
        make_line(
            f"{customer}-{days_ago}",
            "Mug",
            rng.randint(4, 6),
            end_date - timedelta(days_ago + rng.random() * 5),
            price,
            customer,
        )
        for customer in range(150)
        for day_offsets, price in [purchase_patterns[customer % 3]]
        for days_ago in day_offsets
    ]
    lines += [
        *lines[::9],
        make_line(customer=None),
        make_line(None, None, None, None, NAN, 3),
        make_line(quantity=-1, customer=500),
    ]
    labels = [
        (customer, None if customer % 10 == 0 else customer % 3)
        for customer in range(10, 600)
    ]
    new_customer_lines = [
        make_line(f"new-{week}", "Mug", 5, end_date - timedelta(weeks=week), 30.0, 900)
        for week in range(50)
    ]
    return {
        "invoice_lines": lines,
        "segment_labels": labels,
        "invoice_feed": make_feed_batch(1, new_customer_lines + lines[:20]),
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small tables with nulls, duplicates, ties, and numeric and string edge cases.

    The data is skewed: one customer has a third of the lines.
    """
    rng = random.Random(seed)
    history = _make_edge_case_lines(rng, 130, datetime(2022, 9, 20), 600)
    history += rng.sample(history, 40) + [
        make_line("tie", quantity=None, customer=90),
        make_line("tie", quantity=0, customer=90),
        make_line("even", quantity=3, price=0.1, customer=91),
        make_line("Ceven", quantity=-1, price=0.3, customer=91),
        make_line("undated", at=None, customer=92),
        make_line("nine", price=50.0, customer=9000),
        make_line("ten", price=50.0, customer=10000),
        # This timestamp falls in a daylight saving time gap in the test time zone.
        make_line("gap", at="2024-03-10 02:30:00", customer=93),
        make_line(
            "last",
            at="2024-06-01 02:45:00.250000",
            price=-5.0,
            customer=94,
            country=None,
        ),
    ]
    new_lines = _make_edge_case_lines(rng, 30, datetime(2024, 4, 1), 120) + [
        make_line("early", at="2022-09-01", customer=91)
    ]
    new_lines += [
        (history[0][0], *row[1:6], history[0][6], row[7]) for row in new_lines[:3]
    ]
    new_lines += [make_line("Cnine", quantity=-60, customer=9000)]
    feed = [
        row
        for batch in (1, 2, 4)
        for row in make_feed_batch(
            batch, rng.sample(new_lines, 60) + rng.sample(history, 10)
        )
    ]
    predictions = [
        (
            run,
            model,
            customer,
            rng.choice([None, *range(run + 1)]),
            rng.choice([None, 7, *range(1, run + 1)]),
        )
        for run in (1, 2, 3)
        for model in ("a", "B", "c")[:run]
        for customer in range(25)
    ]
    list_prices = [2.5, 2.5, 4.0, 2.00004, None, NAN, INFINITY]
    tied_model_predictions = [
        (run, "twin", *rest) for run, model, *rest in predictions if model == "a"
    ]
    return {
        "invoice_lines": history,
        "invoice_feed": feed + make_feed_batch(4, new_lines[-5:]),
        "invoice_text": _make_edge_case_text_rows(rng),
        "product_catalog": [
            (f"S{code}", rng.choice(["Home", "home", "", None]), list_prices[code % 7])
            for code in range(2, 16)
        ],
        "segment_labels": [
            (customer, rng.choice([None, -1, 3, 3, 8, 20]))
            for customer in range(3, 100)
        ],
        "prediction_log": predictions
        + tied_model_predictions
        + predictions[::7]
        + [(4, "blank", 1, None, 1)],
    }


def _make_edge_case_lines(
    rng: random.Random, num_invoices: int, start: datetime, num_days: int
) -> list[tuple]:
    lines = []
    for index in range(num_invoices):
        invoice = rng.choices(
            [f"{start.year}-{index}", None, "nan", ""], [30, 2, 1, 1]
        )[0]
        invoice_date = rng.choices(
            [start + timedelta(minutes=rng.randrange(num_days * 1440)), None], [12, 1]
        )[0]
        customer = rng.choices([7, rng.randrange(1, 45), None], [6, 11, 1])[0]
        country = rng.choice(
            ["France", "France", "france", "", " Spain", "Öland", None]
        )
        for _ in range(rng.randint(1, 9)):
            code = rng.choice([None, *(f"S{code}" for code in range(12))])
            quantity = rng.choices(
                [rng.randint(1, 9), -rng.randint(1, 9), 0, None, 10**14],
                [40, 5, 1, 1, 1],
            )[0]
            price = rng.choices(
                [1.25, 2.00005, 2.5, 4.0, 0.0, -1.5, None, NAN, INFINITY, 1e14],
                [9] * 4 + [1] * 6,
            )[0]
            lines.append(
                (
                    invoice,
                    code,
                    rng.choice(EDGE_CASE_DESCRIPTIONS),
                    quantity,
                    invoice_date,
                    price,
                    customer,
                    country,
                )
            )
    return lines


def _make_edge_case_text_rows(rng: random.Random) -> list[tuple]:
    numbers = [
        "12",
        "12.0",
        " 12 ",
        "12e0",
        "-2.14285",
        "+.5",
        "5.",
        "0",
        "2,55",
        "3 pcs",
        "NaN",
        "inf",
        "1e14",
        "",
        None,
    ]
    dates = [
        "2023-01-05 09:30:00",
        " 2023-01-05T09:30:00 ",
        "1/5/2023 9:30",
        "2023-01-05",
        "2023-02-30",
        "soon",
        "",
        None,
    ]
    customers = ["9821", "9821.0", " 9821", "009821.7", "WEB-9821", "NaN", "", None]
    column_choices = [
        ["1", None],
        ["A"],
        ["Unknown Description", None],
        numbers,
        dates,
        numbers,
        customers,
        [None],
        ["gift", None],
    ]
    rows = [
        tuple(rng.choice(choices) for choices in column_choices) for _ in range(300)
    ]
    return rows + [
        (*row[:4], rng.choice(dates), row[5], rng.choice(customers), *row[7:])
        for row in rows
    ]
