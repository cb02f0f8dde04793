"""Generate small synthetic test datasets with edge-case values in every column."""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starmill import schemas

_TEXTS = [
    None,
    "",
    " ",
    "Dull plot.",
    "A gripping read",
    'say "hi"',
    "a\tb",
    "a\nb",
    "a\r\nb\r",
    "\\",
    "📚 ü",
    "#1",
]
_PRODUCTS = [
    None,
    "000000001x",
    "1X",
    "000000001X ",
    "",
    "📚",
    "￮",
    *(f"00000000{n}" for n in range(10, 18)),
]

_TYPED_VALUES = {
    "marketplace": ["US", "US", "DE", "us", "USA", "US ", "US\n", None],
    "customer_id": [
        None,
        "",
        " c1",
        "C1",
        *["c1"] * 30,
        *(f"c{n}" for n in range(2, 60)),
    ],
    "product_id": [*_PRODUCTS, *["000000001X"] * 7],
    "product_parent": [*[None] * 150, "1X", "7", "7.0", "8", "9", ""],
    "product_title": [None, "x" * 39 + "📚📚", "￮", "📚" * 50],
    "product_category": ["Books", "Books", "books", None],
    "star_rating": [None, -1, 0, 6, 10, *[1, 2, 3, 4, 5, 5] * 4],
    "helpful_votes": [None, -3, 0, 0, 1, 7, 7, 6_000],
    "total_votes": [None, -1, 0, 7, 7, 2**31 - 1],
    "vine": ["Y", "N", "N", "?", "n", None],
    "verified_purchase": ["Y", "Y", "N", "true", None],
    "review_headline": _TEXTS,
    "review_body": _TEXTS,
}
_DATES = [
    *(
        None,
        "0001-01-01",
        "1970-01-01",
        "1989-12-31",
        "1990-01-01",
        "2024-01-01",
        "2024-01-02",
        "9999-12-31",
    ),
    *(
        f"{year}-{month:02d}-28"
        for year in (2021, 2022, 2023)
        for month in (1, 2, 3, 6, 11, 12)
    ),
]
_NUMBER_TEXTS = [
    None,
    "",
    " ",
    "4.7",
    " 3 ",
    "+4",
    ".5",
    "2.",
    "-0.9",
    "1e0",
    "1,204",
    "five",
    "５",
    "2147483648",
]
_DATE_TEXTS = [
    "",
    "2024-02-30",
    "2024-3-4",
    " 2024-03-04",
    "2024-03-04 10:00:00",
    "25/03/2024",
    "03/04/2024",
]
_TIMESTAMPS = [
    dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)
    for day, hour in ((1, 0), (1, 23), (2, 2), (9, 2))
]

_BATCH_SCHEMA = pa.schema(
    {"batch_id": pa.int64()}
    | dict.fromkeys(("review_id", "asin", "reviewerid"), pa.string())
    | {
        "star_rating": pa.int64(),
        "review_date": pa.string(),
        "votes": pa.list_(pa.int64()),
    }
    | dict.fromkeys(("review_headline", "review_body"), pa.string())
)
_EVOLVED_BATCH_SCHEMA = pa.schema(
    {"batch_id": pa.int64()}
    | dict.fromkeys(
        ("asin", "product_id", "reviewerid", "customer_id", "review_id", "review_date"),
        pa.string(),
    )
    | {"star_rating": pa.float64(), "verified": pa.bool_()}
    | {
        "edition": pa.struct({"binding": pa.string(), "pages": pa.int64()}),
        "review_body": pa.string(),
    }
)


def write_sample_tables(folder: Path, rows: int, seed: int = 0) -> str:
    """Write the six tables with about ``rows`` rows each, and return the folder's path."""
    rng = random.Random(seed)

    def generate_with_duplicates(row_factory) -> list[dict]:
        generated_rows = [row_factory(rng) for _ in range(rows)]
        return generated_rows + generated_rows[: rows // 20]

    tables = {
        "reviews": (
            to_arrow_schema(schemas.SILVER),
            generate_with_duplicates(_random_review),
        ),
        "bronze_reviews": (
            to_arrow_schema(schemas.BRONZE_LOADS),
            generate_with_duplicates(_random_load_row),
        ),
        "feed_batches": (_BATCH_SCHEMA, generate_with_duplicates(_random_batch_row)),
        "feed_batches_v2": (
            _EVOLVED_BATCH_SCHEMA,
            generate_with_duplicates(_random_evolved_batch_row),
        ),
        "tsv_lines": (
            to_arrow_schema(schemas.BRONZE_LINES),
            [_random_tsv_line(rng, n) for n in range(rows)],
        ),
        "feed_lines": (
            pa.schema({"line_no": pa.int64(), "line_text": pa.string()}),
            [
                {"line_no": 3 * n - 7, "line_text": _random_feed_line(rng)}
                for n in range(rows)
            ],
        ),
    }
    for name, (schema, records) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _random_review(rng: random.Random) -> dict:
    row = {name: rng.choice(values) for name, values in _TYPED_VALUES.items()}
    date = rng.choice(_DATES)
    if rng.random() < 0.15:
        row |= {
            "product_id": f"RARE{rng.randrange(90):06d}",
            "customer_id": f"rare{rng.randrange(90)}",
        }
    return row | {
        "review_id": rng.choice(
            ["R1", rng.choice(["r1", "R1 ", " ", ""]), *[f"R{rng.randrange(600)}"] * 4]
        ),
        "review_date": date and dt.date.fromisoformat(date),
        "ingestion_timestamp": rng.choice(_TIMESTAMPS),
    }


def _random_load_row(rng: random.Random) -> dict:
    row = {
        name: None if value is None else str(value)
        for name, value in _random_review(rng).items()
    }
    dirty_values = {name: _NUMBER_TEXTS for name in schemas.INTEGER_COLUMNS} | {
        "review_date": _DATE_TEXTS
    }
    row |= {
        name: rng.choice(values)
        for name, values in (dirty_values | {"review_id": [None]}).items()
        if rng.random() < 0.2
    }
    return row | {
        "load_id": rng.choice([-1, 2, 2, 10, 2**40]),
        "landed_at": rng.choice(_TIMESTAMPS[1:]),
    }


def _random_batch_row(rng: random.Random) -> dict:
    row = _random_load_row(rng)
    return row | {
        "batch_id": rng.choice([0, 1, 2, 3, 5, 90]),
        "asin": row["product_id"],
        "reviewerid": row["customer_id"],
        "star_rating": rng.choice([None, -1, 1, 5, 2**31]),
        "votes": rng.choice([None, [], [3], [None, 4], [1, 2, 3], [2**40, -1]]),
    }


def _random_evolved_batch_row(rng: random.Random) -> dict:
    return _random_batch_row(rng) | {
        "product_id": rng.choice(_PRODUCTS),
        "star_rating": rng.choice([None, -0.5, 2.5, 4.0, 3e9]),
        "verified": rng.choice([None, True, False]),
        "edition": rng.choice(
            [
                None,
                {"binding": None, "pages": None},
                {"binding": "paperback", "pages": 90},
            ]
        ),
    }


def _random_tsv_line(rng: random.Random, row_index: int) -> dict:
    row = _random_load_row(rng)
    fields = [row[name] or "" for name in schemas.REVIEW_COLUMNS]
    fields[12] = rng.choice(
        [
            "plain",
            "plain",
            '"a\tb"',
            '"open',
            '"say ""hi"" now"',
            '""',
            'in "the" middle',
        ]
    )
    text = "\t".join(
        fields[: rng.choice([3, 15, 15, 15, 15])] + rng.choice([[], [], ["extra"]])
    )
    text = rng.choice([*[text.replace("\n", " ").replace("\r", " ")] * 20, "", " \t "])
    file_index = row_index % 3
    line_no = row_index // 3 + 1
    header = "\t".join(schemas.REVIEW_COLUMNS)
    line = {"line_no": line_no, "line_text": header if line_no == 1 else text}
    return line | {
        "load_id": min(file_index, 1),
        "source_file": f"load/part {file_index}.tsv",
    }


def _random_feed_line(rng: random.Random) -> str:
    row = _random_evolved_batch_row(rng)
    record = row | {
        "reviewerID": row["reviewerid"],
        "photos": rng.choice([[], ["a.jpg"]]),
    }
    record = {
        key: record[key] for key in schemas.FEED_RECORD.names if rng.random() < 0.9
    }
    if rng.random() < 0.3:
        record[rng.choice(["asin", "star_rating", "verified", "edition", "ASIN"])] = (
            rng.choice([5, "5", True, [1], {}])
        )
    text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    edge_cases = [
        "",
        "  ",
        "{}",
        f" {text}\t",
        text[:-3],
        text + text,
        f"[{text}]",
        "7",
        "null",
        f"({record!r})",
        "log: up",
    ]
    return rng.choice(edge_cases) if rng.random() < 0.2 else text
