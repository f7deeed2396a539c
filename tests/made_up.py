"""Small synthetic input tables for tests. All rows, including corrupted ones, are generated."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyfit.sources.tables import SALE_FIELDS, TABLE_SCHEMAS

LARGE_ID_BASE = 2**53 + 1
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_EDGE_CASE_TITLES = [
    None,
    "",
    "Up",
    "1984)",
    "Blank (1990) ",
    "Wide (１９９０)",
    "Soon (2031)",
    "🎬 1975🎬",
]
_EDGE_CASE_GENRES = [
    None,
    "",
    "(unlisted)",
    "Heist|Heist",
    "Heist|",
    "heist| Heist",
    "Ωmega|🎭",
    "|",
]
_EDGE_CASE_NUMBERS = [
    "",
    "NA",
    "NaN",
    " 2 ",
    "3,5",
    "5.5",
    "1.6e3",
    "-0.5",
    "1e400",
    "0x1F",
    "7d",
    "\t4",
]
_EDGE_CASE_PRICES = [
    None,
    "",
    "$506k",
    " $385,250 ",
    "5.7775e+05",
    "$10",
    "Infinity",
    "$206,250.25",
    "$506k",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2021-01-05",
    "20210230T000000",
    "20221301",
    "2022010",
    "20240229 noon",
]


def write_table(path: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table_name].items()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path, row_group_size=150)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> Path:
    """Write all input tables as Parquet. Tables missing from `tables` are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return output_dir


def generate_edge_case_tables() -> dict[str, list]:
    """Generate tables with hot keys, duplicates, large IDs, nulls, NaN, inf and malformed text."""
    rng = random.Random(7)
    movies = [_generate_movie(rng, i) for i in range(150)]
    ratings = [[LARGE_ID_BASE + i, *_generate_rating(rng)] for i in range(1_500)]
    # User 17 (the hot key) also rates all but three of the movies, and user 18 rates all of them.
    ratings += [[i, 17, LARGE_ID_BASE + i, 3.5, 1_500_000_000] for i in range(3, 160)]
    ratings += [[1_000 + i, 18, LARGE_ID_BASE + i, 2.0, 0] for i in range(160)]
    sales = [_generate_sale(rng) for _ in range(420)]
    return {
        "movies": [*movies, [5, "Never rated", "Heist"]],
        "ratings": ratings,
        "rating_feed": _generate_feed_rows(rng),
        "houses": [
            [LARGE_ID_BASE + i, *sale]
            for i, sale in enumerate(sales + [sales[1]] * 200)
        ],
        "rating_lines": _lines(_generate_rating_lines(rng)),
        "movie_lines": [
            [i, line] for i, line in enumerate(_generate_movie_lines(rng, movies))
        ],
        "house_lines": _lines(_generate_sale_lines(rng)),
    }


def generate_single_row_tables() -> dict[str, list]:
    """Generate one valid row per table to cover the zero-variance case."""
    sale = _generate_sale(random.Random(1), dirt=0)
    return {
        "movies": [[1, "Alone (2000)", "Heist"]],
        "ratings": [[1, 1, 1, 3.3, 0]],
        "rating_feed": [[2, 1, 1, 4.0, 0, datetime(2023, 7, 1, tzinfo=UTC)]],
        "houses": [[1, *sale]],
        "rating_lines": _lines(["1::1::3.3::0"]),
        "movie_lines": [[1, "1::Alone (2000)::Heist"]],
        "house_lines": _lines([_format_csv_line(sale)]),
    }


def _generate_movie(rng: random.Random, index: int) -> list:
    title = f"Film {index} ({rng.randint(1990, 2015)})"
    genres = "|".join(
        rng.sample(["Heist", "Nature", "Satire", "Sports"], rng.randint(1, 3))
    )
    title_overrides = dict(enumerate(_EDGE_CASE_TITLES, 4))
    genre_overrides = dict(enumerate(_EDGE_CASE_GENRES, 9))
    return [
        LARGE_ID_BASE + index,
        title_overrides.get(index, title),
        genre_overrides.get(index, genres),
    ]


def _generate_rating(rng: random.Random, n_users: int = 200) -> list:
    user_id = (
        17 if rng.random() < 0.35 else LARGE_ID_BASE + int(n_users * rng.random() ** 3)
    )
    movie_index = 0 if rng.random() < 0.35 else rng.randrange(160)
    rating = (
        min(max(round(6 + movie_index % 5 - user_id % 3 + rng.gauss(0, 1.5)), 1), 10)
        / 2
    )
    row = [
        user_id,
        LARGE_ID_BASE + movie_index,
        rating,
        rng.randint(1_500_000_000, 1_600_000_000),
    ]
    if rng.random() < 0.04:
        row[2] = rng.choice([math.nan, math.inf, -math.inf, -1.0, 8.0])
    if rng.random() < 0.04:
        row[3] = rng.choice([0, -1, -(2**31), 2**31 - 1, 1_577_854_799, 1_577_854_800])
    return [None if rng.random() < 0.02 else value for value in row]


def _generate_feed_rows(rng: random.Random) -> list:
    start = datetime(2023, 7, 1, tzinfo=UTC)
    rows = [
        [
            LARGE_ID_BASE + 1_470 + i,
            *_generate_rating(rng, 260),
            start + timedelta(minutes=37 * i),
        ]
        for i in range(300)
    ]
    rows.append([LARGE_ID_BASE + 9_000, 17, 5, 4.0, 0, start])
    return rows + rng.sample(rows, 30) + [rows[40]] * 150


def _generate_sale(rng: random.Random, dirt: float = 1) -> list:
    sqft_above = rng.randrange(600, 4_000, 10)
    sqft_basement = rng.choice([0, 0, 300, 650, 900])
    zipcode = rng.choice([9_801, 42_803, 42_803, 42_810, 42_822, 100_001])
    zipcode = rng.randint(50_000, 50_020) if rng.random() < 0.03 else zipcode
    grade = rng.randint(4, 11)
    lat = round(33 + rng.random(), 4)
    price = (sqft_above + sqft_basement) * (40 + grade**2 * 2) * (
        1 + zipcode % 7 / 10
    ) + 1e5 * (lat > 33.6)
    sale = {
        "house_id": LARGE_ID_BASE + rng.randrange(400),
        "sale_date": f"{rng.randint(2021, 2023)}{rng.choice([2, 3, 7, 11]):02}"
        f"{rng.randint(1, 28):02}T000000",
        "price": f"${round(price * rng.lognormvariate(0, 0.15)):,}",
        "bedrooms": rng.randint(1, 6),
        "bathrooms": rng.randint(3, 14) / 4,
        "sqft_living": sqft_above + sqft_basement,
        "sqft_lot": round(rng.lognormvariate(9, 0.6)),
        "floors": rng.choice([1.0, 1.5, 2.0]),
        "waterfront": int(rng.random() < 0.1),
        "view_score": rng.randint(0, 4),
        "condition_score": rng.randint(1, 5),
        "grade": grade,
        "sqft_above": sqft_above,
        "sqft_basement": sqft_basement,
        "yr_built": rng.randint(1900, 1990),
        "yr_renovated": rng.choice([0, 0, 0, rng.randint(1991, 2020)]),
        "zipcode": zipcode,
        "lat": lat,
        "lon": round(-41 - rng.random(), 3),
        "sqft_living15": rng.randrange(900, 3_000, 10),
        "sqft_lot15": rng.randint(2_000, 20_000),
    }
    edge_cases = {
        "price": _EDGE_CASE_PRICES,
        "sale_date": _EDGE_CASE_DATES,
        "bathrooms": [math.nan],
        "lat": [math.inf],
    }
    for name, values in edge_cases.items():
        if rng.random() < 0.05 * dirt:
            sale[name] = rng.choice(values)
    return [None if rng.random() < 0.004 * dirt else sale[name] for name in SALE_FIELDS]


def _generate_rating_lines(rng: random.Random) -> list[str]:
    lines = [
        "",
        "::",
        "1;2;3;4",
        "1::2",
        "1::2::3::4::tablet",
        "1:::2::3",
        "1::2::3::1546316574000",
    ]
    for _ in range(900):
        fields = [
            "" if value is None else str(value) for value in _generate_rating(rng)
        ]
        if rng.random() < 0.1:
            fields[rng.randrange(4)] = rng.choice(_EDGE_CASE_NUMBERS)
        lines.append("::".join(fields))
    return lines + [f"17::{LARGE_ID_BASE}::4::1500000000"] * 400


def _generate_movie_lines(rng: random.Random, movies: Sequence[Sequence]) -> list[str]:
    lines = [
        "",
        "x::No id (1999)::Heist",
        f" {LARGE_ID_BASE + 1}.0 ::Two: parts:::Heist",
        "7::No genres (2001)",
    ]
    lines += [
        f'{LARGE_ID_BASE + 2}:: "Quoted", The (1950)::Nature::surplus',
        f"{LARGE_ID_BASE + 2}::Again (1951)::",
    ]
    revised_movies = [
        *movies[:60],
        *(_generate_movie(rng, i) for i in range(120, 155)),
        movies[30],
    ]
    return lines + [
        "::".join(str(value or "") for value in movie) for movie in revised_movies
    ]


def _generate_sale_lines(rng: random.Random) -> list[str]:
    lines = [
        ",".join(SALE_FIELDS),
        "",
        "   ",
        "#1,20230101",
        ",,,",
        '"house_id",x',
        "house_id2,x",
    ]
    lines += [
        '1,20230101,"sold ""as is"", no sum",studio,"NA",""," 7 ",1e10,2.9,-2.9',
        "9," * 40,
    ]
    for _ in range(330):
        sale = _generate_sale(rng)
        if rng.random() < 0.1:
            sale[rng.randrange(3, 21)] = rng.choice(_EDGE_CASE_NUMBERS)
        lines.append(_format_csv_line(sale))
    return lines + [lines[20]] * 150 + [lines[0]]


def _format_csv_line(values: Sequence) -> str:
    fields = ["NA" if value is None else str(value) for value in values]
    return ",".join(f'"{field}"' if "," in field else field for field in fields)


def _lines(lines: Sequence[str]) -> list:
    return [
        [LARGE_ID_BASE + i, f"file_{i // 200}", line] for i, line in enumerate(lines)
    ]
