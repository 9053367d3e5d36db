"""Build shuffled copies of the smallest input tables with synthetic edge-case rows added."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa

from foresift.sources.tables import COMPONENTS, SCHEMAS
from tests.support import NAN, stored, make_input_table, write_tables

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
FIRST_ID = 10_000_000

EDGE_CASE_MOVIES = [
    ("Twin (2001)", "Farce|Ghost"),
    ("twin (2011)", "Farce|Ghost"),
    (" Two Years (1984) (1999)\t", "Farce||Farce"),
    ("100% _wild_ (card)", "(no genres listed)"),
    ("İstanbul ΟΔΟΣ (1995)", "ghost"),
    ("(2005)", None),
    (None, ""),
]
EDGE_CASE_TAGS = [
    " Dark ",
    "dark",
    "",
    None,
    "the of",
    "a\nb dark sets",
    "CAFÉ",
    "café noir",
    "x y z",
]
EDGE_CASE_QUERIES = [
    "TWIN",
    " twin ",
    "",
    " ",
    None,
    "%",
    "_",
    "0% _w",
    "İSTANBUL ΟΔΟΣ",
    "Two Years",
    "twinx",
    "n",
]


def _make_payment(**overrides) -> dict:
    return {
        "elapsed_s": 100.0,
        "amount": 10.0,
        **dict.fromkeys(COMPONENTS, 0.5),
        **overrides,
    }


def _make_edge_case_rows(grid_width: int) -> dict[str, list[dict]]:
    movie_ids = range(FIRST_ID, FIRST_ID + len(EDGE_CASE_MOVIES))
    payments = [
        _make_payment(amount=NAN),
        _make_payment(amount=None, v3=NAN, v14=None),
        _make_payment(amount=-1.0, elapsed_s=-5400.0),
        _make_payment(amount=-0.0, elapsed_s=-86400.0),
        _make_payment(amount=0.0, elapsed_s=NAN),
        _make_payment(amount=1e7, elapsed_s=None),
    ]
    ratings = [
        (user_id, movie_id, 0.5 + (user_id + movie_id) % 9 / 2, 1_600_000_000)
        for movie_id in movie_ids
        for user_id in range(50)
    ]
    ratings += [
        (-1, 7, None, 1),
        (-1, 7, 4.0, 2),
        (-2, 7, NAN, 1),
        (-3, 7, 3.0, None),
        (None, 7, 3.0, 1),
    ]
    ratings += [
        (-4, None, 3.0, 1),
        (-5, 8, 0.0, -86400),
        (-6, 8, 2.0, 5),
        (-6, 8, 5.0, 1),
        (-7, 9, 7.5, 1),
    ]
    requests = [{"title_query": query, "user_id": 3} for query in EDGE_CASE_QUERIES]
    requests += [
        {"title_query": "twin", "n_recs": 0},
        {"title_query": "twin", "n_recs": -3},
        {"title_query": "twin", "n_recs": 2**31 - 1, "year_from": 0, "user_id": 4},
        {
            "title_query": "twin",
            "content_weight": NAN,
            "collab_weight": 0.5,
            "user_id": -99,
        },
        {"title_query": "twin", "content_weight": 0.7, "user_id": 5},
        {"title_query": "twin", "genre": "ghost"},
        {"title_query": "twin", "genre": "", "year_from": 1900},
        {"title_query": "twin", "year_from": 2020, "year_to": 1980},
    ]
    house = {"size_sqft": 900.0, "bedrooms": 2.0, "age_years": 5.0, "price": 2e5}
    subscriber = {
        "tenure": 3.0,
        "monthly_charges": 80.0,
        "support_calls": 1.0,
        "contract_len": 1.0,
        "churn": 1,
    }
    zero_padding = [0.0] * (grid_width - 1)
    return {
        "card_transactions": [
            {**row, "is_fraud": label} for row in payments for label in (0, 1, 2, None)
        ],
        "incoming_transactions": [{**row, "sent_at": NOON} for row in [*payments, {}]],
        "movies": [
            *(
                {"movie_id": movie_id, "title": title, "genres": genres}
                for movie_id, (title, genres) in zip(movie_ids, EDGE_CASE_MOVIES)
            ),
            {"movie_id": FIRST_ID, "title": "A later copy (1950)", "genres": "Caper"},
        ],
        "ratings": [
            dict(zip(("user_id", "movie_id", "rating", "rated_at"), row))
            for row in ratings
        ],
        "movie_tags": [
            *(
                {"movie_id": movie_id, "tag": tag}
                for movie_id in [*movie_ids[:3], None]
                for tag in EDGE_CASE_TAGS
            ),
            {"movie_id": movie_ids[3], "tag": None},
        ],
        "rec_requests": [{**row, "requested_at": NOON} for row in requests],
        "rating_grid": [
            {"rating_list": [rating, *zero_padding]}
            for rating in (0.0, -2.0, 3.0, 3.0, 4.5)
        ],
        "houses": [
            {**house, **overrides}
            for overrides in (
                {"price": NAN},
                {"bedrooms": None},
                {"size_sqft": 1e6},
                {},
            )
        ],
        "subscribers": [
            {**subscriber, **overrides}
            for overrides in ({"churn": 2}, {"tenure": NAN}, {"tenure": 1e3}, {})
        ],
    }


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    tables = {
        name: make_input_table(name, stored(source_dir, name).to_pylist())
        for name in SCHEMAS
    }
    for name, rows in _make_edge_case_rows(
        len(tables["rating_grid"]["rating_list"][0])
    ).items():
        key_column = tables[name].column_names[0]
        edge_cases = make_input_table(
            name,
            [{**row, key_column: FIRST_ID + 70_001 * i} for i, row in enumerate(rows)],
        )
        duplicates = edge_cases.slice(0, 2 if name == "incoming_transactions" else 0)
        combined = pa.concat_tables([tables[name], edge_cases, duplicates])
        tables[name] = combined.take(
            np.random.default_rng(0).permutation(combined.num_rows)
        )
    return write_tables(output_dir, **tables)
