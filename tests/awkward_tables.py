"""Generate a complete set of small, deliberately dirty synthetic input tables.

They contain nulls, duplicates, ties, titles with no features, and skewed keys that make up a third of their table.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelkin.functions.set_metrics import SET_METRICS
from reelkin.operators.catalog import RAW_COLUMN_MAPPING
from reelkin.queries.inputs_sql import parse_listings_sql
from tests.compare import run_sql

PLATFORMS = [
    "Hot",
    "Hot",
    "Hot",
    "hot",
    "Zhö+ Play",
    "a/b 100%",
    " padded ",
    "Unlisted",
]
TITLES = [
    "",
    " ",
    "nan",
    "NA",
    "1e5",
    'say "hi", ok',
    "a|b",
    "two\r\nlines\n",
    "back\\",
    "é",
    "e\u0301",
    "#🎬",
    None,
]
TYPES = [
    "Movie",
    "Movie",
    "Movie",
    "TV Show",
    "TV Show",
    "movie",
    "MOVIE",
    "Movie ",
    "TV Movie",
    "a.b`c",
    "",
    None,
]
YEARS = [
    "2019",
    "2019.0",
    " +02019\xa0",
    "1985",
    "2024",
    "2019.5",
    "2019d",
    "２０１９",
    "-1",
    "0",
    "",
    "9" * 20,
    None,
]
DURATIONS = [
    "90 min",
    "45MINS",
    "130\xa0minutes",
    "1 Season",
    " 3 seasons\t",
    "1h",
    "-5 min",
    "9" * 20 + " min",
    None,
]
GENRES = [
    "Other",
    "Drama",
    "drama",
    "it's",
    "${x}",
    "～",
    "😀",
    "\u200b",
    *(f"G{i}" for i in range(30)),
]
COUNTRIES = ["Other", *(f"Land {i}" for i in range(30))]
ACTORS = ["Ph.D.", "7", *(f"Actor {i}" for i in range(400))]
START = datetime(2025, 3, 1, 22)


def write_input_tables(folder: Path, n_listings: int = 450, seed: int = 7) -> None:
    rng = random.Random(seed)

    def write_table(name: str, rows: list[dict], **column_types: pa.DataType) -> None:
        rng.shuffle(rows)
        columns = {
            column: pa.array([row[column] for row in rows], column_types.get(column))
            for column in rows[0]
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")

    listings = _generate_listings(rng, n_listings)
    write_table(
        "title_exports",
        [{"row_id": 3 * i - 50, **row, "extra": "x"} for i, row in enumerate(listings)],
    )
    title_ids = sorted(
        set(
            run_sql(parse_listings_sql("title_exports"), str(folder))[
                "title_id"
            ].to_pylist()
        )
    )
    write_table("title_updates", _generate_updates(rng, listings))
    write_table("title_labels", _generate_labels(rng, title_ids), cluster=pa.int32())
    write_table("search_requests", _generate_requests(rng, title_ids), k=pa.int32())
    write_table(
        "export_files",
        [_generate_export(rng, file_id, listings) for file_id in range(-2, 22)],
    )
    ranks = {
        "Hot": 2,
        "hot": 2,
        "Zhö+ Play": -1,
        "a/b 100%": 5,
        " padded ": 4,
        "Silent": 3,
    }
    write_table(
        "platforms",
        [{"platform": name, "source_rank": ranks[name]} for name in ranks],
        source_rank=pa.int32(),
    )
    pinned = {
        "genres": GENRES[::2],
        "countries": COUNTRIES[1::3],
        "cast_list": ACTORS[::3],
        "moods": GENRES,
    }
    write_table(
        "pinned_tokens",
        [
            {"list_name": name, "token": token}
            for name in pinned
            for token in pinned[name]
        ],
    )
    write_table("run_configs", _generate_configurations())
    write_table(
        "embeddings",
        _generate_embeddings(rng),
        embedding=pa.list_(pa.float32()),
        label=pa.int32(),
    )


def _generate_list_cell(
    rng: random.Random, tokens: list[str], typical_max: int
) -> str | None:
    length = rng.choice(
        [len(tokens) // 2, *range(typical_max + 1)]
        if rng.random() < 0.2
        else range(typical_max + 1)
    )
    sampled = rng.choices(
        tokens, [1 / (rank + 2) for rank in range(len(tokens))], k=length
    )
    return (
        rng.choice([", ", ",", " , ", ",,\n"]).join(sampled)
        if sampled
        else rng.choice([None, "", " , "])
    )


def _generate_listings(rng: random.Random, n: int) -> list[dict]:
    rows = [
        {
            "platform": rng.choice(PLATFORMS),
            "title": (
                rng.choice(TITLES)
                if rng.random() < 0.4
                else f"Work {rng.randrange(30)}"
            ),
            "type": rng.choice(TYPES),
            "release_year": rng.choice(YEARS),
            "duration": rng.choice(DURATIONS),
            "listed_in": _generate_list_cell(rng, GENRES, 3),
            "country": _generate_list_cell(rng, COUNTRIES, 2),
            "cast_txt": _generate_list_cell(rng, ACTORS, 4),
        }
        for _ in range(n)
    ]
    for row in rows[: n // 3]:
        row.update(platform="Hot", title="Untitled", type="Movie", release_year="2020")
    for i, row in enumerate(rows[n // 3 : 5 * n // 9]):
        row.update(
            rows[0],
            title=f"Clip {i}",
            listed_in="Drama, G1",
            country="Land 1",
            cast_txt=None,
        )
    for i, row in enumerate(rows[-9:-3]):
        row.update(
            rows[0],
            title=f"Epic {i}",
            listed_in=",".join(GENRES[: 15 + 2 * i]),
            country=None,
        )
    for row in rows[-3:]:
        row.update(
            type=None,
            release_year="-1",
            listed_in=None,
            country=None,
            cast_txt="7," * 10_000,
        )
    rng.shuffle(rows)
    return rows


def _generate_updates(rng: random.Random, listings: list[dict]) -> list[dict]:
    new_listings = [
        row | {"type": rng.choice([row["type"], "tv podcast"])}
        for row in _generate_listings(rng, 40)
    ]
    rows = [
        {
            "update_id": update_id,
            "changed_at": rng.choice([None, START + timedelta(hours=rng.randrange(4))]),
            "arrived_at": START + timedelta(hours=rng.randrange(60)),
            "removed": rng.choice([True, False, False, None]),
            **rng.choice(rng.choice([listings, new_listings])),
            **rng.choice(
                [{}, {"listed_in": _generate_list_cell(rng, ["Brand New", *GENRES], 3)}]
            ),
        }
        for update_id in range(150)
    ]
    return rows + rows[:10] + rows[10:11] * 80


def _generate_labels(rng: random.Random, title_ids: list[str]) -> list[dict]:
    labelled_ids = [
        *rng.choices(title_ids[1:], k=2 * len(title_ids)),
        *title_ids[1:2] * len(title_ids),
        "unknown",
        title_ids[2].upper() + " ",
    ]
    rows = [
        {"title_id": title_id, "cluster": rng.choice([None, -3, 0, 0, 1, 4, 7])}
        for title_id in labelled_ids
    ]
    return [*rows, {"title_id": title_ids[0], "cluster": 99}]


def _generate_requests(rng: random.Random, title_ids: list[str]) -> list[dict]:
    rows = [
        {
            "request_id": request_id,
            "requested_at": START + timedelta(hours=rng.randrange(60)),
            "title_id": title_id,
            "k": rng.choice([None, None, 0, -1, 1, 3, 25, 2**31 - 1]),
            "metric": rng.choice(
                rng.choice([[None, "cosine"], ["Cosine", *SET_METRICS]])
            ),
            "include_self": rng.choice([None, True, False]),
        }
        for request_id, title_id in enumerate(
            [
                *title_ids,
                *title_ids[:1] * (len(title_ids) // 2),
                None,
                "unknown",
                title_ids[3] + " ",
            ]
        )
    ]
    return rows + rows[:20]


def _generate_export(rng: random.Random, file_id: int, listings: list[dict]) -> dict:
    header = rng.sample([*RAW_COLUMN_MAPPING, "notes"], 8) + ["title"] * (
        file_id % 5 == 0
    )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    buffer.write(rng.choice(["", "\ufeff", "\n \t\r\n"]))
    writer.writerow(
        [
            name.title() if file_id == 3 and name.startswith("c") else name
            for name in header
        ]
    )
    for row in rng.sample(listings, 0 if file_id == 4 else 15):
        fields = [row.get(RAW_COLUMN_MAPPING.get(name), "N/A") for name in header]
        writer.writerow(rng.choice([fields] * 8 + [fields[:5], [*fields, ""]]))
        buffer.write(rng.choice(["", "", "", "  \n"]))
    content = {0: None, 1: "", 2: "\ufeff \n"}.get(
        file_id, buffer.getvalue().removesuffix("\r\n")
    )
    return {
        "file_id": file_id,
        "platform": PLATFORMS[file_id % len(PLATFORMS)],
        "content": content,
    }


def _generate_configurations() -> list[dict]:
    columns = "config_id k use_cosine random_state top_genres top_countries top_actors build_cast include_n_cast".split()
    columns += ["year_bins", "movie_mins_bins", "tv_seasons_bins"]
    rows = [
        (
            1,
            5,
            True,
            -42,
            3,
            2**31 - 1,
            5,
            True,
            True,
            [2020, None, 1990, 2020, -5],
            [1, 100],
            [0, 2, 9],
        ),
        (2, 4, False, 1, 8, 4, 0, False, False, [1900, 2100], [7], []),
        (3, 0, True, 1, -1, 0, -2, True, False, [], [None], []),
        (4, 10**6, True, 1, 1, 1, 1, False, True, [0, 1], [0, 1], [0, 1]),
    ]
    return [dict(zip(columns, row)) for row in rows]


def _generate_embeddings(rng: random.Random) -> list[dict]:
    vectors = [[float(rng.randint(-2, 2)) for _ in range(4)] for _ in range(40)]
    vectors += [[rng.gauss(0, 3) for _ in range(4)] for _ in range(40)] + [
        [1.0, 2.0, 0.0, -1.0]
    ] * 45
    vectors += [
        [0.0] * 4,
        [-0.0] * 4,
        None,
        [],
        [1.0],
        [1.0, None, 1.0, 1.0],
        [float("nan")] * 4,
        [float("-inf")] * 4,
    ]
    return [
        {
            "vec_id": 7 * i % 137 - 20,
            "embedding": vector,
            "label": rng.choice([None, 0, 1, 2]) if i else 9,
        }
        for i, vector in enumerate(vectors)
    ]
