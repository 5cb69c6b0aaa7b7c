"""Builders for small test tables. All titles, names and platforms are synthetic."""

import random
from contextlib import contextmanager

import numpy as np

from reelkin.functions.spaces import FlagSpace
from reelkin.operators.catalog import RAW_COLUMNS
from reelkin.operators.vectors import VectorTable, build_dense_vectors
from reelkin.sources.tables import create_local_df

LISTINGS_SCHEMA = "row_id bigint, platform string, " + ", ".join(
    f"{name} string" for name in RAW_COLUMNS
)

HEADER = "title,type,release_year,duration,listed_in,country,cast"

# Eight listings that deduplicate to seven titles: the third has the same key as the first.
SMALL_CATALOG = [
    ("A", "Alpha", "Movie", "2019", "90 min", "Drama, Comedy", "US", "Ann, Bob"),
    ("A", "Beta", "Movie", "2019.0", "80min", "Drama,,Comedy , Drama", "US", "Ann, Cy"),
    ("A", "Alpha", "Movie", "2019", "200 min", "Horror", "FR", "Zed"),
    ("A", "Gamma", "TV Show", "2020", "2 SEASONS", "Drama, Kids", "US, IN", None),
    ("B", "Alpha", "Movie", "2019", "1h 30m", "Comedy", "IN", "Ann, Bob, Ph.D."),
    ("B", "Delta", "TV Show", "unknown", "45 min", None, None, "Bob"),
    ("B", "Épsilon", "Movie", "2030", "10000 min", "Horror, Kids", "FR", "Ann"),
    ("B", "Zeta", "Special", "1980", "1 Season", "Drama", "US", None),
]
ALPHA = "c3f97f8218e3"
BETA = "cf066b296074"
GAMMA = "e616fb8beb26"
ALPHA_ON_B = "6a306ee045bb"
DELTA = "6619b201c593"
EPSILON = "4de46312789a"
ZETA = "9aa9727447d7"


def listings(spark, rows=SMALL_CATALOG):
    return create_local_df(
        spark,
        [(row_id, *row) for row_id, row in enumerate(rows, start=1)],
        LISTINGS_SCHEMA,
    )


def update(update_id, title, day, genres="Drama", removed=False):
    """Build an update row for a 2019 movie on platform A. ``changed_at`` is ``day`` of January, or null if ``None``."""
    changed_at = (
        None if day is None else np.datetime64(f"2025-01-{day:02d}", "us").item()
    )
    arrived_at = np.datetime64("2025-02-01", "us").item()
    return (
        update_id,
        "A",
        changed_at,
        arrived_at,
        removed,
        title,
        "Movie",
        "2019",
        "90 min",
        genres,
        "US",
        "Ann",
    )


def random_sets(n, seed, width=12, largest=6):
    """Generate random flag sets keyed by id. A third are duplicates, and the empty and full sets are included."""
    rng = random.Random(seed)
    names = [f"f{i:02d}" for i in range(width)]
    flag_sets = [
        sorted(rng.sample(names, rng.randint(1, largest)))
        for _ in range(n - n // 3 - 3)
    ]
    flag_sets += [flag_sets[0]] * (n // 3) + [[], [], names]
    return {f"{rng.getrandbits(48):012x}": flags for flags in flag_sets}


def make_flag_df(spark, flag_sets, **columns):
    """Build a vector table from flag sets, with extra integer columns passed as lists."""
    schema = ", ".join(
        [
            "title_id string",
            "vector array<string>",
            *(f"{name} int" for name in columns),
        ]
    )
    df = create_local_df(
        spark, zip(flag_sets, flag_sets.values(), *columns.values()), schema
    )
    return VectorTable(
        df,
        "title_id",
        FlagSpace(
            tuple(sorted({name for flags in flag_sets.values() for name in flags}))
        ),
    )


def make_dense_df(spark, matrix, **columns):
    """Build a vector table from the rows of a matrix, keyed by row index."""
    schema = ", ".join(
        [
            "vec_id bigint",
            "embedding array<double>",
            *(f"{name} int" for name in columns),
        ]
    )
    rows = zip(
        range(len(matrix)), np.asarray(matrix, float).tolist(), *columns.values()
    )
    return build_dense_vectors(
        create_local_df(spark, rows, schema), "vec_id", "embedding"
    )


def collect_as_dict(df, key_col, value_col):
    return {row[key_col]: row[value_col] for row in df.collect()}


@contextmanager
def temporary_spark_conf(spark, settings):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
