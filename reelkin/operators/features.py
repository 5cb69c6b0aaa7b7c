"""Encode titles as named binary features (flags).

Fitting and encoding are separate steps, so a saved encoder can also be applied to new titles.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions import flags
from reelkin.functions.literals import typed_literal
from reelkin.functions.spaces import FlagSpace
from reelkin.operators.catalog import LIST_COLUMNS
from reelkin.operators.skew import salted_join
from reelkin.operators.tokens import fit_vocabularies, unpivot_lists
from reelkin.operators.vectors import VectorTable
from reelkin.settings import CAST_SIZE_EDGES, CastSettings, CoreSettings
from reelkin.sources.scratch import materialize

Settings = CoreSettings | CastSettings

FEATURES_SCHEMA = "title_id string, features array<string>"

# Feature naming: list column prefixes, overflow (out-of-vocabulary) tokens, and the type and bin prefixes.
LIST_FEATURE_PREFIXES = {
    "genres": "Genre:",
    "countries": "Country:",
    "cast_list": "Actor:",
}
OVERFLOW_TOKENS = {"genres": "Other", "countries": "Other"}
TYPE_PREFIX = "Type_"
BIN_PREFIXES = {
    "release_year": "Year:",
    "duration_mins": "MovieMins:",
    "duration_seasons": "TVSeasons:",
    "n_cast": "NCast:",
}

# A pinned vocabulary up to this size is inlined in the encoding expression; a larger one is joined.
INLINE_PINNED_TOKENS = 10_000


class Encoder(ABC):
    """A fitted mapping from catalog rows to flags."""

    NAME: ClassVar[str]
    INPUT_COLUMNS: ClassVar[tuple[str, ...]]
    DEFAULT_SETTINGS: ClassVar[Settings]

    @classmethod
    def fit(
        cls,
        catalog: DataFrame,
        settings: Settings | None = None,
        order: str | None = None,
    ) -> Self:
        """Fit the vocabularies. Ties are broken by first occurrence, ordered by title id or by the ``order`` column."""
        return cls.fit_each(catalog, [settings or cls.DEFAULT_SETTINGS], order)[0]

    @classmethod
    @abstractmethod
    def fit_each(
        cls, catalog: DataFrame, settings: Sequence, order: str | None = None
    ) -> list[Self]:
        """Fit one encoder per entry in ``settings``.

        Tokens are counted only once, since a smaller vocabulary is a prefix of a larger one.
        """

    @classmethod
    @abstractmethod
    def from_metadata(cls, metadata: dict) -> Self:
        """Restore an encoder from the output of ``metadata()``."""

    @abstractmethod
    def metadata(self) -> dict:
        """Return the vocabularies and settings as a JSON-serialisable dict."""

    @property
    @abstractmethod
    def vocabularies(self) -> dict[str, tuple[str, ...]]:
        """The tokens of each encoded list column, most frequent first."""

    @property
    @abstractmethod
    def bins(self) -> dict[str, tuple[int, ...]]:
        """The bin edges of each encoded numeric column."""

    @abstractmethod
    def features(self) -> Column:
        """Return an expression for a catalog row's active feature names, in code point order."""

    @property
    def feature_names(self) -> tuple[str, ...]:
        """All feature names in code point order, including features that no title has."""
        return tuple(sorted(self.block_order))

    @property
    def block_order(self) -> tuple[str, ...]:
        """All feature names by block: each list's ranked tokens and overflow token, then categories, then bins."""
        names = []
        for name, tokens in self.vocabularies.items():
            overflow = [OVERFLOW_TOKENS[name]] if name in OVERFLOW_TOKENS else []
            names += [
                LIST_FEATURE_PREFIXES[name] + token for token in (*tokens, *overflow)
            ]
        names += self.category_names
        for column, edges in self.bins.items():
            names += flags.get_bin_names(edges, BIN_PREFIXES[column])
        return tuple(dict.fromkeys(names))

    @property
    def category_names(self) -> list[str]:
        """The one-hot feature names of single-valued categorical columns."""
        return []

    @property
    def vocabulary_ranks(self) -> dict[str, int]:
        """A mapping from each vocabulary feature name to its token's 1-based rank."""
        return {
            LIST_FEATURE_PREFIXES[name] + token: rank
            for name, tokens in self.vocabularies.items()
            for rank, token in enumerate(tokens, start=1)
        }

    def encode(self, catalog: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Return ``title_id``, ``features`` and the ``keep`` columns.

        This is a single projection, so it also works on streaming DataFrames.
        """
        return catalog.select("title_id", self.features().alias("features"), *keep)

    def list_flags(self, column: str) -> Column:
        return flags.multi_hot(
            column,
            self.vocabularies[column],
            LIST_FEATURE_PREFIXES[column],
            OVERFLOW_TOKENS.get(column),
        )

    def bin_flag(self, column: str) -> Column:
        return flags.bin_flag(column, self.bins[column], BIN_PREFIXES[column])


@dataclass(frozen=True)
class CoreEncoder(Encoder):
    """Encoder for genres, countries, type, year, duration and cast size."""

    NAME = "X_core"
    FITTED_COLUMNS = ("type", "genres", "countries")
    INPUT_COLUMNS = ("title_id", *FITTED_COLUMNS, *BIN_PREFIXES)
    DEFAULT_SETTINGS = CoreSettings()

    genres: tuple[str, ...]
    countries: tuple[str, ...]
    types: tuple[str, ...]
    settings: CoreSettings

    @classmethod
    def fit_each(
        cls,
        catalog: DataFrame,
        settings: Sequence[CoreSettings],
        order: str | None = None,
    ) -> list[Self]:
        vocab_sizes = {
            "genres": max((config.top_genres for config in settings), default=0),
            "countries": max((config.top_countries for config in settings), default=0),
            "types": None,
        }
        vocabs = fit_vocabularies(
            catalog.withColumn("types", F.array_compact(F.array("type"))),
            vocab_sizes,
            order,
        )
        genres = tuple(vocabs["genres"])
        countries = tuple(vocabs["countries"])
        types = tuple(sorted(vocabs["types"]))
        return [
            cls(
                genres[: max(config.top_genres, 0)],
                countries[: max(config.top_countries, 0)],
                types,
                config,
            )
            for config in settings
        ]

    @classmethod
    def from_metadata(cls, metadata: dict) -> Self:
        genres, countries, types = (
            tuple(metadata[field]) for field in ("top_genres", "top_countries", "types")
        )
        return cls(genres, countries, types, CoreSettings(**metadata["config"]))

    def metadata(self) -> dict:
        return {
            "top_genres": self.genres,
            "top_countries": self.countries,
            "types": self.types,
            "config": asdict(self.settings),
        }

    @property
    def vocabularies(self) -> dict[str, tuple[str, ...]]:
        return {"genres": self.genres, "countries": self.countries}

    @property
    def bins(self) -> dict[str, tuple[int, ...]]:
        return {
            "release_year": self.settings.year_bins,
            "duration_mins": self.settings.movie_mins_bins,
            "duration_seasons": self.settings.tv_seasons_bins,
            "n_cast": CAST_SIZE_EDGES if self.settings.include_n_cast else (),
        }

    @property
    def category_names(self) -> list[str]:
        return [TYPE_PREFIX + title_type for title_type in self.types]

    def type_flag(self) -> Column:
        """Return the one-hot type flag, or null if the type is missing or was not seen during fitting."""
        return flags.one_hot("type", self.types, TYPE_PREFIX)

    def has_unseen_type(self) -> Column:
        return F.col("type").isNotNull() & self.type_flag().isNull()

    def duration_flag(self) -> Column:
        """Return the duration bin: minutes for movies, seasons for television, and null for other types."""
        return F.when(flags.is_movie("type"), self.bin_flag("duration_mins")).when(
            flags.is_television("type"), self.bin_flag("duration_seasons")
        )

    def features(self) -> Column:
        scalar_flags = F.array(
            self.type_flag(),
            self.bin_flag("release_year"),
            self.duration_flag(),
            self.bin_flag("n_cast"),
        )
        return flags.merge_flags(
            self.list_flags("genres"), self.list_flags("countries"), scalar_flags
        )


@dataclass(frozen=True)
class CastEncoder(Encoder):
    """Encoder for the most frequent actors and cast size."""

    NAME = "X_cast"
    INPUT_COLUMNS = ("title_id", "cast_list", "n_cast")
    DEFAULT_SETTINGS = CastSettings()

    actors: tuple[str, ...]
    settings: CastSettings

    @classmethod
    def fit_each(
        cls,
        catalog: DataFrame,
        settings: Sequence[CastSettings],
        order: str | None = None,
    ) -> list[Self]:
        vocab_size = max((config.top_actors for config in settings), default=0)
        actors = tuple(
            fit_vocabularies(catalog, {"cast_list": vocab_size}, order)["cast_list"]
        )
        return [cls(actors[: max(config.top_actors, 0)], config) for config in settings]

    @classmethod
    def from_metadata(cls, metadata: dict) -> Self:
        return cls(tuple(metadata["top_actors"]), CastSettings(**metadata["config"]))

    def metadata(self) -> dict:
        return {"top_actors": self.actors, "config": asdict(self.settings)}

    @property
    def vocabularies(self) -> dict[str, tuple[str, ...]]:
        return {"cast_list": self.actors}

    @property
    def bins(self) -> dict[str, tuple[int, ...]]:
        return {"n_cast": CAST_SIZE_EDGES if self.settings.include_n_cast else ()}

    def features(self) -> Column:
        return flags.merge_flags(
            self.list_flags("cast_list"), F.array(self.bin_flag("n_cast"))
        )


ENCODERS = {encoder.NAME: encoder for encoder in (CoreEncoder, CastEncoder)}


@dataclass(frozen=True)
class FeatureBundle:
    """A feature table and the encoder that produced it."""

    table: DataFrame
    encoder: Encoder

    @classmethod
    def build(
        cls,
        catalog: DataFrame,
        kind: type[Encoder] = CoreEncoder,
        settings: Settings | None = None,
        keep: tuple[str, ...] = (),
    ) -> "FeatureBundle":
        """Fit an encoder and encode the catalog. The catalog is read twice, so it should be materialized."""
        encoder = kind.fit(catalog, settings)
        return cls(encoder.encode(catalog, keep), encoder)

    def materialized(self) -> "FeatureBundle":
        """Return a copy with the feature table materialized, for jobs that read it several times."""
        return FeatureBundle(materialize(self.table), self.encoder)

    def vectors(self) -> VectorTable:
        """Return the features as binary vectors for clustering and search."""
        vectors_df = self.table.withColumnRenamed("features", "vector")
        return VectorTable(
            vectors_df, "title_id", FlagSpace(self.encoder.feature_names)
        )


def combine_feature_vectors(left: FeatureBundle, right: FeatureBundle) -> VectorTable:
    """Return the deduplicated union of two bundles' features for each title."""
    joined_df = left.table.join(
        right.table.selectExpr("title_id", "features AS more"), "title_id"
    )
    vectors_df = materialize(
        joined_df.select(
            "title_id", flags.merge_flags("features", "more").alias("vector")
        )
    )
    feature_names = sorted({*left.encoder.feature_names, *right.encoder.feature_names})
    return VectorTable(vectors_df, "title_id", FlagSpace(tuple(feature_names)))


def encode_with_pinned_vocabulary(
    catalog: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Encode the three list columns against a supplied vocabulary (list_name, token) of any size.

    Returns ``title_id``, ``features`` and ``n_unknown``, the number of out-of-vocabulary entries.
    """
    vocabulary = vocabulary.where(F.col("list_name").isin(*LIST_COLUMNS)).select(
        "list_name", "token"
    )
    vocab_rows = vocabulary.take(INLINE_PINNED_TOKENS + 1)
    if len(vocab_rows) > INLINE_PINNED_TOKENS:
        return _encode_by_join(catalog, vocabulary.distinct())
    tokens_by_column = {
        name: [token for list_name, token in vocab_rows if list_name == name]
        for name in LIST_COLUMNS
    }
    flag_arrays = (
        flags.multi_hot(
            name, tokens, LIST_FEATURE_PREFIXES[name], OVERFLOW_TOKENS.get(name)
        )
        for name, tokens in tokens_by_column.items()
    )
    n_unknown = sum(
        flags.count_unknown(name, tokens) for name, tokens in tokens_by_column.items()
    )
    return catalog.select(
        "title_id",
        flags.merge_flags(*flag_arrays).alias("features"),
        n_unknown.alias("n_unknown"),
    )


def _encode_by_join(catalog: DataFrame, vocabulary: DataFrame) -> DataFrame:
    lists_df = materialize(catalog.select("title_id", *LIST_COLUMNS))
    tokens_df = unpivot_lists(lists_df, keep=["title_id"]).selectExpr(
        "title_id", "list_name", "explode_outer(tokens) token"
    )
    joined_df = salted_join(
        tokens_df,
        vocabulary.withColumn("known", F.col("token")),
        ["list_name", "token"],
        "left",
    )
    prefix, overflow = (
        typed_literal(mapping, "map<string, string>")[F.col("list_name")]
        for mapping in (LIST_FEATURE_PREFIXES, OVERFLOW_TOKENS)
    )
    feature = F.when(
        F.col("token").isNotNull(), F.concat(prefix, F.coalesce("known", overflow))
    )
    return joined_df.groupBy("title_id").agg(
        F.sort_array(F.collect_set(feature)).alias("features"),
        F.expr("CAST(count(token) - count(known) AS INT) AS n_unknown"),
    )
