"""Settings for the feature encoders, clustering and end-to-end pipeline runs."""

from dataclasses import dataclass

# Default bin edges. Bins are half-open: the lower edge is inclusive and the upper edge is exclusive.
YEAR_EDGES = (0, 1980, 1990, 2000, 2010, 2020, 2030)
MOVIE_MINUTE_EDGES = (0, 60, 80, 100, 120, 150, 10000)
TV_SEASON_EDGES = (0, 1, 2, 3, 5, 10, 100)
CAST_SIZE_EDGES = (0, 1, 3, 6, 10, 20, 10000)

# Default vocabulary size of each list column.
VOCABULARY_SIZES = {"genres": 30, "countries": 25, "cast_list": 200}

DEFAULT_CLUSTERS = 12
DEFAULT_NEIGHBORS = 10
DEFAULT_SEED = 42

# "agglom" is an alias for Ward's method.
CLUSTER_METHODS = ("kmeans", "ward", "agglom")


@dataclass(frozen=True)
class CoreSettings:
    """Vocabulary sizes and bins for the core features. Bin edges are deduplicated and sorted in ascending order."""

    top_genres: int = VOCABULARY_SIZES["genres"]
    top_countries: int = VOCABULARY_SIZES["countries"]
    year_bins: tuple[int, ...] = YEAR_EDGES
    movie_mins_bins: tuple[int, ...] = MOVIE_MINUTE_EDGES
    tv_seasons_bins: tuple[int, ...] = TV_SEASON_EDGES
    include_n_cast: bool = True

    def __post_init__(self) -> None:
        for name in ("year_bins", "movie_mins_bins", "tv_seasons_bins"):
            object.__setattr__(
                self, name, tuple(sorted(set(getattr(self, name)) - {None}))
            )


@dataclass(frozen=True)
class CastSettings:
    """Vocabulary size for the cast features, and whether to include cast size as a feature."""

    top_actors: int = VOCABULARY_SIZES["cast_list"]
    include_n_cast: bool = True


@dataclass(frozen=True)
class ClusterSettings:
    """Clustering parameters. With ``use_cosine``, vectors are L2-normalized before distances are computed."""

    method: str = "kmeans"
    k: int = DEFAULT_CLUSTERS
    random_state: int = DEFAULT_SEED
    use_cosine: bool = True

    def __post_init__(self) -> None:
        if self.method not in CLUSTER_METHODS:
            raise ValueError(
                f"unknown clustering method {self.method!r}; choose from {', '.join(CLUSTER_METHODS)}"
            )
        if self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")


@dataclass(frozen=True)
class RunSettings:
    """Parameters for an end-to-end pipeline run, from exports to cluster profiles."""

    k: int = DEFAULT_CLUSTERS
    use_cosine: bool = True
    top_genres: int = VOCABULARY_SIZES["genres"]
    top_countries: int = VOCABULARY_SIZES["countries"]
    top_actors: int = VOCABULARY_SIZES["cast_list"]
    build_cast: bool = False
    random_state: int = DEFAULT_SEED

    @property
    def core(self) -> CoreSettings:
        return CoreSettings(self.top_genres, self.top_countries)

    @property
    def cast(self) -> CastSettings:
        return CastSettings(self.top_actors)

    @property
    def clustering(self) -> ClusterSettings:
        return ClusterSettings("kmeans", self.k, self.random_state, self.use_cosine)
