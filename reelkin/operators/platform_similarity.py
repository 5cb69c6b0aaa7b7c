"""Pairwise similarity between platforms based on their content mix."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.literals import typed_literal
from reelkin.functions.spaces import DenseSpace
from reelkin.operators.cluster_reports import count_features_by_group
from reelkin.operators.tiles import Tiling
from reelkin.sources.scratch import materialize_with_count

_PLATFORMS_PER_BLOCK = 1024


def compare_platforms(
    features_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute the cosine similarity between the feature distributions of each pair of platforms.

    ``features_df`` must have a ``platform`` column. Titles are first aggregated into one profile vector per platform,
    so only the profiles are compared pairwise.
    """
    profile_vector = F.transform(
        typed_literal(feature_names, "array<string>"),
        lambda name: F.nvl(F.col("counts")[name], F.lit(0)),
    )
    profiles_df, n_platforms = materialize_with_count(
        count_features_by_group(features_df, "platform").select(
            "platform", "size", profile_vector.alias("vector")
        )
    )
    tiling = Tiling.plan(
        features_df.sparkSession, [(n_platforms, n_platforms)], _PLATFORMS_PER_BLOCK
    )
    schema = "platform_a string, platform_b string, cosine_similarity double, n_a bigint, n_b bigint"
    return tiling.scan(
        profiles_df,
        profiles_df,
        partial(_compare_platform_blocks, DenseSpace(len(feature_names), unit=True)),
        schema,
    )


def _compare_platform_blocks(
    space: DenseSpace, first: pa.Table, second: pa.Table
) -> pa.Table:
    similarities = space.matrix(first["vector"]) @ space.matrix(second["vector"]).T
    indices_a, indices_b = np.nonzero(
        np.asarray(first["platform"])[:, None] < np.asarray(second["platform"])
    )
    return pa.table(
        {
            "platform_a": first["platform"].take(indices_a),
            "platform_b": second["platform"].take(indices_b),
            "cosine_similarity": similarities[indices_a, indices_b],
            "n_a": first["size"].take(indices_a),
            "n_b": second["size"].take(indices_b),
        }
    )
