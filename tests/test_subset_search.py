"""Test which subsets a flag set search generates and shuffles."""

from itertools import combinations

from reelkin.functions.spaces import FlagSpace
from reelkin.operators import neighbors, search, subset_search
from reelkin.operators.vectors import VectorTable

SPACE = FlagSpace(tuple("abcdefghijklmnop"))


def test_explode_subsets_emits_each_subset_once(spark):
    sets = ["", "c", "abd", "bcdefgh"]
    max_dropped_by_size = {0: 0, 1: 1, 3: 3, 7: 2}
    df = spark.createDataFrame(
        [(flags, list(flags)) for flags in sets], "id string, vector array<string>"
    )
    subsets_df = subset_search._explode_subsets(df, SPACE, max_dropped_by_size)
    expected = [
        (flags, n_dropped, "".join(chr(SPACE.names.index(flag) + 1) for flag in subset))
        for flags in sets
        for n_dropped in range(max_dropped_by_size[len(flags)] + 1)
        for subset in combinations(flags, len(flags) - n_dropped)
        if subset
    ]
    assert sorted(
        map(tuple, subsets_df.select("id", "dropped", "subset").collect())
    ) == sorted(expected)


def test_index_skips_sets_too_large_to_confirm_top_k(spark, monkeypatch):
    indexed_ids = set()
    original_shortlist = subset_search.shortlist

    def shortlist_spy(entries_df, *args):
        indexed_ids.update(row.id for row in entries_df.collect())
        return original_shortlist(entries_df, *args)

    monkeypatch.setattr(subset_search, "shortlist", shortlist_spy)
    sets = ["abcdefg", "abcde", "abcdeop", "ghijklmnop"]
    df = spark.createDataFrame(
        [(flags, list(flags)) for flags in sets], "key string, vector array<string>"
    )
    neighbors_df = neighbors.find_neighbors(
        df.where("key = 'abcdefg'"), VectorTable(df, "key", SPACE), k=2
    )
    assert [row.neighbor_id for row in neighbors_df.orderBy("rank").collect()] == [
        "abcde",
        "abcdeop",
    ]
    assert indexed_ids == {"abcdefg", "abcde"}


def test_duplicate_sets_are_shortlisted_as_smallints_and_stored_as_flag_names(
    spark, monkeypatch
):
    shuffled_dtypes = []
    original_shortlist = search.shortlist

    def shortlist_spy(items_df, *args):
        shuffled_dtypes.append(dict(items_df.dtypes)["vector"])
        return original_shortlist(items_df, *args)

    monkeypatch.setattr(search, "shortlist", shortlist_spy)
    df = spark.createDataFrame(
        enumerate(map(list, ["ap", "ap", "ap", "", "cb"])),
        "key long, vector array<string>",
    )
    shortlisted_df = search.SearchableItems.of(
        VectorTable(df, "key", SPACE), depth=2
    ).listed
    assert {row.id: "".join(row.vector) for row in shortlisted_df.collect()} == {
        0: "ap",
        1: "ap",
        3: "",
        4: "cb",
    }
    assert shuffled_dtypes == ["array<smallint>"]
