"""Document fingerprints made of closed syncmers (Edgar, 2021), in built-in expressions.

A k-mer, a run of k code points, is a closed syncmer if the smallest of its s-mers, in the order of a hash, is its first
or its last. That depends on the k-mer alone, so a passage has the same anchors wherever it stands, and an edit disturbs
only the anchors that it touches. About 2 in ``k - s + 1`` k-mers are chosen, and two texts that share ``2k - s - 1``
code points in a row are certain to share an anchor.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.columns import let, null_to_empty

# Texts are read as UTF-32, in which the n-th code point is reached in constant time.
_BYTES_PER_CODE_POINT = 4


@dataclass(frozen=True)
class Syncmers:
    """The defaults choose 22% of the k-mers and detect every shared passage of 23 code points."""

    k: int = 16
    s: int = 8

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be at least 1 and less than k")

    def anchors(self, text: Column | str) -> Column:
        """``hash`` and ``position`` of each closed syncmer, in the order of the text. A tie with an edge counts.

        A text too short to have any, the null and the empty one included, is its own single anchor.
        """
        return _fall_back_to_whole_text(
            self._syncmers(null_to_empty(text)), null_to_empty(text)
        )

    def spliced(
        self, text: Column, seam: Column, head_anchors: Column, tail_anchors: Column
    ) -> Column:
        """``anchors(text)`` for a text that begins like one known text and, from ``seam`` on, like another.

        As a syncmer does not depend on its context, those of both texts carry over. Only the seam is searched.
        """
        start = F.greatest(seam - 2 * self.k, F.lit(0))
        before = F.filter(head_anchors, lambda anchor: anchor["position"] < start)
        around = self._syncmers(F.substring(text, start + 1, seam - start + self.k))
        after = let(
            F.length(text) - seam - self.k,
            lambda last: F.filter(
                tail_anchors, lambda anchor: anchor["position"].between(1, last)
            ),
        )
        return _fall_back_to_whole_text(
            F.concat(
                before, _shift_anchors(around, start), _shift_anchors(after, seam)
            ),
            text,
        )

    def shared_passages(self, anchors: Column, others: Column) -> Column:
        """``start``, ``other_start``, ``length`` and ``n_anchors`` of the passages that two fingerprints share.

        Every anchor is matched with the first equal one among the others, which keeps repetitive texts linear. Matches
        at the same shift, with no more than the largest gap between syncmers, are chained. A passage runs from its
        first anchor to the end of its last; a text that is its own anchor counts as ``k`` long.
        """

        def chained(hits: Column) -> Column:
            def follows(later: Column, earlier: Column) -> Column:
                near = later["position"] - earlier["position"] <= self.k - self.s
                return F.coalesce(
                    (later["shift"] == earlier["shift"]) & near, F.lit(False)
                )

            def passage(first: Column, last: Column) -> Column:
                return F.struct(
                    hits[first]["position"].alias("start"),
                    (hits[first]["position"] + hits[first]["shift"]).alias(
                        "other_start"
                    ),
                    (hits[last]["position"] - hits[first]["position"] + self.k).alias(
                        "length"
                    ),
                    (last - first + 1).alias("n_anchors"),
                )

            firsts = _indices_where(
                hits, lambda hit, at: ~follows(hit, F.get(hits, at - 1))
            )
            lasts = _indices_where(
                hits, lambda hit, at: ~follows(F.get(hits, at + 1), hit)
            )
            return F.sort_array(F.zip_with(firsts, lasts, passage))

        return let(F.sort_array(_match_anchors(anchors, others)), chained)

    def _syncmers(self, text: Column) -> Column:
        def syncmers_of(wide: Column) -> Column:
            def anchor(position: Column) -> Column:
                return _make_anchor(
                    F.substring(
                        wide,
                        _BYTES_PER_CODE_POINT * position + 1,
                        _BYTES_PER_CODE_POINT * self.k,
                    ),
                    position,
                )

            starts = F.sequence(
                F.lit(1),
                F.length(wide) - _BYTES_PER_CODE_POINT * self.s + 1,
                F.lit(_BYTES_PER_CODE_POINT),
            )
            order = F.transform(
                starts,
                lambda start: F.xxhash64(
                    F.substring(wide, start, _BYTES_PER_CODE_POINT * self.s)
                ),
            )
            found = F.transform(let(order, self._closed_positions), anchor)
            return F.when(
                F.length(wide) >= _BYTES_PER_CODE_POINT * self.k, found
            ).otherwise(F.array())

        return let(_encode_utf32(text), syncmers_of)

    def _closed_positions(self, order: Column) -> Column:
        """Every k-mer spans a whole block of s-mers. Only if an edge beats that block's minimum is it looked into."""
        window = self.k - self.s + 1
        block = (window + 1) // 2
        last = F.size(order) - window

        def closed_around(block_start: Column) -> Column:
            def closed(floor: Column) -> Column:
                def is_closed(at: Column) -> Column:
                    edge = F.least(order[at], order[at + (window - 1)])
                    return (edge <= floor) & (
                        edge == F.array_min(F.slice(order, at + 1, window))
                    )

                spanning = F.sequence(
                    F.greatest(block_start - (block - 1), F.lit(0)),
                    F.least(block_start, last),
                )
                return F.filter(spanning, is_closed)

            return let(F.array_min(F.slice(order, block_start + 1, block)), closed)

        return F.flatten(
            F.transform(
                F.sequence(F.lit(0), last + (block - 1), F.lit(block)), closed_around
            )
        )


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """``doc_id`` and ``anchors`` for every row. Equal texts get equal anchors; null and repeated ids pass through."""
    return docs.select("doc_id", syncmers.anchors("text").alias("anchors"))


def fingerprint_similarity(anchors: Column, others: Column) -> Column:
    """The Jaccard similarity of two fingerprints' hashes: 1 for equal texts, 0 if they share no anchor."""
    own, other = anchors["hash"], others["hash"]
    return F.size(F.array_intersect(own, other)) / F.size(F.array_union(own, other))


def serialize_fingerprint(anchors: Column) -> Column:
    """A whole fingerprint written out as ``steps:hashes``, in under twelve characters for each anchor by default.

    A step leads from one position to the next, starting at 0; it is one digit, or several in brackets. The hashes
    follow as eight big-endian bytes each, in Base64.
    """

    def steps_to(positions: Column) -> Column:
        return F.transform(
            positions,
            lambda position, at: position
            - F.coalesce(F.get(positions, at - 1), F.lit(0)),
        )

    def spelled(step: Column) -> Column:
        return F.when(step < 10, step.cast("string")).otherwise(
            F.concat(F.lit("("), step.cast("string"), F.lit(")"))
        )

    steps = F.array_join(F.transform(let(anchors["position"], steps_to), spelled), "")
    hashes = F.unhex(
        F.array_join(
            F.transform(anchors["hash"], lambda value: F.lpad(F.hex(value), 16, "0")),
            "",
        )
    )
    return F.concat(steps, F.lit(":"), F.replace(F.base64(hashes), F.lit("\r\n")))


def _encode_utf32(text: Column) -> Column:
    return F.encode(F.make_valid_utf8(text), "UTF-32")


def _make_anchor(wide: Column, position: Column) -> Column:
    return F.struct(F.xxhash64(wide).alias("hash"), position.alias("position"))


def _fall_back_to_whole_text(syncmers: Column, text: Column) -> Column:
    whole = F.array(_make_anchor(_encode_utf32(text), F.lit(0)))
    return let(
        syncmers, lambda found: F.when(F.size(found) > 0, found).otherwise(whole)
    )


def _shift_anchors(anchors: Column, offset: Column) -> Column:
    return F.transform(
        anchors,
        lambda anchor: anchor.withField("position", anchor["position"] + offset),
    )


def _match_anchors(anchors: Column, others: Column) -> Column:
    """``shift`` and ``position`` of each anchor that the others have too. Sorting both by hash joins them."""

    def marked(side: Column, own: bool) -> Column:
        mark = F.lit(own).alias("own")
        return F.transform(
            side,
            lambda anchor: F.struct(
                anchor["hash"], mark, anchor["position"].alias("position")
            ),
        )

    def by_hash(both: Column) -> Column:
        def hits(first: Column, last: Column) -> Column:
            positions = F.filter(
                F.slice(both, first + 1, last - first + 1), lambda anchor: anchor["own"]
            )["position"]
            shifted = F.transform(
                positions,
                lambda at: F.struct(
                    (both[first]["position"] - at).alias("shift"), at.alias("position")
                ),
            )
            return F.when(~both[first]["own"], shifted)

        firsts = _indices_where(
            both,
            lambda anchor, at: ~anchor["hash"].eqNullSafe(F.get(both, at - 1)["hash"]),
        )
        lasts = _indices_where(
            both,
            lambda anchor, at: ~anchor["hash"].eqNullSafe(F.get(both, at + 1)["hash"]),
        )
        return F.flatten(F.array_compact(F.zip_with(firsts, lasts, hits)))

    return let(
        F.sort_array(F.concat(marked(others, False), marked(anchors, True))), by_hash
    )


def _indices_where(values: Column, holds) -> Column:
    return F.array_compact(
        F.transform(values, lambda value, at: F.when(holds(value, at), at))
    )
