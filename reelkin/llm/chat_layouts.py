"""Turning chat records of many layouts into canonical turns, by fingerprinting each record's schema.

A record's fingerprint is a hash of the paths of its nested fields. It selects a ``Layout``: a declaration of where the
roles and texts are. Layouts are compiled to built-in expressions; only finding the paths takes Python.

A conversation may come as several records, told apart by ``part``, so that no row has to hold a very long one.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.llm.columns import null_to_empty

TURNS_TYPE = "array<struct<role: string, text: string>>"

TURNS_PER_PART = 64


@dataclass(frozen=True)
class Turn:
    """One turn of a fixed role: the fields that are present, joined by an empty line. Without any, there is no turn."""

    role: str
    fields: tuple[str, ...]
    required: bool = True

    def needs(self) -> set[str]:
        return {self.fields[0]} if self.required else set()

    def turns(self, record: Column) -> Column:
        texts = [_get_variant_field(record, path, "string") for path in self.fields]
        turn = _make_turn(
            F.lit(self.role),
            F.concat_ws("\n\n", *(F.nullif(text, F.lit("")) for text in texts)),
        )
        return F.when(F.coalesce(*texts).isNotNull(), F.array(turn))


@dataclass(frozen=True)
class TurnList:
    """One turn per element of an array. ``renamed`` pairs the layout's names of roles with the canonical ones.

    With ``block``, a text may also be a list of objects; that field of them is joined.
    """

    path: str
    role: str
    text: str
    renamed: tuple[tuple[str, str], ...] = ()
    block: str | None = None

    def needs(self) -> set[str]:
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def turns(self, record: Column) -> Column:
        def turn(element: Column) -> Column:
            role = _get_variant_field(element, self.role, "string")
            text = _get_variant_field(element, self.text, "string")
            if self.block:
                blocks = _get_variant_field(element, self.text, "array<variant>")
                joined = F.array_join(
                    F.transform(
                        blocks,
                        lambda block: _get_variant_field(block, self.block, "string"),
                    ),
                    "",
                )
                text = F.coalesce(joined, text)
            return _make_turn(
                F.coalesce(
                    *(F.when(role == theirs, ours) for theirs, ours in self.renamed),
                    role,
                ),
                text,
            )

        return F.transform(
            _get_variant_field(record, self.path, "array<variant>"), turn
        )


@dataclass(frozen=True)
class Layout:
    """The sources of a record's turns, in order. It fits the records that have all the paths that its sources need."""

    name: str
    sources: tuple[Turn | TurnList, ...]

    def needs(self) -> set[str]:
        return set().union(*(source.needs() for source in self.sources))

    def turns(self, record: Column) -> Column:
        return F.flatten(
            F.array_compact(F.array(*(source.turns(record) for source in self.sources)))
        )


_SYSTEM = Turn("system", ("system",), required=False)
_ROLE_ALIASES = (("human", "user"), ("gpt", "assistant"))

LAYOUTS = (
    Layout("turns", (TurnList("turns", "role", "text"),)),
    Layout(
        "messages", (_SYSTEM, TurnList("messages", "role", "content", block="text"))
    ),
    Layout(
        "speakers", (_SYSTEM, TurnList("conversations", "from", "value", _ROLE_ALIASES))
    ),
    Layout(
        "instruction",
        (
            _SYSTEM,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
    ),
    Layout(
        "context",
        (
            _SYSTEM,
            Turn("user", ("instruction", "context")),
            Turn("assistant", ("response",)),
        ),
    ),
    Layout(
        "prompt",
        (_SYSTEM, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
    ),
    Layout(
        "question",
        (_SYSTEM, Turn("user", ("question",)), Turn("assistant", ("answer",))),
    ),
)


def extract_field_paths(record: str | None) -> frozenset[str]:
    """The path of every field of a JSON record that is not null, such as ``messages[].role``. Broken JSON has none."""
    try:
        pending = [("", json.loads(record))]
    except (TypeError, ValueError, RecursionError):
        return frozenset()
    paths = set()
    while pending:
        path, value = pending.pop()
        if path and value is not None:
            paths.add(path)
        if isinstance(value, dict):
            pending += [
                (f"{path}.{name}" if path else name, inner)
                for name, inner in value.items()
            ]
        elif isinstance(value, list):
            pending += [(f"{path}[]", inner) for inner in value]
    return frozenset(paths)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """``conv_id``, ``part``, ``fingerprint``, ``layout`` and ``turns`` for each row of those ids and a JSON ``record``.

    Of the layouts that fit, the one that needs the most paths is taken, and the first of them in a tie. A record that
    none fits, such as a null or broken one, has a null layout and null turns; group those by fingerprint to see which
    layouts are lacking. Null roles and texts become empty. Rows keep their order, and nothing is shuffled.
    """
    by_need = sorted(
        ((layout.name, layout.needs()) for layout in layouts),
        key=lambda named: -len(named[1]),
    )

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints, selected = [], {}
            for paths in map(extract_field_paths, batch["record"].to_pylist()):
                fingerprints.append(
                    sha256(json.dumps(sorted(paths)).encode()).hexdigest()[:16]
                )
                if fingerprints[-1] not in selected:
                    selected[fingerprints[-1]] = next(
                        (name for name, needs in by_need if needs <= paths), None
                    )
            batch = batch.append_column(
                "fingerprint", pa.array(fingerprints, pa.string())
            )
            yield batch.append_column(
                "layout", pa.array(map(selected.get, fingerprints), pa.string())
            )

    records = records.select("conv_id", "part", "record")
    schema = f"{records.schema.toNullable().toDDL()}, fingerprint string, layout string"
    identified = records.mapInArrow(identify, schema)
    turns = F.coalesce(
        *(
            F.when(F.col("layout") == layout.name, layout.turns(F.col("parsed")))
            for layout in layouts
        )
    )
    parsed = identified.withColumn("parsed", F.try_parse_json("record"))
    return parsed.select(
        "conv_id",
        "part",
        "fingerprint",
        "layout",
        turns.cast(TURNS_TYPE).alias("turns"),
    )


def collect_turns(rows: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """``conv_id``, ``part`` and ``turns`` from a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns go by ``turn`` with nulls last, then by role and text. Repeated rows are repeated turns, and null roles and
    texts become empty. Rows without an id form one conversation. A conversation's parts come out next to each other
    and in order.
    """
    turn = _make_turn(F.col("role"), F.col("text"))
    place = (
        F.row_number().over(
            Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), turn)
        )
        - 1
    )
    return (
        rows.select("conv_id", place.alias("place"), turn.alias("said"))
        .groupBy("conv_id", F.expr(f"place div {turns_per_part}").alias("part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "said")))["said"].alias(
                "turns"
            )
        )
        .sortWithinPartitions("conv_id", "part")
    )


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(
        null_to_empty(role).alias("role"), null_to_empty(text).alias("text")
    )


def _get_variant_field(value: Column, path: str, data_type: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", data_type)
