"""Normalize chat records of different layouts into turns, using only built-in Spark functions.

Each record is a VARIANT, so rows in the same table may have different schemas. A record's schema
fingerprint is the hash of its nested field paths. Each distinct fingerprint is matched once against
the declared layouts, and every record is then parsed with the matching layout.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonpanel.llm.columns import let, null_to_empty
from carbonpanel.operators.bounded import broadcast_if_small
from carbonpanel.operators.lookups import join_lookup

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Turn:
    """Rule that extracts one turn by joining the non-empty fields at `texts` with blank lines.

    The role is `role` if set, otherwise the field at `role_from`, mapped through `aliases`. An
    `optional` turn is dropped if its text is empty.
    """

    texts: tuple[str, ...]
    role: str | None = None
    role_from: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)
    optional: bool = False

    def turns(self, record: Column) -> Column:
        fields = F.array(*(_extract_text(record, path) for path in self.texts))
        text = F.array_join(F.array_remove(fields, ""), "\n\n")
        role = F.lit(self.role) if self.role else _extract_text(record, self.role_from)
        if self.aliases:
            alias_map = F.map_from_arrays(
                F.lit([*self.aliases]), F.lit([*self.aliases.values()])
            )
            role = F.coalesce(F.try_element_at(alias_map, F.lower(role)), role)
        turns = F.array(F.struct(role.alias("role"), text.alias("text")))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Each:
    """Rule that extracts turns by applying `parts` to each element of the array at `path`."""

    path: str
    parts: tuple[Turn, ...]

    def turns(self, record: Column) -> Column:
        items = F.try_variant_get(record, f"$.{self.path}", "array<variant>")
        turns = F.transform(
            items, lambda item: F.concat(*(p.turns(item) for p in self.parts))
        )
        return F.coalesce(F.flatten(turns), F.array().cast(_TURNS_SCHEMA))


@dataclass(frozen=True)
class Layout:
    """Parsing rules for records that contain all the field paths in `requires`.

    `position` is the field used to order records within a multi-record conversation.
    """

    name: str
    requires: tuple[str, ...]
    parts: tuple[Turn | Each, ...]
    position: str | None = None


# Map role names used in public chat datasets to canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
_SYSTEM_TURN = Turn(("system",), "system", optional=True)


def _question_answer_layout(question: str, answer: str, *context: str) -> Layout:
    turns = (
        _SYSTEM_TURN,
        Turn((question, *context), "user"),
        Turn((answer,), "assistant"),
    )
    return Layout(f"{question}_{answer}", (question, answer), turns)


def _message_list_layout(path: str, role_key: str, text_key: str) -> Layout:
    message = Turn((text_key,), role_from=role_key, aliases=ROLE_ALIASES)
    required = (f"{path}[].{role_key}", f"{path}[].{text_key}")
    return Layout(
        f"{path}_{role_key}_{text_key}",
        required,
        (_SYSTEM_TURN, Each(path, (message,))),
    )


# Order matters: each record uses the first layout that matches.
LAYOUTS = (
    _message_list_layout("messages", "role", "content"),
    _message_list_layout("conversations", "from", "value"),
    _message_list_layout("dialogue.turns", "speaker", "text"),
    Layout(
        "turn_rows",
        ("role", "text"),
        (Turn(("text",), role_from="role"),),
        position="turn",
    ),
    _question_answer_layout("instruction", "output", "input"),
    _question_answer_layout("instruction", "response", "context"),
    _question_answer_layout("prompt", "completion"),
    _question_answer_layout("prompt", "response"),
    _question_answer_layout("question", "answer", "context"),
)


def records_from_rows(df: DataFrame) -> DataFrame:
    """Convert each row to a VARIANT `record`, keeping `conv_id`."""
    return df.select("conv_id", F.to_variant_object(F.struct("*")).alias("record"))


def records_from_json(df: DataFrame, json_column: str) -> DataFrame:
    """Parse a JSON column into a VARIANT `record` (null if malformed), keeping `conv_id`."""
    return df.select("conv_id", F.try_parse_json(json_column).alias("record"))


def field_paths(value: Column, depth: int) -> Column:
    """Return an object's field paths up to `depth` levels, such as `a.b` and `messages[].role`."""
    fields = F.map_entries(value.try_cast("map<string, variant>"))

    def get_entry_paths(entry: Column) -> Column:
        if depth == 1:
            return F.array(entry["key"])

        def get_nested_paths(items: Column) -> Column:
            prefix = F.concat(
                entry["key"], F.when(items.isNull(), ".").otherwise("[].")
            )
            children = F.coalesce(items, F.array(entry["value"]))
            nested = F.flatten(
                F.transform(children, lambda child: field_paths(child, depth - 1))
            )
            return F.transform(
                F.array_distinct(nested), lambda path: F.concat(prefix, path)
            )

        array_value = entry["value"].try_cast("array<variant>")
        return F.concat(F.array(entry["key"]), let(array_value, get_nested_paths))

    return F.coalesce(
        F.flatten(F.transform(fields, get_entry_paths)), F.array().cast("array<string>")
    )


def summarize_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return `paths`, the `records` count and the `layout` (or null) per schema `fingerprint`."""
    layout_matches = (
        F.when(
            F.size(F.array_except(F.lit([*layout.requires]), "paths")) == 0, layout.name
        )
        for layout in layouts
    )
    return (
        records.groupBy(_discriminating_paths(layouts).alias("paths"))
        .agg(F.count("*").alias("records"))
        .select(
            F.xxhash64("paths").alias("fingerprint"),
            "*",
            F.coalesce(*layout_matches).alias("layout"),
        )
    )


def with_layout(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add each record's schema `fingerprint` and matching `layout` (null if none matches)."""
    layout_lookup = broadcast_if_small(
        summarize_layouts(records, layouts).select("fingerprint", "layout")
    )
    fingerprinted = records.withColumn(
        "fingerprint", F.xxhash64(_discriminating_paths(layouts))
    )
    return join_lookup(fingerprinted, layout_lookup, ["fingerprint"])


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode records into one row per turn: `conv_id`, `position`, `place`, `role` and `text`.

    `position` orders the record within its conversation, and `place` is the turn's index within
    the record. Null roles and text become empty strings. Records that are null or match no layout
    produce no turns; use `with_layout` or `summarize_layouts` to find them.
    """
    record = F.col("record")
    layout_name = F.col("layout")
    turn_exprs = (
        F.when(
            layout_name == layout.name,
            F.concat(*(part.turns(record) for part in layout.parts)),
        )
        for layout in layouts
    )
    position_exprs = (
        F.when(
            layout_name == layout.name,
            F.try_variant_get(record, f"$.{layout.position}", "long"),
        )
        for layout in layouts
        if layout.position
    )
    # Extract the position before exploding to avoid copying the full record to every turn.
    return (
        with_layout(records, layouts)
        .withColumn("position", F.coalesce(*position_exprs, F.lit(None).cast("long")))
        .select(
            "conv_id",
            "position",
            F.posexplode(F.coalesce(*turn_exprs)).alias("place", "turn"),
        )
        .select("conv_id", "position", "place", "turn.role", "turn.text")
    )


def _discriminating_paths(layouts: Sequence[Layout]) -> Column:
    """Return only the record's paths that a layout requires, so metadata adds no fingerprints."""
    required_paths = sorted({path for layout in layouts for path in layout.requires})
    depth = 1 + max(path.count(".") for path in required_paths)
    return F.array_intersect(F.lit(required_paths), field_paths(F.col("record"), depth))


def _extract_text(record: Column, path: str) -> Column:
    """Extract a field as a string, concatenating the text if it is an array of content parts."""
    parts = F.transform(
        F.try_variant_get(record, f"$.{path}", "array<variant>"),
        lambda part: F.when(
            part.try_cast("map<string, variant>").isNull(), part.cast("string")
        ).otherwise(F.try_variant_get(part, "$.text", "string")),
    )
    string_value = F.try_variant_get(record, f"$.{path}", "string")
    return null_to_empty(F.coalesce(F.array_join(parts, ""), string_value))
