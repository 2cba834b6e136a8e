"""Format conversations as training text with a loss mask, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonpanel.llm.chat_layouts import LAYOUTS, Layout, normalize_turns
from carbonpanel.llm.prefix_sums import with_prefix_sum
from carbonpanel.operators.bounded import broadcast_if_small
from carbonpanel.operators.lookups import join_lookup

MAX_TURNS = 2_000
_TURN_ORDER = ("position", "place", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `turn_start`, role, `role_end`, text and `turn_end`.

    Roles and text are escaped to prevent injection of these delimiters or other templates'
    `reserved` tokens: a backslash follows the token's first character, and backslashes are doubled.
    """

    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )
        for delimiter in (self.role_end, self.turn_end):
            if any(
                delimiter.endswith(delimiter[:length])
                for length in range(1, len(delimiter))
            ):
                raise ValueError(
                    f"{delimiter!r} ends as it begins, so a text could run into it"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(_quote_regex, self.controls))
        return F.regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of (role, text) structs."""
        turn_start, role_end, turn_end = map(_quote_regex, self.controls[:3])
        turn_pattern = F.lit(f"(?s){turn_start}(.*?){role_end}(.*?){turn_end}")
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def read_loss(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss spans, unescaped and concatenated."""

        def extract_span(span: Column) -> Column:
            return self.unescape(
                formatted.substr(span["start"] + 1, span["end"] - span["start"])
            )

        return F.array_join(F.transform(spans, extract_span), "")


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    records: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    layouts: Sequence[Layout] = LAYOUTS,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Format records (conv_id, record) as `conv_id`, `part`, `n_turns`, `text` and `loss_spans`.

    Loss spans cover the text of the template's trained roles, as zero-based, end-exclusive code
    point offsets. Each conversation produces one row (part 0), unless it has more than `max_turns`
    records. It is then split into parts of `max_turns` turns that are formatted in parallel;
    concatenating the parts in order gives the full conversation.

    Turns are ordered by record position (nulls last), then by index within the record, role and
    text. Duplicate records produce duplicate turns. Records with a null `conv_id` form a single
    conversation. Null roles and text are treated as empty strings. Conversations without turns
    produce no rows, and other input columns are ignored.
    """
    turns = normalize_turns(records, layouts)
    record_counts = records.groupBy("conv_id").count()
    long_conv_ids = broadcast_if_small(
        record_counts.filter(F.col("count") > max_turns).select("conv_id")
    )
    if long_conv_ids.isEmpty():
        formatted = _render_turns(turns, ["conv_id"], template).withColumn(
            "part", F.lit(0)
        )
        return formatted.select("conv_id", "part", "n_turns", "text", "loss_spans")

    short_convs = join_lookup(
        turns, long_conv_ids, ["conv_id"], "left_anti"
    ).withColumn("part", F.lit(0))
    long_convs = join_lookup(turns, long_conv_ids, ["conv_id"], "left_semi")
    long_convs = with_prefix_sum(long_convs, "part", F.lit(1), _TURN_ORDER, ["conv_id"])
    long_convs = long_convs.withColumn("part", F.expr(f"int(part div {max_turns})"))
    return _render_turns(
        short_convs.unionByName(long_convs), ["conv_id", "part"], template
    )


def _render_turns(
    turns: DataFrame, keys: Sequence[str], template: ChatTemplate
) -> DataFrame:
    """Render the turns for each key as text with loss spans, using a single shuffle."""
    role = template.escape(F.col("role"))
    body = template.escape(F.col("text"))
    header = F.concat(F.lit(template.turn_start), role, F.lit(template.role_end))
    turn_window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, _TURN_ORDER))
    running_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    suffix_len = len(template.turn_end)
    end_offset = (
        F.sum(F.length("head") + F.length("body") + suffix_len).over(running_window)
        - suffix_len
    ).cast("int")
    rendered_turn = F.struct(
        F.struct((F.col("end") - F.length("body")).alias("start"), "end").alias("span"),
        F.col("role").isin(*template.trained_roles).alias("is_trained"),
        F.concat("head", "body", F.lit(template.turn_end)).alias("text"),
    )
    return (
        turns.repartition(*keys)
        .withColumns({"head": header, "body": body})
        .withColumn("end", end_offset)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(rendered_turn)).alias("blocks"))
        .select(
            *keys,
            F.size("blocks").cast("long").alias("n_turns"),
            F.array_join("blocks.text", "").alias("text"),
            F.filter("blocks", lambda block: block["is_trained"])["span"].alias(
                "loss_spans"
            ),
        )
    )


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
