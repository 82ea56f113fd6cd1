"""Format conversations as training text with a loss mask and attachment placeholders, using only built-in functions.

A turn is rendered as `<|im_start|>role`, a newline, its content, and `<|im_end|>` followed by a newline. The content
is a list of typed parts, one per line. Every control token starts with `<|`, so text is escaped by inserting one
backslash between `<` and `|`, in addition to any already there. This is reversible and leaves other text unchanged.
Roles are percent-encoded.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from gradewell.llm.arrays import bind_once, prefix_scan, with_substring_slicer

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

PARTS_SCHEMA = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"


@dataclass(frozen=True)
class PartVisitor:
    """Renders each part type and computes how many tokens the model's encoders expand its placeholder to.

    A missing or invalid size counts as one unit. To support another type, add it to `types` and implement the
    matching `visit_` method in a subclass.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 768
    types: tuple[str, ...] = ("image", "audio", "document")

    def visit(self, part: Column) -> Column:
        """Return the part's rendered `text`, plus its `type`, `uri` and `tokens` if it is an attachment."""
        attachments = [
            when(part["type"] == part_type, getattr(self, f"visit_{part_type}")(part))
            for part_type in self.types
        ]
        return coalesce(*attachments, self.visit_text(part))

    def visit_text(self, part: Column) -> Column:
        """Render a part as escaped text. Null parts and unknown types are also treated as text."""
        null_col = lit(None)
        return _build_rendered_part(
            escape_control_tokens(coalesce(part["text"], lit(""))),
            null_col,
            null_col,
            null_col,
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder with a fixed token count per tile, including partial tiles."""
        n_tiles = _to_whole_units(part["width"] / self.tile_pixels) * _to_whole_units(
            part["height"] / self.tile_pixels
        )
        return self.placeholder(part, n_tiles * self.tokens_per_tile)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder with a fixed token count per second, rounding the duration up."""
        return self.placeholder(
            part, _to_whole_units(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder with a fixed token count per page."""
        return self.placeholder(
            part, _to_whole_units(part["pages"]) * self.tokens_per_page
        )

    @staticmethod
    def placeholder(part: Column, tokens: Column) -> Column:
        """Render an attachment as a `<|type|>` placeholder."""
        return _build_rendered_part(
            concat(lit("<|"), part["type"], lit("|>")),
            part["type"],
            part["uri"],
            tokens,
        )


def _build_rendered_part(
    text: Column, part_type: Column, uri: Column, tokens: Column
) -> Column:
    return struct(text, part_type, uri, tokens).cast(
        "struct<text: string, type: string, uri: string, tokens: long>"
    )


def _to_whole_units(amount: Column) -> Column:
    return when(amount.between(1, 2**31), ceil(amount)).otherwise(1)


def escape_control_tokens(text: Column) -> Column:
    """Escape `text` so that it contains no control tokens."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_control_tokens(text: Column) -> Column:
    """Reverse `escape_control_tokens`."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Wrap each turn's `text` in the `parts` column that `format_conversations` expects."""
    part = struct(lit("text"), col("text"), *[lit(None)] * 5)
    return turns.withColumn("parts", array(part).cast(PARTS_SCHEMA))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int | None = 4096,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` as one row per conversation and `segment`.

    The result contains `text`, `loss_spans` (the content of each `trained_role` turn, in code points, end
    exclusive), the ordered `attachments` with the `start` offset of each placeholder, and total `attachment_tokens`.

    A new segment starts every `turns_per_segment` turn numbers, which spreads a very long conversation across
    rows and tasks. Concatenating the segments gives the full text. With `None`, each conversation is one row.

    A null role, text or parts list is treated as empty. Unnumbered turns come last, in a null segment. Ties on turn
    number are broken by role and content, and duplicate rows produce duplicate turns. All rows with a null `conv_id`
    form one conversation. Extra columns are ignored, and empty input returns an empty result.
    """
    segment = (
        floor(col("turn") / turns_per_segment)
        if turns_per_segment
        else lit(0).cast("long")
    )
    rendered_parts = transform(
        coalesce("parts", array().cast(PARTS_SCHEMA)), lambda part: visitor.visit(part)
    )
    flattened_df = turns.select(
        "conv_id",
        segment.alias("segment"),
        bind_once(rendered_parts, _flatten_turn).alias("turn"),
    )
    segments_df = flattened_df.groupBy("conv_id", "segment").agg(
        sort_array(collect_list("turn")).alias("turns")
    )

    turn_ends = prefix_scan(transform("turns", lambda turn: length(_render_turn(turn))))
    spans_df = segments_df.withColumn(
        "places", zip_with("turns", turn_ends, _locate_turn_content)
    )
    trained_spans = F.filter("places", lambda place: place["role"] == trained_role)
    return spans_df.select(
        "conv_id",
        "segment",
        concat_ws("", transform("turns", _render_turn)).alias("text"),
        transform(
            trained_spans, lambda place: place.dropFields("role", "attachments")
        ).alias("loss_spans"),
        flatten(transform("places", _shift_attachment_offsets)).alias("attachments"),
    ).withColumn(
        "attachment_tokens",
        expr("aggregate(attachments.tokens, 0L, (total, tokens) -> total + tokens)"),
    )


def _flatten_turn(parts: Column) -> Column:
    """Build a sortable turn struct with its parts joined into `content` and attachment offsets relative to it."""
    part_ends = prefix_scan(transform(parts, lambda part: length(part["text"]) + 1))
    parts_with_offsets = zip_with(
        parts,
        part_ends,
        lambda part, end: part.withField(
            "start", end - 1 - length(part["text"])
        ).dropFields("text"),
    )
    return struct(
        isnull("turn").alias("is_unnumbered"),
        col("turn").cast("long").alias("number"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        array_join(parts["text"], "\n").alias("content"),
        F.filter(parts_with_offsets, lambda part: part["type"].isNotNull()).alias(
            "attachments"
        ),
    )


def _render_turn(turn: Column) -> Column:
    return concat(
        lit(TURN_START),
        url_encode(turn["role"]),
        lit("\n"),
        turn["content"],
        lit(TURN_END),
    )


def _locate_turn_content(turn: Column, turn_end: Column) -> Column:
    end = turn_end - len(TURN_END)
    start = end - length(turn["content"])
    return struct(
        start.alias("start"),
        end.alias("end"),
        turn["role"].alias("role"),
        turn["attachments"].alias("attachments"),
    )


def _shift_attachment_offsets(place: Column) -> Column:
    return transform(
        place["attachments"],
        lambda attachment: attachment.withField(
            "start", place["start"] + attachment["start"]
        ),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into the `role` and unescaped `content` of each turn."""

    def decode_turn(lines: Column) -> Column:
        role = url_decode(replace(lines[0], lit(TURN_START)))
        return struct(
            role.alias("role"), unescape_control_tokens(lines[1]).alias("content")
        )

    turns = array_remove(split(text, rf"\Q{TURN_END}\E"), "")
    return transform(transform(turns, lambda turn: split(turn, "\n", 2)), decode_turn)


def extract_loss_span_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped content of each loss span from formatted text."""

    def extract_spans(slicer: Callable[[Column, Column], Column]) -> Column:
        return transform(
            loss_spans,
            lambda span: unescape_control_tokens(slicer(span["start"], span["end"])),
        )

    return with_substring_slicer(text, extract_spans)
