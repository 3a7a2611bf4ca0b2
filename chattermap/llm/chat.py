"""Format conversations and build loss masks for fine-tuning, using only built-in expressions.

    <|turn|>user<|text|>Hello<|more|>Anyone there?<|end|><|turn|>assistant<|text|>Yes<|end|>

Consecutive turns with the same role are merged into one message, with a separator between them so
the original turns can always be recovered. Control tokens in the text are escaped by inserting a
backslash after their first character. Text without control tokens is left unchanged.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import aggregate_columns
from chattermap.llm.selection import flag_possible_matches
from chattermap.operators.skew import rank_in_group
from chattermap.sources.workspace import materialize

# Control tokens of popular chat models, which their tokenizers would treat as special.
RESERVED_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
# The decoder consumes a leading U+FEFF as a BOM, so prepend one to preserve any in the text.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters, additional tokens to escape, and the role to train on."""

    begin: str = "<|turn|>"
    body: str = "<|text|>"
    more: str = "<|more|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = RESERVED_TOKENS
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self._controls}
        suffixes = [token[1:] for token in self._controls]
        if (
            not all(suffixes)
            or "\\" in "".join(self._controls)
            or first_chars & set("".join(suffixes))
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and a first character that"
                " occurs nowhere further on in any of them"
            )

    def escape(self, text: Column) -> Column:
        """Escape control tokens. Tokens that already look escaped get an additional backslash."""
        return F.regexp_replace(text, self._openers(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, self._openers(r"\\"), "$1")

    def header(self, role: Column) -> Column:
        """Build the message header for ``role``."""
        return F.concat(F.lit(self.begin), self.escape(role), F.lit(self.body))

    def read_turns(
        self, formatted: Column, continued_role: Column | None = None
    ) -> Column:
        """Parse formatted text into an array of turns with ``role`` and ``text`` fields.

        A part that starts mid-message has no leading header and requires ``continued_role``.
        """
        missing_role_error = F.raise_error(
            "A part that continues a message needs its continued_role"
        )
        header = self.header(
            F.coalesce(F.lit(continued_role), missing_role_error).cast("string")
        )
        with_header = F.concat(header, F.substr(formatted, F.lit(len(self.more) + 1)))
        formatted = F.when(formatted.startswith(self.more), with_header).otherwise(
            formatted
        )

        def parse_message(message: Column) -> Column:
            header = F.substring_index(message, self.body, 1)
            role = F.split_part(header, F.lit(self.begin), F.lit(2))
            return F.transform(
                F.split(
                    F.split_part(message, F.lit(self.body), F.lit(2)),
                    _quote_regex(self.more),
                ),
                lambda text: F.struct(
                    self.unescape(role).alias("role"), self.unescape(text).alias("text")
                ),
            )

        messages = F.array_remove(F.split(formatted, _quote_regex(self.end)), "")
        return F.flatten(F.transform(messages, parse_message))

    def read_trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text of each loss span, concatenated without a separator."""

        def read_span(utf32: Column, span: Column) -> Column:
            span_bytes = utf32.substr(4 * span.start + 1, 4 * span.length)
            return self.unescape(
                F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")
            )

        # UTF-32 uses four bytes per code point, so spans can be located without scanning the text.
        utf32 = F.encode(formatted, "UTF-32")
        texts = _bind_once(
            utf32,
            lambda utf32: F.transform(loss_spans, lambda span: read_span(utf32, span)),
        )
        return F.array_join(texts, "")

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.begin, self.body, self.more, self.end, *self.reserved)

    def _openers(self, suffix: str) -> str:
        """Build a regex for the first character of a raw or escaped token, then ``suffix``."""
        alternatives = (
            rf"{_quote_regex(c[0])}(?=\\*+{_quote_regex(c[1:])})"
            for c in self._controls
        )
        first_chars = _quote_regex(
            "".join(sorted({token[0] for token in self._controls}))
        )
        return f"(?=[{first_chars}])({'|'.join(alternatives)}){suffix}"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = None,
) -> DataFrame:
    """Build one example per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The output columns are ``conv_id``, ``part`` (zero-based), ``n_turns``, ``n_messages``,
    ``formatted`` and ``loss_spans``. Each span gives the zero-based ``start`` and the ``length``,
    in code points, of a text to train on.

    If a conversation may be too large for one task, set ``part_turns`` to split it into parts of
    that many turns, which are formatted independently. Concatenating the parts in order gives the
    full text. A message that crosses a boundary is counted in the part where it starts, and the
    next part records its role in ``continued_role``, which is otherwise null.

    Null texts and roles become empty strings. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows count as separate turns. Rows with a null ``conv_id`` are
    dropped, and empty input produces no rows.
    """
    cleaned = turns.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(CAST(role AS STRING), '') AS role",
        "coalesce(CAST(text AS STRING), '') AS text",
    )
    is_continued = F.expr("role_before <=> try_element_at(turns, 1).role")
    is_unfinished = F.expr("role_after <=> try_element_at(turns, -1).role")
    return (
        (
            _collect_turns(cleaned)
            if part_turns is None
            else _collect_turns_by_part(cleaned, part_turns)
        )
        .withColumn("messages", _merge_adjacent(F.col("turns")))
        .withColumn(
            "segments",
            _segments(F.col("messages"), template, is_continued, is_unfinished),
        )
        .select(
            "conv_id",
            "part",
            F.size("turns").cast("long").alias("n_turns"),
            (F.size("messages") - is_continued.cast("long")).alias("n_messages"),
            F.array_join(F.transform("segments", _render_segment), "").alias(
                "formatted"
            ),
            _loss_spans(F.col("segments")).alias("loss_spans"),
            F.when(is_continued, F.col("role_before")).alias("continued_role"),
        )
    )


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


def _collect_turns(df: DataFrame) -> DataFrame:
    """Collect each conversation's sorted ``turns`` into a single part."""
    null_role = F.lit(None).cast("string")
    return (
        df.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns"))
        .withColumns(
            {"part": F.expr("0L"), "role_before": null_role, "role_after": null_role}
        )
    )


def _collect_turns_by_part(df: DataFrame, part_turns: int) -> DataFrame:
    """Collect the sorted ``turns`` of each ``part``. Only long conversations need to be ranked.

    Each boundary turn adds a null-text row to the adjacent part to supply its ``role_before`` or
    ``role_after``.
    """
    turn_counts = df.groupBy("conv_id").count()
    flagged = flag_possible_matches(
        df, materialize(turn_counts.where(f"count > {part_turns}")), "conv_id"
    )
    ranked = rank_in_group(flagged.where("possible"), "conv_id", _TURN_ORDER)
    ranked = ranked.withColumn("part", F.expr(f"(rank - 1) DIV {part_turns}"))
    roles_before = ranked.where(f"rank % {part_turns} = 0").selectExpr(
        "conv_id", "part + 1 AS part", "role AS role_before"
    )
    roles_after = ranked.where(
        f"part > 0 AND (rank - 1) % {part_turns} = 0"
    ).selectExpr("conv_id", "part - 1 AS part", "role AS role_after")
    turn_struct = F.when(F.col("text").isNotNull(), F.struct(*_TURN_ORDER))
    return (
        ranked.select(*df.columns, "part")
        .union(flagged.where("NOT possible").selectExpr(*df.columns, "0L"))
        .unionByName(roles_before, allowMissingColumns=True)
        .unionByName(roles_after, allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            *aggregate_columns("max", "role_before", "role_after"),
        )
        .where("size(turns) > 0")
    )


def _merge_adjacent(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages using a pairwise tree reduction.

    Arrays are copied on every append, so adding one turn at a time would take quadratic time.
    """

    def wrap_message(role: Column, texts: Column) -> Column:
        return F.array(F.struct(role.alias("role"), texts.alias("texts")))

    def merge(left: Column, right: Column) -> Column:
        last, first = F.element_at(left, -1), right[0]
        merged = F.concat(
            F.slice(left, 1, F.size(left) - 1),
            wrap_message(last.role, F.concat(last.texts, first.texts)),
            F.slice(right, 2, F.size(right)),
        )
        result = F.when(right.isNull(), left).when(last.role == first.role, merged)
        return result.otherwise(F.concat(left, right))

    def merge_pairs(lists: Column, _step: Column) -> Column:
        left_indices = F.sequence(F.lit(0), F.size(lists) - 1, F.lit(2))
        return F.transform(left_indices, lambda i: merge(lists[i], F.get(lists, i + 1)))

    singletons = F.transform(
        turns, lambda turn: wrap_message(turn.role, F.array(turn.text))
    )
    initial = singletons.cast("array<array<struct<role:string,texts:array<string>>>>")
    return F.aggregate(_powers_of_two(turns), initial, merge_pairs)[0]


def _powers_of_two(items: Column) -> Column:
    """Return the powers of two from 1 up to the size of ``items``."""
    exponents = F.sequence(F.lit(0), F.length(F.bin(F.size(items))) - 1)
    return F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``, avoiding per-element re-evaluation inside a lambda."""
    return F.transform(F.array(value), func)[0]


def _segments(
    messages: Column,
    template: ChatTemplate,
    is_continued: Column,
    is_unfinished: Column,
) -> Column:
    """Build one segment per turn with its escaped ``text``, delimiters and ``trained`` flag.

    Omit the first header if ``is_continued``, and the last end delimiter if ``is_unfinished``.
    """

    def to_segments(message: Column, message_index: Column) -> Column:
        header = template.header(message.role)
        last_index = F.size(message.texts) - 1
        has_header = (message_index > 0) | ~is_continued
        has_end = (message_index < F.size(messages) - 1) | ~is_unfinished
        return F.transform(
            message.texts,
            lambda text, i: F.struct(
                F.when(has_header & (i == 0), header)
                .otherwise(template.more)
                .alias("lead"),
                template.escape(text).alias("text"),
                F.when(has_end & (i == last_index), template.end)
                .otherwise("")
                .alias("tail"),
                (message.role == template.trained_role).alias("trained"),
            ),
        )

    return F.flatten(F.transform(messages, to_segments))


def _render_segment(segment: Column) -> Column:
    return F.concat(segment.lead, segment.text, segment.tail)


def _loss_spans(segments: Column) -> Column:
    """Compute the span of each text to train on, using a Hillis-Steele (1986) prefix sum."""

    def scan_step(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals, lambda x, i: x + F.zeroifnull(F.get(totals, i - stride))
        )

    def to_span(segment: Column, end: Column) -> Column:
        length = F.length(segment.text)
        start = end - F.length(segment.tail) - length
        return F.when(
            segment.trained, F.struct(start.alias("start"), length.alias("length"))
        )

    lengths = F.transform(segments, lambda segment: F.length(_render_segment(segment)))
    end_offsets = F.aggregate(
        _powers_of_two(segments), lengths.cast("array<int>"), scan_step
    )
    return F.array_compact(F.zip_with(segments, end_offsets, to_span))
