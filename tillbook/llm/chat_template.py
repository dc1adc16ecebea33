"""Format canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillbook.llm.texts import null_to_empty

_PAGE_CHARS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings (markers) that open and close a turn for each role.

    Roles not in `roles` are written by name, using the markers in `other` to open the turn, end the role name and
    close the turn. Markers inside text are escaped by inserting a backslash after their first character, even if
    backslashes are already there. Escaping is lossless and leaves all other text unchanged.
    """

    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]

    def __post_init__(self):
        first_chars = {marker[0] for marker in self.markers}
        if any(
            len(marker) < 2 or first_chars & set(marker[1:]) or "\\" in marker
            for marker in self.markers
        ):
            raise ValueError(
                "a control string has no backslash, and starts with a character found nowhere else in one"
            )
        if sum(a.startswith(b) for a in self.markers for b in self.markers) > len(
            self.markers
        ):
            raise ValueError("no control string may start with another")

    @property
    def markers(self) -> list[str]:
        return [
            marker
            for markers in (*self.roles.values(), self.other)
            for marker in markers
        ]

    def _pattern(self, backslashes: str) -> str:
        first_chars = _alternation_pattern(m[0] for m in self.markers)
        suffixes = _alternation_pattern(m[1:] for m in self.markers)
        return rf"((?:{first_chars})\\*){backslashes}(?={suffixes})"

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._pattern(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._pattern(r"\\"), "$1")

    def opening(self, role: Column) -> Column:
        fallback = concat(lit(self.other[0]), self.escape(role), lit(self.other[1]))
        return coalesce(
            *(when(role == name, opening) for name, (opening, _) in self.roles.items()),
            fallback,
        )

    def closing(self, role: Column) -> Column:
        role_cases = (
            when(role == name, closing) for name, (_, closing) in self.roles.items()
        )
        return coalesce(*role_cases, lit(self.other[2]))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of `role` and `text` structs."""

        def parse_turn(turn: Column) -> Column:
            def build_turn(role: Column, text: Column) -> Column:
                return struct(role.alias("role"), self.unescape(text).alias("text"))

            def strip_prefix(prefix: str) -> Column:
                return substr(turn, lit(len(prefix) + 1))

            role_and_text = split(strip_prefix(self.other[0]), re.escape(self.other[1]))
            role_cases = (
                when(
                    turn.startswith(opening),
                    build_turn(lit(name), strip_prefix(opening)),
                )
                for name, (opening, _) in self.roles.items()
            )
            return coalesce(
                *role_cases,
                build_turn(self.unescape(get(role_and_text, 0)), get(role_and_text, 1)),
            )

        closing_pattern = _alternation_pattern(
            [self.other[2], *(closing for _, closing in self.roles.values())]
        )
        return transform(
            array_remove(split(formatted, closing_pattern), ""), parse_turn
        )

    def read_masked(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text of each loss mask span.

        Spark locates a code point by scanning from the start of the string, so extracting every span of a long
        conversation would take quadratic time. Instead, the text is split once into fixed-size pages, and each span
        is read from the pages it overlaps.
        """

        def extract_span(pages: Column, span: Column) -> Column:
            first_page, last_page = (
                floor(span[bound] / _PAGE_CHARS).cast("int")
                for bound in ("start", "stop")
            )
            page_text = array_join(
                transform(
                    sequence(first_page, last_page), lambda index: get(pages, index)
                ),
                "",
            )
            return self.unescape(
                substr(
                    page_text,
                    span["start"] % _PAGE_CHARS + 1,
                    span["stop"] - span["start"],
                )
            )

        # Bind the pages to a lambda argument so they are computed once rather than once per span.
        wrapped_pages = array(
            regexp_extract_all(formatted, lit(rf"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
        )
        return transform(
            wrapped_pages,
            lambda pages: transform(spans, lambda span: extract_span(pages, span)),
        )[0]


def _alternation_pattern(literals: Iterable[str]) -> str:
    return "|".join(sorted({re.escape(literal) for literal in literals}))


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other=("[TURN]", "[SAYS]", "[/TURN]"),
)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    learn_closing: bool = False,
) -> DataFrame:
    """Format each canonical turn as a `segment` of training text, with a `loss` span for assistant turns.

    Spans are zero-based code point offsets into the segment. They cover the escaped text, plus the closing marker
    if `learn_closing` is set. This requires no shuffle; use it for conversations that are too long for one row.
    """
    role, text = col("role"), col("text")
    opening = template.opening(role)
    closing = template.closing(role)
    stop = length("segment") - (0 if learn_closing else length(closing))
    return (
        turns.select(
            "conv_id",
            "position",
            "step",
            null_to_empty(role).alias("role"),
            null_to_empty(text).alias("text"),
        )
        .withColumn("segment", concat(opening, template.escape(text), closing))
        .withColumn(
            "loss",
            when(
                role == "assistant",
                struct(length(opening).alias("start"), stop.alias("stop")),
            ),
        )
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    learn_closing: bool = False,
) -> DataFrame:
    """Return one row per conversation with its `conv_id`, `formatted` text and `loss_spans`.

    Turns are ordered by `position` (nulls last) and `step`, with ties broken by role and text. Duplicates are kept.
    A null role or text is treated as empty, and all turns with a null ID form one conversation. Empty input
    produces no rows.
    """
    sort_keys = asc_nulls_last("position"), "step", "role", "text"
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum(length("segment")).over(preceding_window), lit(0))
    # Repartition before formatting to avoid shuffling each text twice, as both `text` and `segment`.
    segments = format_turns(
        turns.repartition("conv_id"), template, learn_closing
    ).withColumn("offset", offset)
    span = struct(
        *(
            (col("offset") + col("loss")[bound]).alias(bound)
            for bound in ("start", "stop")
        )
    )
    return segments.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("offset", "segment")))["segment"], ""
        ).alias("formatted"),
        sort_array(collect_list(when(col("loss").isNotNull(), span))).alias(
            "loss_spans"
        ),
    )


def compute_round_trip_digests(
    conversations: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and compute counts and SHA-256 digests for auditing an export."""
    parsed = conversations.select(
        "conv_id",
        template.read_turns(col("formatted")).alias("turns"),
        array_join(template.read_masked(col("formatted"), col("loss_spans")), "").alias(
            "learned"
        ),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
