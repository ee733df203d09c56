"""Conversations with typed content parts, flattened into training text. All of it is built-in expressions.

A part is text, an image, audio or a document. ``PartVisitor`` has one method per type: text is escaped,
and every other part becomes a numbered placeholder that stands for a known number of tokens::

    [SYS]Be brief.[/SYS][INST]<|image_1|>
    What is this?[/INST][RESP]A cat.</s>[ROLE=tool]42[/ROLE]

Inside a text, a control string gets a backslash after its first character, as in ``[\\INST]``.
Where backslashes already stand there, one more is added, so ``unescape`` restores any text exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

# The markers that open and close a turn, by role. Any other role is named in its opening marker.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[RESP]", "</s>"),
}
_OTHER_OPEN, _OTHER_CLOSE = "[ROLE=", "[/ROLE]"
_PLACEHOLDER_OPEN, _PLACEHOLDER_CLOSE = "<|", "|>"
_PART_SEPARATOR = "\n"
_CHUNK_CHARS = 1024

_OPEN_MARKERS = [opener for opener, _ in ROLE_MARKERS.values()]
_CLOSE_MARKERS = [*(closer for _, closer in ROLE_MARKERS.values()), _OTHER_CLOSE]
CONTROL_STRINGS = (
    *_OPEN_MARKERS,
    _OTHER_OPEN,
    *_CLOSE_MARKERS,
    _PLACEHOLDER_OPEN,
    "<s>",
)
# The first character of a control string, whether backslashes follow it or not.
_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(text[0])}(?=\\*+{re.escape(text[1:])})" for text in CONTROL_STRINGS
)


def escape(text: Column) -> Column:
    """``text`` with no control string left in it."""
    return F.regexp_replace(text, f"(?=[<\\[])({_CONTROL_START_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, rf"(?=[<\[])({_CONTROL_START_PATTERN})\\", "$1")


def text_to_parts(text: Column) -> Column:
    """The ``parts`` of a turn that holds nothing but ``text``."""
    unused = [F.lit(None)] * 5
    return F.array(F.struct(F.lit("text"), text, *unused).cast(PART_TYPE))


@dataclass(frozen=True)
class PartVisitor:
    """Says what each type of part becomes. Subclass it for a model that expands attachments otherwise.

    An attachment whose size is missing, or is not a positive finite number, counts ``unsized_tokens``.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 768
    unsized_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """A struct of ``text``, or of an attachment's ``kind``, ``uri`` and ``tokens``. Unknown types are text."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """The escaped text."""
        return _build_fragment(text=escape(F.coalesce(part["text"], F.lit(""))))

    def visit_image(self, part: Column) -> Column:
        """A token for each patch that the image touches."""
        across, down = (
            F.ceil(_valid_size_or_null(part[side]) / self.patch_pixels)
            for side in ("width", "height")
        )
        return self._attachment(part, across * down)

    def visit_audio(self, part: Column) -> Column:
        """Tokens in proportion to the duration."""
        return self._attachment(
            part, F.ceil(_valid_size_or_null(part["seconds"]) * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        """The same number of tokens for each page."""
        return self._attachment(
            part, _valid_size_or_null(part["pages"]).cast("long") * self.tokens_per_page
        )

    def _attachment(self, part: Column, tokens: Column) -> Column:
        return _build_fragment(
            kind=part["type"],
            uri=part["uri"],
            tokens=F.coalesce(tokens, F.lit(self.unsized_tokens)),
        )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_row: int | None = 1024,
) -> DataFrame:
    """Render conversations, with a loss mask over what the assistant says.

    Args:
        turns: Has ``conv_id``, ``turn``, ``role`` and ``parts``, a list of ``PART_TYPE``. Other columns are
            ignored, whatever their names.
        turns_per_row: Turn ``n`` goes to segment ``n // turns_per_row``, so that an endless conversation is
            shared among tasks. With ``None``, each conversation is one row and must fit an executor's memory.

    Returns:
        Per conversation and ``segment``: ``n_turns``; ``text``; ``loss_spans``, a list of ``(start, length)``
        in code points from 0; ``attachments``, a list of ``(number, kind, uri, tokens, start)`` in the order
        of their placeholders; and ``attachment_tokens``, their sum. An empty table gives no rows.

    Every row is a turn, also a repeated one. Rows are ordered by ``turn``, null last, then by role and parts.
    A null role, text, part or list of parts is empty. Rows without a ``conv_id`` form one conversation, and
    rows without a ``turn`` one segment. No text is shortened.
    """
    segment = (
        F.floor(F.col("turn") / turns_per_row)
        if turns_per_row
        else F.lit(0).cast("long")
    )
    row = ["conv_id", "segment"]
    ordered = Window.partitionBy(*row).orderBy(
        F.asc_nulls_last("turn"), "role", "parts"
    )
    fragments = (
        turns.select(
            "conv_id",
            segment.alias("segment"),
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            "parts",
        )
        .withColumn("turn_no", F.row_number().over(ordered))
        .withColumn("last_part", F.greatest(F.array_size("parts") - 1, F.lit(0)))
        .select(
            *row,
            "turn_no",
            "role",
            "last_part",
            F.posexplode_outer("parts").alias("part_no", "part"),
        )
        .fillna({"part_no": 0})
        .withColumn("fragment", visitor.visit(F.col("part")))
        .select(*row, "turn_no", "role", "last_part", "part_no", "fragment.*")
    )

    so_far = (
        Window.partitionBy(*row)
        .orderBy("turn_no", "part_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placeholder = F.concat(
        F.lit(_PLACEHOLDER_OPEN),
        "kind",
        F.lit("_"),
        "number",
        F.lit(_PLACEHOLDER_CLOSE),
    )
    opener, closer = _get_role_markers(F.col("role"))
    laid_out = (
        fragments.withColumn("number", F.count("kind").over(so_far))
        .withColumn(
            "head", F.when(F.col("part_no") == 0, opener).otherwise(_PART_SEPARATOR)
        )
        .withColumn(
            "tail", F.when(F.col("part_no") == F.col("last_part"), closer).otherwise("")
        )
        .withColumn(
            "rendered", F.concat("head", F.coalesce("text", placeholder), "tail")
        )
        .withColumn(
            "start",
            F.sum(F.length("rendered")).over(so_far)
            - F.length("rendered")
            + F.length("head"),
        )
        .withColumn("length", F.length("text"))
    )

    def listed(where: Column, *fields: str) -> Column:
        return F.sort_array(F.collect_list(F.when(where, F.struct(*fields))))

    return laid_out.groupBy(*row).agg(
        F.max("turn_no").cast("long").alias("n_turns"),
        F.array_join(
            listed(F.lit(True), "turn_no", "part_no", "rendered")["rendered"], ""
        ).alias("text"),
        listed(
            (F.col("role") == "assistant") & (F.col("length") > 0), "start", "length"
        ).alias("loss_spans"),
        listed(F.isnotnull("kind"), "number", "kind", "uri", "tokens", "start").alias(
            "attachments"
        ),
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """The list of ``(role, text)`` that a formatted conversation holds. Placeholders stay in the text."""
    opener = "|".join(
        [*map(re.escape, _OPEN_MARKERS), rf"{re.escape(_OTHER_OPEN)}[^\]]*+\]"]
    )
    turn = rf"(?s)\G((?:{opener}).*?)(?=[<\[])(?:{'|'.join(map(re.escape, _CLOSE_MARKERS))})"

    def read(opened: Column) -> Column:
        marker = F.concat(F.substring_index(opened, "]", 1), F.lit("]"))
        known = [
            F.when(marker == opening, role)
            for role, (opening, _) in ROLE_MARKERS.items()
        ]
        other = F.url_decode(F.regexp_extract(marker, r"=(.*)\]", 1))
        body = F.substr(opened, F.length(marker) + 1)
        return F.struct(
            F.coalesce(*known, other).alias("role"), unescape(body).alias("text")
        )

    return F.transform(F.regexp_extract_all(text, F.lit(turn), 1), read)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """All of a formatted conversation that lies under its loss mask, unescaped.

    A code point is found by counting from the start of a string. So each span is cut from the chunks that it
    touches and not from the whole text, which keeps the work linear however many turns there are.
    """

    def masked(chunks: Column) -> Column:
        def cut(span: Column) -> Column:
            start, length = span["start"], span["length"]
            touched = F.sequence(
                *(
                    (place / _CHUNK_CHARS).cast("int")
                    for place in (start, start + length)
                )
            )
            nearby = F.array_join(
                F.transform(touched, lambda number: F.get(chunks, number)), ""
            )
            return unescape(F.substr(nearby, start % _CHUNK_CHARS + 1, length))

        return F.array_join(F.transform(loss_spans, cut), "")

    # As the only item of a list, the chunks are computed once instead of once per span.
    return F.transform(
        F.array(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)),
        masked,
    )[0]


def _get_role_markers(role: Column) -> tuple[Column, Column]:
    opener = F.concat(F.lit(_OTHER_OPEN), F.url_encode(role), F.lit("]"))
    closer = F.lit(_OTHER_CLOSE)
    for known, (opening, closing) in ROLE_MARKERS.items():
        opener = F.when(role == known, opening).otherwise(opener)
        closer = F.when(role == known, closing).otherwise(closer)
    return opener, closer


def _valid_size_or_null(value: Column) -> Column:
    return F.when((value > 0) & (value < float("inf")), value)


def _build_fragment(**fields: Column) -> Column:
    types = {"text": "string", "kind": "string", "uri": "string", "tokens": "long"}
    return F.struct(
        *(
            fields.get(name, F.lit(None)).cast(kind).alias(name)
            for name, kind in types.items()
        )
    )
