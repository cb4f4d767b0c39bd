"""Chat conversations as training text.

A turn's content is a list of typed parts. A visitor goes through the parts in order: text is
escaped, and an image, a recording or a document becomes a placeholder, with a reference to
the attachment and the number of tokens that it will expand to. The template's control
strings cannot occur in escaped text, so a formatted conversation can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import ceil
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.batches import add_columns

PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENT = "struct<type:string,uri:string,place:int,tokens:int>"
TURN, END = "<|im_start|>", "<|im_end|>\n"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|(?:image|audio|document)\|>")


def escape(text: str) -> str:
    """Put a backslash into every "<|", and one more where backslashes already stand between."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


class PartVisitor:
    """Flattens the parts of one turn into text, attachments and the spans of plain text."""

    def __init__(self, patch: int = 28, audio_tokens: float = 25.0, page_tokens: int = 800):
        self.patch, self.audio_tokens, self.page_tokens = patch, audio_tokens, page_tokens
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[dict[str, int]] = []
        self.attachments: list[dict[str, Any]] = []

    def visit(self, part: dict[str, Any] | None) -> None:
        """Dispatch on the part's type; a null part is skipped, an unknown type is an error."""
        if part is not None:
            getattr(self, f"visit_{part['type'] or 'text'}", self.unknown)(part)

    def unknown(self, part: dict[str, Any]) -> None:
        raise ValueError(f"no placeholder for content of type {part['type']!r}")

    def visit_text(self, part: dict[str, Any]) -> None:
        start = self.length
        self.add(escape(part["text"] or ""))
        self.spans.append({"start": start, "end": self.length})

    def visit_image(self, part: dict[str, Any]) -> None:
        self.attach(part, ceil((part["width"] or 0) / self.patch) * ceil((part["height"] or 0) / self.patch))

    def visit_audio(self, part: dict[str, Any]) -> None:
        self.attach(part, ceil((part["seconds"] or 0) * self.audio_tokens))

    def visit_document(self, part: dict[str, Any]) -> None:
        self.attach(part, (part["pages"] or 0) * self.page_tokens)

    def attach(self, part: dict[str, Any], tokens: int) -> None:
        self.attachments.append({"type": part["type"], "uri": part["uri"], "place": self.length, "tokens": max(1, tokens)})
        self.add(f"<|{part['type']}|>")

    def add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(turns: DataFrame, role: str = "role", parts: str = "parts") -> DataFrame:
    """Append to every turn: formatted, loss_spans, attachments and attachment_tokens.

    `parts` is an array of PART. `formatted` is the turn in the template; the turns of a
    conversation are joined in order without anything between. `loss_spans` are the
    characters of `formatted` to learn from: the text parts of the assistant. Places count
    characters of `formatted`. Null roles, parts and texts count as empty.
    """
    def start():
        def one(speaker: str | None, content: list | None) -> tuple:
            visitor = PartVisitor()
            visitor.add(f"{TURN}{_role(speaker or '')}\n")
            for part in content or []:
                visitor.visit(part)
            visitor.add(END)
            return ("".join(visitor.pieces), visitor.spans if speaker == "assistant" else [], visitor.attachments,
                    sum(a["tokens"] for a in visitor.attachments))

        def run(roles: pa.Array, contents: pa.Array) -> list:
            made = [one(*row) for row in zip(roles.to_pylist(), contents.to_pylist(), strict=True)]
            return [[row[i] for row in made] for i in range(4)]

        return run

    return add_columns(turns, [role, parts], "formatted string, loss_spans array<struct<start:int,end:int>>, "
                       f"attachments array<{ATTACHMENT}>, attachment_tokens bigint", start)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in formatted text; placeholders are left out of the text."""
    return [(_read_role(role), unescape(_PLACEHOLDER.sub("", text))) for role, text in _TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame, key: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Per conversation, read back from its formatted turns: n_turns, turns_sha256 (role, newline, text,
    newline for each turn), loss_chars and loss_sha256 (the text to learn from), formatted_chars.

    Turns with equal numbers are ordered by their formatted text. Turns pass through one at a
    time, so a conversation of any length takes constant memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current, state = None, None

        def close() -> None:
            if state:
                done.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

        for batch in batches:
            for conversation, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conversation != current:
                    close()
                    current, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for span in spans:
                    learned = unescape(text[span["start"]:span["end"]])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
            yield rows(done)
            done.clear()
        close()
        yield rows(done)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], kind) for i, kind in enumerate(kinds)], names=names)

    ordered = (formatted.select(F.col(key).cast("bigint").alias("conv_id"), F.col(turn).alias("turn"), "formatted", "loss_spans")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted"))
    return ordered.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def text_parts(text: str) -> F.Column:
    """A text column as a list with one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("uri"), F.lit(None).cast("int").alias("width"),
                            F.lit(None).cast("int").alias("height"), F.lit(None).cast("double").alias("seconds"),
                            F.lit(None).cast("int").alias("pages")))
