"""Format conversations for chat training.

A turn's content is a list of typed parts. A visitor flattens them in order: text
as it is, images, audio and documents as placeholders, with an attachment reference
and the number of tokens that each will take. The template marks turns with control
strings; the same strings inside texts are escaped, so the output can always be read back.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,uri:string,size:long>"
FORMATTED = ("conv_id long, turn long, piece string, loss_start int, loss_end int, n_tokens long, "
             "attachments array<struct<type:string,uri:string,place:int,n_tokens:long>>")

# Control strings: start and end of a turn, and the frame of a placeholder.
START, END, OPEN, CLOSE = "<|turn|>", "<|end|>", "<|part|>", "<|/part|>"
# "<|" begins every control string. Inside texts a backslash parts the two characters, so
# no text holds a control string; a backslash also escapes itself.
_SPECIAL = re.compile(r"\\|(?<=<)\|")
_ESCAPED = re.compile(r"\\(\\|\|)")
_PLACEHOLDER = re.compile(re.escape(OPEN) + ".*?" + re.escape(CLOSE), re.S)


def escape(text: str) -> str:
    """Make control strings in a text harmless; ``unescape`` gives the text back."""
    return _SPECIAL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1], text)


class PartVisitor:
    """Turns typed parts into text and remembers attachments and expanded token counts.

    ``size`` is an image's pixels, an audio clip's milliseconds or a document's
    pages. An image takes one token per 28 x 28 pixels, audio 25 a second, a
    document 600 a page, text about one for four characters; each at least one.
    """

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.attachments: list[dict] = []
        self.n_tokens = 0

    def visit(self, part: dict) -> None:
        kind = part["type"] or "text"
        getattr(self, f"visit_{kind}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        text = part["text"] or ""
        if text:
            # Two texts in a row mustn't make up a control string where they meet.
            parted = text[0] == "|" and self.pieces and self.pieces[-1].endswith("<")
            self.pieces.append(("\\" if parted else "") + escape(text))
        self.n_tokens += math.ceil(len(text) / 4)

    def visit_image(self, part: dict) -> None:
        self._attach(part, (part["size"] or 0) / (28 * 28))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, (part["size"] or 0) / 40)

    def visit_document(self, part: dict) -> None:
        self._attach(part, 600 * (part["size"] or 0))

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown content part type: {part['type']!r}")

    def _attach(self, part: dict, tokens: float) -> None:
        n_tokens = max(1, math.ceil(tokens))
        place = len(self.attachments)
        self.attachments.append({"type": part["type"], "uri": part["uri"], "place": place, "n_tokens": n_tokens})
        self.pieces.append(f"{OPEN}{part['type']} {place}{CLOSE}")
        self.n_tokens += n_tokens


def format_turns(turns: DataFrame) -> DataFrame:
    """Format every turn (conv_id, turn, role, parts) on its own.

    Returns conv_id, turn, ``piece`` (its part of the conversation's training text),
    ``loss_start`` and ``loss_end`` (code points in the piece that the loss covers:
    an assistant's content; empty for others), n_tokens and attachments. A
    conversation's text is its pieces in order, so even a very long one never has to
    fit in one task. A null role is empty; null or empty parts give an empty turn.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                visitor = PartVisitor()
                for part in row["parts"] or []:
                    visitor.visit(part)
                role, body = row["role"] or "", "".join(visitor.pieces)
                head = f"{START}{escape(role)}\n"
                start = len(head)
                rows.append({"conv_id": row["conv_id"], "turn": row["turn"], "piece": f"{head}{body}{END}\n",
                             "loss_start": start, "loss_end": start + (len(body) if role == "assistant" else 0),
                             "n_tokens": visitor.n_tokens, "attachments": visitor.attachments})
            yield pa.RecordBatch.from_pylist(rows, _FORMATTED)

    return turns.select("conv_id", "turn", "role", "parts").mapInArrow(run, FORMATTED)


_FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("turn", pa.int64()), ("piece", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32()),
    ("n_tokens", pa.int64()), ("attachments", pa.list_(pa.struct([
        ("type", pa.string()), ("uri", pa.string()), ("place", pa.int32()), ("n_tokens", pa.int64())])))])


def read_piece(piece: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders aren't text."""
    head, _, body = piece.removeprefix(START).removesuffix(f"{END}\n").partition("\n")
    return unescape(head), unescape(_PLACEHOLDER.sub("", body))


def text_parts(turns: DataFrame) -> DataFrame:
    """Plain turns (conv_id, turn, role, text) as turns of one text part."""
    part = F.struct(F.lit("text").alias("type"), "text", F.lit(None).cast("string").alias("uri"), F.lit(None).cast("long").alias("size"))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role",
                        F.array(part).alias("parts"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and summarise each conversation.

    Returns conv_id, n_turns, turns_sha256 (role and text of every turn, each followed
    by a line feed), loss_chars and loss_sha256 (the text under the loss), and
    formatted_chars. Turns go by number; equal numbers by their formatted text.
    Conversations are sorted and read as a stream, so none has to fit in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row() -> pa.RecordBatch:
            n, turns, loss_chars, loss, chars = state
            return pa.RecordBatch.from_pylist([{
                "conv_id": current[0], "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                "loss_sha256": loss.hexdigest(), "formatted_chars": chars}], _DIGESTS)

        for batch in batches:
            for conv_id, piece, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "piece", "loss_start", "loss_end"))):
                if current != (conv_id,):
                    if current is not None:
                        yield row()
                    current, state = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_piece(piece)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                learned = unescape(_PLACEHOLDER.sub("", piece[start:end]))
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(piece)
        if current is not None:
            yield row()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "piece")
    return ordered.select("conv_id", "piece", "loss_start", "loss_end").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
