"""Chat formatting with a checked round trip.

A turn is written as ``<turn>`` and the role, a line with ``<text>`` and the
text, and a closing line ``</turn>``.  A small deterministic parser reads
formatted text back.  A turn whose reading
differs from its source has control strings in it: they are escaped with a
backslash and the turn is read again, until both are the same.

Conversations are read in order of turn, then role and text.  A null text or
role is empty; repeated rows are turns of their own; rows without conv_id form
one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

CONTROL = re.compile(r"\\*(?:<text>|</turn>)")
ESCAPED = re.compile(r"\\(\\*(?:<text>|</turn>))")
TURN = re.compile(r"<turn>(.*?)\n<text>(.*?)\n</turn>\n", re.DOTALL)
READ = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                  ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(text: str) -> str:
    """Put one more backslash before every control string and the backslashes that lead it."""
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def parse(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """Each turn's role and text, and where its text, still escaped, begins and ends."""
    at = 0
    while at < len(formatted):
        turn = TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn begins at character {at}")
        yield unescape(turn[1]), unescape(turn[2]), turn.start(2), turn.end(2)
        at = turn.end()


def format_turn(role: str, text: str) -> str:
    """The turn as formatted text that parses to exactly this role and text."""
    inner = role, text
    while True:
        formatted = f"<turn>{inner[0]}\n<text>{inner[1]}\n</turn>\n"
        try:
            if [turn[:2] for turn in parse(formatted)] == [(role, text)]:
                return formatted
        except ValueError:
            pass
        if inner != (role, text):
            raise ValueError("escaping did not make the turn readable")
        inner = escape(role), escape(text)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per turn (conv_id, turn, role, text): its place and formatted text, ready to be joined in order.

    ``loss_start`` and ``loss_end`` mark an assistant's text in ``formatted``
    (null for other roles).
    """

    def render(batches):
        for batch in batches:
            rows = zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())
            out = [format_turn(role, text) for role, text in rows]
            marks = [(s, e) if role == "assistant" else (None, None) for t in out for role, _, s, e in parse(t)]
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch.column("conv_id"), "turn": batch.column("turn"), "place": batch.column("place"),
                "formatted": pa.array(out, pa.string()),
                "loss_start": pa.array([s for s, _ in marks], pa.int64()),
                "loss_end": pa.array([e for _, e in marks], pa.int64())})

    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    order = F.struct(F.col("turn").cast("long").alias("turn"), role, text).alias("place")
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), order, role, text)
            .mapInArrow(render, "conv_id long, turn long, place struct<turn: long, role: string, text: string>, "
                                "formatted string, loss_start long, loss_end long"))


class _Reading:
    """Digests of one conversation, fed turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        for role, text, _, _ in parse(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        if start is not None:
            masked = unescape(formatted[start:end])
            self.loss_chars += len(masked)
            self.loss.update(masked.encode())
        self.formatted_chars += len(formatted)

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(),
                "formatted_chars": self.formatted_chars}


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted turns again: per conversation its turns, digests of them and of the text under the loss mask.

    Turns stream through in order, so a conversation of any length needs the
    memory of one turn.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def read(batches):
        now = None
        for batch in batches:
            done = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if now is None or row[0] != now.conv_id:
                    if now is not None:
                        done.append(now.row())
                    now = _Reading(row[0])
                now.add(*row[1:])
            if done:
                yield pa.RecordBatch.from_pylist(done, READ)
        if now is not None:
            yield pa.RecordBatch.from_pylist([now.row()], READ)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(read, schema))
