r"""Conversations as training text, and back.

A turn reads ``### role: text</turn>`` and a line break. Where a text holds such a mark itself, the
backslashes before the mark are doubled and one more is put there; elsewhere texts stay as they are.
Every rendered turn is parsed again. A text that doesn't come back as it was is escaped until it does.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared_files import create, one_file_each, opened

CLOSE = "</turn>"
LEARNED = ("assistant",)
#: Characters after which a conversation goes on in another row, and texts held before they are written.
PART_CHARS = 1 << 24
HELD_CHARS = 1 << 22

_HEAD = re.compile(r"### ([^#:<\n\\]*+): ")
#: A run of backslashes with the mark, or the end of the text, that it stands before.
_MARK = re.compile(r"(?<!\\)(\\*+)(</turn>|### [^#:<\n\\]*+:|\Z)")
_UNSAFE = re.compile(r"[#:<\n\\%]")

FORMATTED = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
                       ("learned", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
FILES = "path string, rows long"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def head(role: str) -> str:
    return f"### {_UNSAFE.sub(lambda m: f'%{ord(m[0]):02x}', role)}: "


def escaped(text: str) -> str:
    return _MARK.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def read_turn(text: str, place: int = 0) -> tuple[str, str, int, int] | None:
    """(role, text, where its escaped form ends, where the turn ends) of the turn at ``place``; None if there is none."""
    start = _HEAD.match(text, place)
    if not start:
        return None
    role = re.sub("%(..)", lambda m: chr(int(m[1], 16)), start[1])
    plain, done = [], start.end()
    for mark in _MARK.finditer(text, done):
        plain.append(text[done:mark.end(1) - (len(mark[1]) + 1) // 2])
        if len(mark[1]) % 2 == 0:
            ends = mark[2] == CLOSE and text.startswith("\n", mark.end())
            return (role, "".join(plain), mark.end(1), mark.end() + 1) if ends else None
        plain.append(mark[2])
        done = mark.end()
    return None


def unescaped(text: str) -> str:
    """The text that an escaped one, cut out of its turn, stands for."""
    return _MARK.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn, and where the text lies in it. What the parser makes of it equals role and text."""
    start, body = head(role), text
    while True:
        turn = f"{start}{body}{CLOSE}\n"
        if read_turn(turn) == (role, text, len(turn) - len(CLOSE) - 1, len(turn)):
            return turn, len(start), len(start) + len(body)
        if body != text:
            raise ValueError("an escaped turn does not parse to its source")
        body = escaped(text)


def _parts(turns: Iterable[tuple], learned: tuple) -> Iterator[dict]:
    """Rows of ``FORMATTED`` from (conv_id, role, text) in order."""
    key, part, pieces, spans, size = None, 0, [], [], 0

    def row() -> dict:
        return {"conv_id": key, "part": part, "text": "".join(pieces), "learned": spans}

    for conversation, role, text in turns:
        if pieces and (conversation != key or size >= PART_CHARS):
            yield row()
            part = part + 1 if conversation == key else 0
            pieces, spans, size = [], [], 0
        key = conversation
        turn, start, end = render_turn(role, text)
        if role in learned:
            spans.append({"start": size + start, "end": size + end})
        pieces.append(turn)
        size += len(turn)
    if pieces:
        yield row()


def write_chats(conversations: DataFrame, folder: str, learned: tuple = LEARNED) -> DataFrame:
    """Write rows (conv_id, turn, role, text) as training text to Parquet files in ``folder``; list the files.

    A file's rows are (conv_id, part, text, learned): the turns by number, nulls first, equal numbers by
    role and text, and the spans (code points) of the texts to learn, those of ``learned`` roles. A null
    role or text is an empty one; repeated rows are turns like others; rows without a conv_id are one
    conversation. A conversation goes on in another part after 16 million characters, in the same file,
    so that memory holds one part, however long it is.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (turn for b in batches for turn in zip(*(b.column(x).to_pylist() for x in ("conv_id", "role", "text"))))
        out, held, size, rows = None, [], 0, 0
        for row in _parts(turns, learned):
            if out is None:
                path, stream = create(folder, ".parquet")
                out = pq.ParquetWriter(stream, FORMATTED, compression="zstd")
            held.append(row)
            size += len(row["text"])
            rows += 1
            if size >= HELD_CHARS:
                out.write_table(pa.Table.from_pylist(held, FORMATTED))
                held, size = [], 0
        if out:
            if held:
                out.write_table(pa.Table.from_pylist(held, FORMATTED))
            out.close()
            stream.close()
            yield pa.record_batch({"path": [path], "rows": [rows]})

    columns = conversations.select("conv_id", "turn", *(F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")))
    return (columns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(write, FILES))


class _Digest:
    """What the parts of one conversation say, read one after another."""

    def __init__(self, key: int | None):
        self.key, self.turns, self.chars, self.loss_chars = key, 0, 0, 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, learned: list[dict]) -> None:
        place = 0
        while place < len(text):
            turn = read_turn(text, place)
            if turn is None:
                raise ValueError(f"conversation {self.key}: no turn at character {self.chars + place}")
            role, said, _, place = turn
            self.said.update(f"{role}\n{said}\n".encode())
            self.turns += 1
        for span in learned:
            said = unescaped(text[span["start"]:span["end"]])
            self.loss.update(said.encode())
            self.loss_chars += len(said)
        self.chars += len(text)

    def row(self) -> dict:
        return {"conv_id": self.key, "n_turns": self.turns, "turns_sha256": self.said.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}


def chat_digests(files: DataFrame) -> DataFrame:
    """Per conversation in the files that ``path`` names: turns, and digests of what they and the learned spans say.

    ``turns_sha256`` covers role, line break, text, line break of each turn as the parser finds them;
    ``loss_sha256`` the learned texts, unescaped. Text that the grammar doesn't allow is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for b in batches for path in b.column("path").to_pylist()):
            digest = None
            with opened(path) as source:
                for batch in pq.ParquetFile(source).iter_batches(256):
                    found = []
                    for row in batch.to_pylist():
                        if digest is None or row["part"] == 0:
                            found += [digest.row()] if digest else []
                            digest = _Digest(row["conv_id"])
                        digest.add(row["text"], row["learned"])
                    if found:
                        yield pa.RecordBatch.from_pylist(found, _digests)
            if digest:
                yield pa.RecordBatch.from_pylist([digest.row()], _digests)

    return one_file_each(files.select("path")).mapInArrow(read, DIGESTS)


_digests = pa.schema([(x.split()[0], pa.int64() if x.endswith("long") else pa.string()) for x in DIGESTS.split(", ")])
