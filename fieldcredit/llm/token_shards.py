"""Token shards: each file holds the ids of many documents as a wavelet matrix.

A wavelet matrix stores the ids bit by bit, the highest bit first. Each plane holds one bit of
every id; after it, ids with a 0 go before those with a 1. With the stored counts of ones before
every 64th word of a plane, one compressed file answers what id stands at a place, how often an id
occurs in a range and where it occurs, and gives all ids back.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .shared_files import create, kept, new_folder, one_file_each, opened

END_ID = 2
SHARD_TOKENS = 1 << 23
CACHED_WORDS = 500_000
MAGIC = b"WMT2"
#: Words of a plane, 64 bits each, between two stored counts of ones.
COUNTED_WORDS = 64
TAIL = b".,!?;:#$%&*|"

SHARDS = "path string, part long, place long, tokens long"


class WaveletMatrix:
    """Ids as bit planes with rank and select."""

    def __init__(self, size: int, planes: list[tuple[np.ndarray, int]], ones: list[np.ndarray]):
        """Each plane's words and number of zeros, and the ones before every block of its words."""
        self.size, self.planes, self.ones = size, planes, ones

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        ids = ids.astype(np.uint16) if len(ids) and ids.max() < 1 << 16 else ids
        planes, counts = [], []
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = (ids >> bit) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(ids) // 64 + 1, "<u8")
            words.view(np.uint8)[:len(packed)] = packed
            rest = ids[~ones]
            planes.append((words, len(rest)))
            blocks = np.add.reduceat(np.bitwise_count(words), np.arange(0, len(words), COUNTED_WORDS), dtype=np.int64)
            counts.append(np.cumsum(blocks) - blocks)
            ids = np.concatenate([rest, ids[ones]])
        return cls(len(ids), planes, counts)

    def _rank(self, level: int, place: int) -> int:
        """Ones of a plane before a place."""
        word, bit = divmod(place, 64)
        block, words = word // COUNTED_WORDS, self.planes[level][0]
        between = int(np.bitwise_count(words[block * COUNTED_WORDS:word]).sum())
        return int(self.ones[level][block]) + between + (int(words[word]) & ((1 << bit) - 1)).bit_count()

    def _down(self, level: int, place: int, one: int) -> int:
        ones = self._rank(level, place)
        return self.planes[level][1] + ones if one else place - ones

    def __getitem__(self, place: int) -> int:
        found = 0
        for level, (words, _) in enumerate(self.planes):
            one = int(words[place // 64]) >> place % 64 & 1
            found, place = found << 1 | one, self._down(level, place, one)
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            one = token >> (len(self.planes) - 1 - level) & 1
            start, end = self._down(level, start, one), self._down(level, end, one)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` up to ``end``."""
        start, end = self._range(token, start, self.size if end is None else end)
        return end - start

    def find(self, token: int, nth: int = 0) -> int:
        """The place of the occurrence ``nth`` (from 0) of ``token``; -1 if there is none."""
        start, end = self._range(token, 0, self.size)
        if not 0 <= nth < end - start:
            return -1
        place = start + nth
        for level in reversed(range(len(self.planes))):
            words, zeros = self.planes[level]
            one = place >= zeros
            wanted = place - zeros if one else place
            ones = self.ones[level]
            before = ones if one else np.arange(len(ones)) * (64 * COUNTED_WORDS) - ones
            block = int(np.searchsorted(before, wanted, "right")) - 1
            first = block * COUNTED_WORDS
            bits = np.unpackbits(words[first:first + COUNTED_WORDS].view(np.uint8), bitorder="little") == one
            place = first * 64 + int(np.flatnonzero(bits)[wanted - before[block]])
        return place

    def ids(self) -> np.ndarray:
        """All ids, from the lowest plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        found = np.zeros(self.size, kind)
        for bit, (words, zeros) in enumerate(reversed(self.planes)):
            ones = np.unpackbits(words.view(np.uint8), count=self.size, bitorder="little").view(bool)
            above = np.empty(self.size, kind)
            above[~ones] = found[:zeros]
            above[ones] = found[zeros:] | kind(1 << bit)
            found = above
        return found


def write_shard(out: pa.NativeFile, keys: list[int | None], lengths: list[int], ids: np.ndarray) -> None:
    """Header, document keys and lengths, then the planes and their counts of ones, each part compressed by itself."""
    matrix = WaveletMatrix.of(ids)
    pack = zstandard.ZstdCompressor(level=1).compress
    known = np.array([k is not None for k in keys], np.uint8)
    parts = [(x.tobytes(), 0) for x in (known, np.array([k or 0 for k in keys], "<i8"), np.array(lengths, "<i8"))]
    out.write(MAGIC + struct.pack("<QQQ", len(keys), len(ids), len(matrix.planes)))
    for counts, (words, zeros) in zip(matrix.ones, matrix.planes):
        parts += [(words.tobytes(), zeros), (counts.astype("<i8").tobytes(), 0)]
    for data, extra in parts:
        packed = pack(data)
        out.write(struct.pack("<QQ", len(packed), extra) + packed)


def read_shard(source: pa.NativeFile) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """Document keys, their lengths in ids, and the matrix of all ids."""
    if source.read(4) != MAGIC:
        raise ValueError("not a token shard")
    _, size, levels = struct.unpack("<QQQ", source.read(24))

    def part() -> tuple[bytes, int]:
        length, extra = struct.unpack("<QQ", source.read(16))
        return zstandard.ZstdDecompressor().decompress(source.read(length)), extra

    known, keys, lengths = (np.frombuffer(part()[0], kind) for kind in (np.uint8, "<i8", "<i8"))
    planes, counts = [], []
    for _ in range(levels):
        data, zeros = part()
        planes.append((np.frombuffer(data, "<u8"), zeros))
        counts.append(np.frombuffer(part()[0], "<i8"))
    return [int(k) if there else None for k, there in zip(keys, known)], lengths, WaveletMatrix(size, planes, counts)


class WordIds(dict):
    """The ids of a word, as bytes of unsigned 32-bit integers.

    For tokenizers that never join text across white space, so that a text's ids are those of
    its words. Plain words skip the stages that would leave them as they are.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.normalizer = self.tokenizer.normalizer

    def ends_in_letter(self, word: str) -> bool:
        """Whether the tokenizer sees a letter at the word's end, not an accent that it has parted from one."""
        seen = self.normalizer.normalize_str(word) if self.normalizer else word
        return seen[-1:].isalpha()

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(TAIL)
        text = word.decode()
        if core and core != word and self.ends_in_letter(core.decode()):
            found = self[core] + self[word[len(core):]]
        elif re.fullmatch(rb"[a-z]+", word):
            found = np.array([t.id for t in self.model.tokenize(text)], "<u4").tobytes()
        else:
            found = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        if b"<|" not in text:  # else upper case might hide a special token
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(1)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def write_shards(documents: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all texts in ascending doc_id order as shards in ``folder``; list them.

    ``tokenizer`` is the path of a definition whose tokens never cross white space and that
    lower-cases. Each document ends with ``end_id``; a null text has nothing else. Null ids come
    first, repeated ids beside each other. A shard has 8 million ids, or one longer document.
    """
    with open(tokenizer, encoding="utf-8") as source:
        definition = documents.sparkSession.sparkContext.broadcast(source.read())
    order = ["doc_id", F.xxhash64("text")]
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("path", pa.string()), ("part", pa.int64()), ("place", pa.int64()), ("tokens", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(definition.value)
        keys, parts, lengths, part, place = [], [], [], None, 0

        def shard() -> pa.RecordBatch:
            path, out = create(folder, ".tokens")
            ids = np.frombuffer(b"".join(parts), "<u4")
            with out:
                write_shard(out, keys, lengths, ids)
            row = {"path": path, "part": part, "place": place, "tokens": len(ids)}
            for x in (keys, parts, lengths):
                x.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for key, text, part in zip(batch.column("doc_id").to_pylist(), texts, batch.column("part").to_pylist()):
                ids = words.encode(text.as_py() or b"") + end
                keys.append(key)
                parts.append(ids)
                lengths.append(len(ids) // 4)
                if sum(lengths[-1:]) >= SHARD_TOKENS or len(parts) % 256 == 0 and sum(lengths) >= SHARD_TOKENS:
                    yield shard()
                    place += 1
            if len(words) > CACHED_WORDS:
                words.clear()
        if keys:
            yield shard()

    ordered = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.withColumn("part", F.spark_partition_id().cast("long")).mapInArrow(write, SHARDS)


def read_shards(shards: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the shards, in which ``start`` runs on from shard to shard."""
    earlier = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with opened(path) as source:
                    keys, lengths, matrix = read_shard(source)
                ids, ends = matrix.ids(), np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - n:end].astype("<u4")) for end, n in zip(ends, lengths)]
                yield pa.record_batch({
                    "doc_id": pa.array(keys, pa.int64()), "start": pa.array(start + ends - lengths),
                    "n_tokens": pa.array(lengths), "ids_crc32": pa.array(sums, pa.int64())})

    return one_file_each(placed.select("path", "start")).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``documents`` as token shards, then read back where each document lies and its checksum."""
    work = new_folder(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_shards(kept(write_shards(documents, tokenizer, work), f"{work}/shards"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the shards."""
    return tokenized(spark, spark.read.parquet(f"{folder}/documents.parquet"))
