"""Packing tokenized documents into training sequences of a fixed length.

Bounded-space online best fit: a task keeps a fixed number of sequences open.
A bitset has one bit per amount of free space, set while some open sequence has
just that much, so the tightest sequence that a piece fits is one lookup. When
a new sequence is needed and all are in use, the fullest is closed. A piece's
place is known when it is placed, so memory never follows the input.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textarrays import TextRun, distinct, grouped, text_runs
from tidemark.workers import returning_memory, ship_package

SEQUENCE_LENGTH = 2048
OPEN_SEQUENCES = 65_536

# Pieces are placed in groups of this many, largest first, or fewer if their rows take more memory than this.
GROUP_PIECES = 65_536
GROUP_BYTES = 1 << 25

# Words whose ids a task remembers.
_REMEMBERED_WORDS = 1_000_000


@lru_cache(maxsize=2)
def _encoder(definition: str) -> "WordEncoder":
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # names of special tokens inside a text are ordinary text
    return WordEncoder(tokenizer)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places where byte-level BPE always starts a new token, whatever the text.

    These are white space after a visible character, punctuation (but for the
    apostrophe) after a letter, and a visible character after a line break that
    itself follows a visible character.
    """
    at = np.arange(2, len(data) - 1)
    here, before, lead, after = data[2:-1], data[1:-2], data[:-3], data[3:]
    # ASCII, or a letter of two bytes; other characters might be white space.
    visible = ((before > 0x20) & (before < 0x7F)) | ((before >= 0x80) & (lead >= 0xC3) & (lead < 0xE0))
    line = visible & (here == 0x0A) & (after > 0x20) & (after < 0x7F)
    letter = ((before | 0x20) >= 0x61) & ((before | 0x20) <= 0x7A)
    mark = letter & (here > 0x20) & (here < 0x40) & (here != 0x27) & ~((here >= 0x30) & (here <= 0x39))
    return np.concatenate((at[(visible & (here == 0x20)) | line | mark], at[line] + 1))


class WordEncoder:
    """Encodes many texts at once, each distinct word only once.

    A text's ids are those of its parts when it is cut where a new token starts
    anyway. Words repeat, parts therefore come mostly from memory.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        # Hashes of known parts in ascending order, and where each one's ids are.
        self.known = np.zeros(0, dtype=np.uint64)
        self.slots = np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int64)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash among the known ones, and whether it is there."""
        at = np.searchsorted(self.known, hashes)
        there = at < len(self.known)
        there[there] = self.known[at[there]] == hashes[there]
        return at, there

    def _learn(self, hashes: np.ndarray, at: np.ndarray, parts: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        slots = np.arange(len(self.ends) - 1, len(self.ends) - 1 + len(found), dtype=np.int32)
        self.known, self.slots = np.insert(self.known, at, hashes), np.insert(self.slots, at, slots)
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), dtype=np.uint32)))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found])))

    def encode(self, run: TextRun) -> list[np.ndarray]:
        """The ids of each text of a run."""
        data = run.data
        if not len(data):
            return [np.zeros(0, dtype=np.uint32)] * len(run)
        start = distinct(np.concatenate((_cuts(data), run.bounds[:-1][run.bounds[:-1] < len(data)])))
        end = np.append(start[1:], len(data))
        hashes, first, part = grouped(run.hashes(start, end))
        if len(self.known) > _REMEMBERED_WORDS:
            self._forget()
        at, there = self._find(hashes)
        if not there.all():
            raw, new = data.tobytes(), first[~there]
            parts = [raw[i:j].decode() for i, j in zip(start[new].tolist(), end[new].tolist())]
            self._learn(hashes[~there], at[~there], parts)
            at, _ = self._find(hashes)
        slot = self.slots[at][part]
        low, count = self.ends[slot], self.ends[slot + 1] - self.ends[slot]
        total = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(low - total[:-1], count) + np.arange(total[-1])]
        bounds = total[np.searchsorted(start, run.bounds)]
        return [ids[i:j] for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _cutter(definition: Broadcast, id_col: str, length: int, end_id: int, keep_ids: bool):
    """Pieces of each text's ids. Those of a run of texts are handed over before the next run is encoded."""

    def cut(batches):
        encoder = _encoder(definition.value)
        for batch, run in ((batch, run) for batch in batches for run in text_runs(batch.column(1))):
            source, rows, kept = [], [], []
            for k, ids in enumerate(encoder.encode(run), run.first):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                low, high = 0, len(ids) % length or length
                if len(ids) <= length:
                    high = len(ids)
                piece = 0
                while low < len(ids):
                    own = ids[low:high]
                    source.append(k)
                    rows.append((piece, low, len(own), zlib.crc32(own.tobytes())))
                    if keep_ids:
                        kept.append(own.astype(np.int32))
                    piece, low, high = piece + 1, high, high + length
            numbers = np.array(rows, dtype=np.int64).reshape(-1, 4)
            columns = [batch.column(0).take(pa.array(source, pa.int64())), pa.array(numbers[:, 0].astype(np.int32))]
            columns += [pa.array(numbers[:, i]) for i in (1, 2, 3)]
            names = [id_col, "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return cut


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    keep_ids: bool = False,
) -> DataFrame:
    """Token ids of each document, cut into pieces of at most ``length`` ids.

    A document is its text's ids and then ``end_id``; a null or empty text is
    ``end_id`` alone. Only documents longer than ``length`` are cut: all pieces
    are full but the first, which takes what is over. Returns one row per piece:
    ``id_col``, ``piece`` (from 0), ``start`` (ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers) and,
    with ``keep_ids``, the ``ids``. Repeated rows give repeated pieces.

    ``tokenizer_file`` is the ``tokenizers`` JSON file of a byte-level BPE without
    normalizer or added leading space. It is read here and sent
    to the tasks (a few MB), so workers need no copy of it.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[id_col].dataType.simpleString()

    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(id_col, text_col).mapInArrow(returning_memory(_cutter(definition, id_col, length, end_id, keep_ids)), schema)


class OpenSequences:
    """The open sequences of one task, found by free space."""

    def __init__(self, length: int, most: int):
        self.length, self.most, self.open, self.made = length, most, 0, 0
        self.bits = 0
        self.by_space: list[list[int]] = [[] for _ in range(length + 1)]

    def _take(self, space: int) -> int:
        sequences = self.by_space[space]
        sequence = sequences.pop()
        if not sequences:
            self.bits ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``size`` tokens."""
        fitting = self.bits >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            sequence, space = self.made, self.length
            self.made += 1
            if self.open == self.most and size < self.length:
                self._take((self.bits & -self.bits).bit_length() - 1)
        left = space - size
        if left:
            if not self.by_space[left]:
                self.bits |= 1 << left
            self.by_space[left].append(sequence)
            self.open += 1
        return sequence, self.length - space


def pack(
    pieces: DataFrame, size_col: str = "length", length: int = SEQUENCE_LENGTH, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """Give every row of ``size_col`` tokens a place in a sequence of ``length`` tokens.

    Adds ``sequence_id`` (unique, not consecutive) and ``offset`` (tokens before
    it in its sequence, without gaps). Sizes must be 1 to ``length``. Rows are
    spread evenly over tasks that each fill sequences of their own; adaptive
    execution makes only as many tasks as the rows' size asks for. Pieces come
    in an order fixed by a hash, so a repeated task gives the same places.
    """
    ship_package(pieces.sparkSession)
    clash = {"sequence_id", "offset"} & set(pieces.columns)
    if clash:
        pieces = pieces.drop(*clash)

    def fill(batches):
        task = TaskContext.get().partitionId() << 40
        bins = OpenSequences(length, open_sequences)
        for table in _groups(batches):
            sizes = table.column(size_col).to_numpy()
            order = np.argsort(-sizes, kind="stable")
            places = np.empty((len(sizes), 2), dtype=np.int64)
            places[order] = [bins.place(n) for n in sizes[order].tolist()]
            table = table.append_column("sequence_id", pa.array(places[:, 0] + task))
            yield from table.append_column("offset", pa.array(places[:, 1])).to_batches()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    plain = [F.col(f"`{c}`") for c, kind in pieces.dtypes if "map<" not in kind and "variant" not in kind]
    return (
        pieces.hint("rebalance")
        .sortWithinPartitions(F.xxhash64(*plain))
        .mapInArrow(returning_memory(fill), f"{schema}, sequence_id long, offset long")
    )


def _groups(batches):
    """Arrow batches joined into tables of about ``GROUP_PIECES`` rows or ``GROUP_BYTES`` bytes."""
    held, rows, size = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        size += batch.nbytes
        if rows >= GROUP_PIECES or size >= GROUP_BYTES:
            yield pa.Table.from_batches(held)
            held, rows, size = [], 0, 0
    if rows:
        yield pa.Table.from_batches(held)
