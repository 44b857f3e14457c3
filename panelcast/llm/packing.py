"""Sum-of-squares packing of tokenised documents into training windows.

Every document becomes its token ids and an end id. Full windows are cut off
first. What remains goes, in the order of arrival, to the open window whose
fill level keeps the sum of squared counts of open windows by level lowest;
the counts and the open windows lie in one array by level. At the end of a
task the emptiest windows are cut up to fill the others, and the last window
is cut at powers of two, so that nothing needs padding.

Each task packs the documents it reads, so no data moves between tasks and a
repeated task gives the same windows.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read
from panelcast.llm.words import flat_bytes, hash_runs, slices

WINDOW, END_ID = 4096, 2
#: Open windows that one task holds before it fills them up from each other.
OPEN_WINDOWS = 2048
#: Runs of characters whose ids one Python worker remembers, and new ones tokenised at once.
KNOWN_RUNS, NEW_RUNS = 1_000_000, 1000
PIECES = "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long"
#: A tokenizer that splits by this pattern never joins what ``_CUTS`` parts.
_SPLIT = json.dumps(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
_SPACE, _LETTER, _MARK, _DIGIT, _QUOTE, _OTHER = range(6)
_KINDS = np.full(256, _OTHER, np.uint8)
for _kind, _characters in ((_MARK, range(33, 127)), (_LETTER, string.ascii_letters.encode()), (_DIGIT, b"0123456789"), (_QUOTE, b"'"), (_SPACE, b" \t\n\r\x0b\x0c")):
    _KINDS[list(_characters)] = _kind
#: Whether text is cut between two kinds of neighbours.
_CUTS = np.zeros((6, 6), bool)
_CUTS[_SPACE, 1:] = _CUTS[1:, _SPACE] = True
_CUTS[_DIGIT, _LETTER : _QUOTE + 1] = _CUTS[_LETTER : _QUOTE + 1, _DIGIT] = True
_CUTS[_LETTER, [_MARK, _QUOTE]] = _CUTS[_MARK, _LETTER] = True


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs that a tokenizer treats one by one."""
    kinds = _KINDS[data]
    lead = np.flatnonzero(data == 0xC3)  # Latin letters with accents, and the signs for times and divided
    lead = lead[~np.isin(data[lead + 1], (0x97, 0xB7))]
    kinds[lead] = kinds[lead + 1] = _LETTER
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = _CUTS[kinds[:-1], kinds[1:]]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    full = kinds[edges[:-1]] != _SPACE
    return edges[:-1][full], edges[1:][full]


class RunEncoder:
    """Token ids of texts, each different run of characters tokenised once
    per worker.

    This holds for tokenizers that drop white space and part letters, digits
    and marks. Others, and texts that hold one of the tokenizer's special
    tokens, are tokenised whole. Ids are little-endian unsigned 32-bit.
    """

    made: dict[str, RunEncoder] = {}

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        self.by_run = _SPLIT in spec and '"</w>"' in spec
        self.folds = '"Lowercase"' in json.dumps(parts["normalizer"])
        self.special = "|".join(re.escape(t["content"]) for t in parts["added_tokens"])
        self._forget()

    @classmethod
    def of(cls, spec: str) -> RunEncoder:
        """The worker's encoder for a tokenizer, kept from task to task."""
        if spec not in cls.made:
            cls.made[spec] = cls(spec)
        return cls.made[spec]

    def _forget(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, keys: np.ndarray, runs: list[str]) -> None:
        """Tokenise new runs, many in one text, and keep their ids by key."""
        ids, sizes = [self.ids], []
        for lo in range(0, len(runs), NEW_RUNS):
            part = runs[lo : lo + NEW_RUNS]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            starts = np.array([start for start, _ in found.offsets], np.int64)
            owner = np.searchsorted(np.cumsum([len(run) + 1 for run in part]), starts, side="right")
            ids.append(np.array(found.ids, "<u4"))
            sizes.append(np.bincount(owner, minlength=len(part)))
        size = np.concatenate(sizes)
        at = np.searchsorted(self.keys, keys)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.keys = np.insert(self.keys, at, keys)
        self.ids = np.concatenate(ids)

    def _by_run(self, texts: pa.Array) -> list[bytes]:
        data, offsets = flat_bytes(texts)
        if self.folds:  # but a capital with an accent of its own may compose differently
            after = np.append(data[1:], 0)
            data = data + np.uint8(32) * ((data >= 65) & (data <= 90) & ((after < 128) | (after == 0xC3)))
        starts, ends = _runs(data, offsets)
        keys, where, which = np.unique(hash_runs(data, starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if len(self.keys) + new.sum() > KNOWN_RUNS:
            self._forget()
            new[:] = True
        if new.any():
            raw = data.tobytes()
            spans = zip(starts[where[new]].tolist(), ends[where[new]].tolist(), strict=True)
            self._learn(keys[new], [raw[a:b].decode() for a, b in spans])
        at = np.searchsorted(self.keys, keys)[which]
        sizes = self.size[at]
        total = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.first[at] - total[:-1], sizes)]
        bounds = total[np.searchsorted(starts, offsets)]
        return [ids[a:b].tobytes() for a, b in itertools.pairwise(bounds.tolist())]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null and empty texts have none."""
        texts = pc.fill_null(texts, "")
        if not self.by_run:
            return [self._whole(text) for text in texts.to_pylist()]
        if not self.special:
            return self._by_run(texts)
        special = pc.match_substring_regex(texts, self.special)
        out = self._by_run(pc.if_else(special, "", texts))
        for k in np.flatnonzero(special.to_numpy(zero_copy_only=False)):
            out[k] = self._whole(texts[k].as_py())
        return out


class Packer:
    """Places pieces (doc_id, start, ids, document's length) in windows."""

    def __init__(self, window: int = WINDOW, first_id: int = 0) -> None:
        self.window, self.next_id = window, first_id
        self.rows: list[tuple] = []
        self._none_open()

    def _none_open(self) -> None:
        self.counts = np.zeros(self.window + 1, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(self.window + 1)]

    def _close(self, pieces: list[tuple]) -> None:
        at = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, ids, total, self.next_id, at))
            at += len(ids) // 4
        self.next_id += 1

    def _put(self, pieces: list[tuple], level: int) -> None:
        if level == self.window:
            self._close(pieces)
        else:
            self.open[level].append(pieces)
            self.counts[level] += 1

    def add(self, doc: int | None, ids: bytes) -> None:
        total, width = len(ids) // 4, 4 * self.window
        whole = len(ids) // width * width
        for at in range(0, whole, width):
            self._close([(doc, at // 4, ids[at : at + width], total)])
        if size := total - whole // 4:
            self._place((doc, whole // 4, ids[whole:], total), size)

    def _place(self, piece: tuple, size: int) -> None:
        room = self.counts[: self.window - size + 1]
        after = 2 * self.counts[size:] + 1  # what a window more at each level adds to the sum of squares
        after[-1] = 0  # full windows are no longer open
        change = np.where(room > 0, after - 2 * room + 1, np.iinfo(np.int64).max)
        change[0] = after[0]  # a new window
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.counts[level] -= 1
        self._put([*pieces, piece], level + size)
        if self.counts.sum() > OPEN_WINDOWS:
            self.fill_up()

    def fill_up(self) -> None:
        """Cut up the emptiest windows to fill the others; one stays open."""
        windows = [(level, pieces) for level in range(self.window) for pieces in self.open[level]]
        self._none_open()
        spare: list[tuple] = []
        while windows:
            level, pieces = windows.pop()  # the fullest
            while level < self.window and (spare or windows):
                if not spare:
                    spare = windows.pop(0)[1]
                doc, start, ids, total = spare.pop()
                fits = 4 * (self.window - level)
                pieces.append((doc, start, ids[:fits], total))
                level += len(pieces[-1][2]) // 4
                if len(ids) > fits:
                    spare.append((doc, start + fits // 4, ids[fits:], total))
            self._put(pieces, level)
        if spare:
            self._put(spare, sum(len(p[2]) for p in spare) // 4)

    def finish(self) -> None:
        """Close all windows; the last one is cut at powers of two."""
        self.fill_up()
        rest = [piece for level in self.open for pieces in level for piece in pieces]
        self._none_open()
        left = sum(len(p[2]) for p in rest) // 4
        while left:
            size, part = 1 << (left.bit_length() - 1), []
            left -= size
            while size:
                doc, start, ids, total = rest.pop(0)
                part.append((doc, start, ids[: 4 * size], total))
                if len(ids) > 4 * size:
                    rest.insert(0, (doc, start + size, ids[4 * size :], total))
                size -= len(part[-1][2]) // 4
            self._close(part)

    def taken(self) -> pa.RecordBatch:
        """The rows of the windows closed since the last call."""
        rows, self.rows = self.rows, []
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack_documents(documents: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents with their places in the windows.

    Columns: doc_id, start (ids of the document before the piece), tokens
    (little-endian unsigned 32-bit ids), doc_tokens (with the end id),
    sequence_id and offset. A null or empty text is its end id alone.
    ``tokenizer`` is the path of a tokenizers JSON file on the driver.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = documents.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, whatever the data's size

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = RunEncoder.of(spec.value)
        end = np.array([end_id], "<u4").tobytes()
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        for batch in slices(batches, 200):
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True):
                packer.add(doc, ids + end)
            yield packer.taken()
        packer.finish()
        yield packer.taken()

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read(spark, folder, "documents"), path)
    return pieces.select(
        "doc_id", "start", F.expr("length(tokens) DIV 4").alias("length"), F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
