"""Token sequences of one length, packed from whole documents with hardly any cut.

Each task tokenizes its own documents and packs them share by share, so no row moves
between tasks. Documents longer than a sequence first give off full ones. What remains
of a share is divided by Karmarkar-Karp differencing: the two partial partitions with
the largest imbalance are merged, the fullest window of one with the emptiest of the
other, until one partition is left whose windows are nearly equal. If one of them
exceeds the capacity, the number of windows rises and the share is divided again.

The emptiest windows then fill the gaps of the others; only their documents are cut. The
tokens still left become sequences whose lengths are powers of two, which need no
padding, so every other sequence is full.

Null and empty texts give their end token alone. Rows are packed one by one: repeated
rows and ids, and rows without an id, each keep their own pieces. Other columns are not
read. An empty table gives no pieces. Documents stay in the order of their partition,
about ``WINDOWS`` sequences at a time; shuffle them first if neighbours should part.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import text_arrays as ta
from wattline.llm.common import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096
END_TOKEN = 2
#: Sequences in one share, about.
WINDOWS = 128
#: Neighbouring documents are divided as one until they have this many tokens.
LEAST_ITEM = 64
#: Characters of new words remembered before those not met since the last time are forgotten.
REMEMBERED = 8_000_000
#: Bytes of text in which each word is looked up once, and new words encoded together.
SLICE_BYTES = 4 << 20
LEARNED = 500
ID_BYTES = 4


class WordTokens(dict):
    """Little-endian 32-bit token ids of words.

    The tokenizer must ignore case and white space, and never join letters with what is not one.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread for one task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.of_plain = Tokenizer.from_file(path)
        self.of_plain.normalizer = None  # it changes no ASCII in lower case
        suffix = self.tokenizer.model.end_of_word_suffix
        self.is_end = np.zeros(self.tokenizer.get_vocab_size(), np.bool_)
        self.is_end[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.earlier: dict[str, bytes] = {}
        self.held = 0

    def ids(self, text: str) -> np.ndarray:
        tokenizer = self.of_plain if text.isascii() and text.islower() else self.tokenizer
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def __missing__(self, word: str) -> bytes:
        found = self.earlier.get(word)
        self[word] = found = self.ids(word).tobytes() if found is None else found
        return found

    def learn(self, words: list[str]) -> None:
        """Encode words of letters together, which is faster. Each has one end at least; with no more in all, they tell them apart."""
        ids = self.ids(" ".join(words))
        ends = np.flatnonzero(self.is_end[ids]) + 1
        if len(ends) == len(words):
            data, ends = ids.tobytes(), (ends * ID_BYTES).tolist()
            self.update(zip(words, [data[a:b] for a, b in zip([0, *ends], ends)]))

    def of_words(self, words: list[str]) -> list[bytes]:
        """The ids of different words; new ones are put together from their letters and the stops after them."""
        found = list(map(self.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        stems = [words[i].rstrip(".,;:!?") for i in missing]
        # in lower case if all tokenizers agree on what that is
        stems = [w.lower() if w.isascii() else w for w in stems]
        new = [w for w in set(stems) if w not in self and w not in self.earlier and w.isalpha()]
        for plain in (True, False):
            some = [w for w in new if w.isascii() == plain]
            for i in range(0, len(some), LEARNED):
                self.learn(some[i:i + LEARNED])
        for i, letters in zip(missing, stems):
            word = words[i]
            if letters == word or not letters.isalpha():
                found[i] = self[word]
            else:
                found[i] = self[word] = self[letters] + self[word[len(letters):]] if len(letters) < len(word) else self[letters]
        self.held += sum(map(len, new)) + sum([len(words[i]) for i in missing])
        if self.held > REMEMBERED:
            self.earlier, self.held = dict(self), 0
            self.clear()
        return found

    def of_texts(self, part: ta.Slice) -> list[np.ndarray]:
        """The token ids of each text of a slice. Words that recur in the slice are looked up once."""
        starts, ends, rows = ta.words(part, ta.WHITE_SPACE)
        _, first, which = np.unique(ta.span_hashes(part.data, starts, ends), return_index=True, return_inverse=True)
        same = first[which]
        length = ends - starts
        if (length[same] != length).any() or not ta.same_bytes(part.data, starts[same], starts, length).all():
            first = which = np.arange(len(starts))  # two words share a hash
        data = part.data.tobytes()
        found = self.of_words([data[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())])
        last = np.cumsum([len(ids) // ID_BYTES for ids in found], dtype=np.int64)
        begin = np.append(0, last)[:-1]
        ids = ta.spans(np.frombuffer(b"".join(found), "<u4"), begin[which], last[which])
        tokens = np.append(0, np.cumsum((last - begin)[which]))
        return np.split(ids, tokens[np.searchsorted(rows, np.arange(1, part.rows))])


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One memory for all tasks of a Python worker."""
    return WordTokens(path)


class Piece(NamedTuple):
    """A run of tokens of one document: the document's number in its share, first token and length."""
    doc: int
    start: int
    length: int


def divide(sizes: list[int], windows: int) -> np.ndarray:
    """The window of each item, by differencing; the sums of the windows are nearly equal."""
    heap = []
    for item, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, item, sums))
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, one, fuller = heapq.heappop(heap)
        _, other, emptier = heapq.heappop(heap)
        sums = fuller + emptier[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        merges.append((one, other, order))
        heapq.heappush(heap, (-int(sums[0]), len(sizes) + len(merges) - 1, sums))
    places = {heap[0][1]: np.arange(windows)} if heap else {}
    for node in range(len(merges) - 1, -1, -1):
        one, other, order = merges[node]
        place = np.empty(windows, np.int64)
        place[order] = places.pop(len(sizes) + node)
        places[one], places[other] = place, place[::-1]
    return np.array([places[item][0] for item in range(len(sizes))], np.int64)


def near_equal_windows(items: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Windows within the capacity, fullest first, that hold all items uncut; their number rises until none is too full."""
    sizes = [sum(p.length for p in item) for item in items]
    count = -(-sum(sizes) // capacity)
    while True:
        window = divide(sizes, count)
        loads = np.bincount(window, sizes, count)
        if loads.max(initial=0) <= capacity:
            break
        count += 1
    found = [[] for _ in range(count)]
    for item, number in zip(items, window):
        found[number] += item
    return [found[i] for i in np.argsort(-loads, kind="stable")]


def cut(filler: list[Piece], length: int) -> list[Piece]:
    """Take ``length`` tokens off the end of ``filler``, a stack of pieces."""
    taken = []
    while length:
        last = filler.pop()
        part = min(length, last.length)
        taken.append(Piece(last.doc, last.start, part))
        if part < last.length:
            filler.append(Piece(last.doc, last.start + part, last.length - part))
        length -= part
    return taken


def sequences_of(lengths: list[int], capacity: int = CAPACITY) -> list[list[Piece]]:
    """The pieces of each sequence for documents of these lengths."""
    full, items = [], []
    small = 0
    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        full += [[Piece(doc, start, capacity)] for start in range(0, whole, capacity)]
        if rest := length - whole:
            if small and small + rest <= LEAST_ITEM:
                items[-1].append(Piece(doc, whole, rest))
                small += rest
            else:
                items.append([Piece(doc, whole, rest)])
                small = rest
    if not items:
        return full
    windows = near_equal_windows(items, capacity)
    kept, rest = divmod(sum(p.length for item in items for p in item), capacity)
    filler = [piece for window in windows[kept:] for piece in window]
    for window in windows[:kept]:
        full.append(window + cut(filler, capacity - sum(p.length for p in window)))
    for power in range(capacity.bit_length(), -1, -1):
        if rest >> power & 1:
            full.append(cut(filler, 1 << power))
    return full


def packed(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens, sequence_id, offset`` of every piece of ``docs`` (doc_id, text).

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers. ``doc_tokens`` counts
    the document's tokens with its end token; ``start`` counts those before the piece, and
    ``offset`` those before it in its sequence.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = word_tokens(path), np.array([end_token], "<u4")
        sequence = TaskContext.get().partitionId() << 40

        def sealed(names: list[int | None], texts: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal sequence
            lengths = [len(t) for t in texts]
            rows = []
            for pieces in sequences_of(lengths, capacity):
                offset = 0
                for doc, start, length in pieces:
                    ids = texts[doc][start:start + length]
                    rows.append((names[doc], start, length, ids.tobytes(), lengths[doc], sequence, offset))
                    offset += length
                sequence += 1
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                              ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        names, texts, waiting = [], [], 0
        for batch in batches:
            for part in ta.slices(batch.column("text"), SLICE_BYTES):
                for name, ids in zip(batch.column("doc_id").slice(part.first, part.rows).to_pylist(), tokens.of_texts(part)):
                    names.append(name)
                    texts.append(np.append(ids, end))
                    waiting += len(texts[-1])
                    if waiting >= WINDOWS * capacity:
                        yield sealed(names, texts)
                        names, texts, waiting = [], [], 0
        if names:
            yield sealed(names, texts)

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences, with a checksum of each piece's token ids."""
    return packed(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
