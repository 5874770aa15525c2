"""Word-piece counts by one pass over the characters of each word.

Words are split greedily into the longest piece of the vocabulary at each place: a
first piece, then continuations. A word that no first piece begins starts with the bare
space piece, and a character without a piece counts as its UTF-8 bytes. Instead of trying piece after piece, an automaton
over a trie of the vocabulary reads each character once. Where the trie has no way
on, a failure link leads to the state that the greedy split would be in after
closing its pieces, and carries how many pieces that closes; no piece is built.

If the vocabulary lacks the bare space or the bytes, a word that cannot be split whole
counts as one unknown piece. Null and empty texts
have no words and no pieces. Rows are counted one by one: repeated rows and repeated
ids each keep their row, and other columns are not read.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattline.llm.common import WORD, read_table
from wattline.llm.vocabulary import read_pieces

#: Words remembered per task; the memory is emptied when it is full.
REMEMBERED = 400_000
ROOT, INSIDE = 0, 1


class Counter(dict):
    """Pieces of a word, positive if it splits and -1 if it does not; new words run through the automaton."""

    def __init__(self, first: Iterable[str], following: Iterable[str], bare_space: bool, has_bytes: bool) -> None:
        super().__init__()
        self.has_bytes = has_bytes
        self.ways: list[dict[str, int]] = [{}, {}]
        accepted = set()
        for root, pieces in ((ROOT, first), (INSIDE, following)):
            for piece in pieces:
                state = root
                for c in piece:
                    if c not in self.ways[state]:
                        self.ways[state][c] = len(self.ways)
                        self.ways.append({})
                    state = self.ways[state][c]
                accepted.add(state)
        self.fail = [-1] * len(self.ways)
        self.closed = [0] * len(self.ways)
        if bare_space:
            self.fail[ROOT], self.closed[ROOT] = INSIDE, 1
        self._link(accepted)

    def _link(self, accepted: set[int]) -> None:
        """Set the failure links, shorter prefixes first."""
        waiting = deque([ROOT, INSIDE])
        while waiting:
            parent = waiting.popleft()
            for c, state in self.ways[parent].items():
                waiting.append(state)
                if state in accepted:
                    self.fail[state], self.closed[state] = INSIDE, 1
                    continue
                last, at, closed = parent, self.fail[parent], self.closed[parent]
                while at >= 0 and c not in self.ways[at]:
                    closed += self.closed[at]
                    last, at = at, self.fail[at]
                if at >= 0:
                    self.fail[state], self.closed[state] = self.ways[at][c], closed
                elif self.has_bytes and last == INSIDE:
                    self.fail[state], self.closed[state] = INSIDE, closed + len(c.encode())

    def __missing__(self, word: str) -> int:
        ways, fail, closed = self.ways, self.fail, self.closed
        state = count = 0
        for c in word:
            while c not in ways[state]:
                count += closed[state]
                if state == INSIDE and self.has_bytes:
                    count += len(c.encode())
                    break
                state = fail[state]
                if state < 0:
                    break
            if state < 0:
                break
            state = ways[state].get(c, INSIDE)
        while state > INSIDE:
            count += closed[state]
            state = fail[state]
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count = count if state == INSIDE else -1
        return count


@lru_cache(maxsize=2)
def counter(texts: tuple[str | None, ...], has_bytes: bool) -> Counter:
    """Pieces that begin with a space begin words; the others continue them."""
    return Counter([t[1:] for t in texts if t and t[0] == " " and t.strip()], [t for t in texts if t and " " not in t],
                   " " in texts, has_bytes)


def token_counts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id, n_words, n_tokens, n_unknown`` of every row of ``docs`` (doc_id, text)."""
    pieces = read_pieces(model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, split = counter(pieces.texts, all(pieces.byte_ids)), re.compile(WORD).findall
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = [lengths[w] for w in split(text.as_py() or "")]
                unknown = found.count(-1)
                rows.append((len(found), sum(found) + 2 * unknown, unknown))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3))],
                ["doc_id", "n_words", "n_tokens", "n_unknown"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(
        count, "doc_id long, n_words long, n_tokens long, n_unknown long")


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    return token_counts(read_table(spark, data_dir, "documents"))
