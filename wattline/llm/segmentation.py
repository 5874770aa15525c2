"""Sampled SentencePiece segmentations: several different ones per text, without replacement.

All ways to cut a text into vocabulary pieces form a lattice. A piece weighs less
the later it stands in the vocabulary (Zipf's law), and a segmentation's probability
is its product of weights over the sum for all segmentations. Adding Gumbel noise to
the log-probabilities and taking the k largest draws k different segmentations.

The search need not list them: the largest noisy value of any set of segmentations is
itself Gumbel distributed about the log of the set's probability. Best first, the set
with the largest value is split along one sampled path into that segmentation and, for
each piece on the path, the set that agrees up to there and then departs. ``log_inclusion``
is the log of the chance that a segmentation of this probability is drawn, given the
largest value left out.

Noise is a hash of the row key, sample and byte position, so a rerun, or another way of
dividing the rows, draws the same. ``decode`` restores the text exactly. Null and empty
texts have the one segmentation without pieces; a text with fewer than k segmentations
yields all it has. Rows with the same id and text get equal samples.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from wattline.llm import text_arrays as ta
from wattline.llm.common import read_table
from wattline.llm.vocabulary import Pieces, read_pieces

SAMPLES = 2
SEED = 5
#: A piece of rank r weighs (r + 2) ** -SMOOTHING; nearer to 0, segmentations vary more.
SMOOTHING = 0.5
SLICE_BYTES = 1 << 20
#: Words per step of the sampling loops, so that their arrays stay in the processor's cache.
CHUNK = 1 << 15
#: Pieces of a path looked at first for departures.
FIRST_LOOK = 512
#: Words of more bytes, as in languages without spaces, are cut wherever no piece can cross.
LONG_WORD = 64
#: No noise drawn from 53 random bits is larger.
MAX_NOISE = 38.0
NONE = -np.inf


class Trie(NamedTuple):
    ways: np.ndarray     # state x byte -> state, 0 if there is none
    piece: np.ndarray    # piece that ends at a state, or -1
    log_weight: np.ndarray
    byte_ids: np.ndarray


@lru_cache(maxsize=2)
def build_trie(pieces: Pieces) -> Trie:
    ways: list[np.ndarray] = [np.zeros(256, np.uint16), np.zeros(256, np.uint16)]
    ends = {}
    for i, text in enumerate(pieces.texts):
        if text:
            if " " in text.lstrip(" ") or "\n" in text:
                raise ValueError(f"piece {i} crosses a word boundary: {text!r}")
            state = 1
            for b in text.encode():
                if not ways[state][b]:
                    ways[state][b] = len(ways)
                    ways.append(np.zeros(256, np.uint16))
                state = ways[state][b]
            ends[state] = i
    piece = np.full(len(ways), -1, np.int32)
    piece[list(ends)] = list(ends.values())
    ranks = np.arange(len(pieces.texts))
    return Trie(np.stack(ways), piece, -SMOOTHING * np.log(ranks + 2.0), np.array(pieces.byte_ids, np.int32))


class Lattice(NamedTuple):
    """Nodes are the distinct word endings, ordered by length in bytes; node 0 is the end of every word."""
    distance: np.ndarray   # length of each node's ending
    edges: np.ndarray      # first edge of each node, and the total
    target: np.ndarray
    piece: np.ndarray
    log_p: np.ndarray      # of the edge, given its node
    up_to: np.ndarray      # chance of the edge or one before it, given its node; infinite for the last
    degree: np.ndarray     # of the edge's node


def build_lattice(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, trie: Trie) -> tuple[Lattice, np.ndarray]:
    """The lattice of the different words ``data[starts:ends]``, and the node where each starts."""
    lengths = ends - starts
    begin = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum())) + np.repeat(starts - begin, lengths)
    end = np.repeat(ends, lengths)
    # words share their endings, so each is looked at once
    sample_of, kind = distinct(ta.span_hashes(data, at, end))
    distance = (end - at)[sample_of]
    by_length = np.argsort(distance, kind="stable")
    node_of = np.empty(len(by_length), np.int32)
    node_of[by_length] = np.arange(1, len(by_length) + 1, dtype=np.int32)
    node_at = np.empty(len(data) + 1, np.int32)
    node_at[at] = node_of[kind]
    first = node_at[starts]
    place_of = np.concatenate([[0], at[sample_of][by_length]])
    distance = np.concatenate([[0], distance[by_length]]).astype(np.int32)
    nodes = len(distance)
    # walk the trie from every place that begins a character
    lead = 1 + np.flatnonzero((data[place_of[1:]] & 0xC0) != 0x80)
    single = np.zeros(nodes, np.bool_)
    ways, found = trie.ways.reshape(-1), []
    for i in range(0, len(lead), CHUNK):
        node = lead[i:i + CHUNK]
        place, room, state, steps = place_of[node], distance[node], np.ones(len(node), np.int64), 0
        size = character_size(data[place])
        while len(node):
            state = ways[state * 256 + data[place + steps]].astype(np.int64)
            steps += 1
            piece = trie.piece[state]
            hit = np.flatnonzero(piece >= 0)
            source = node[hit]
            found.append((source, np.full(len(source), steps, np.int32), piece[hit]))
            single[source[size[hit] == steps]] = True
            on = np.flatnonzero((state > 0) & (room > steps))
            node, place, room, state, size = node[on], place[on], room[on], state[on], size[on]
    # characters without a piece of their own fall back to bytes
    alone = lead[~single[lead]]
    size = np.minimum(character_size(data[place_of[alone]]), distance[alone])
    source = np.unique(np.concatenate([node_at[place_of[alone[size > i]] + i] for i in range(4)]))
    found.append((source, np.ones(len(source), np.int32), trie.byte_ids[data[place_of[source]]]))
    # long pieces first: they are likelier, and sampling looks at a node's edges in turn
    source, step, piece = (np.concatenate(x[::-1]) for x in zip(*found))
    by_node = np.argsort(source, kind="stable")
    source, step, piece = source[by_node], step[by_node], piece[by_node]
    target = np.where(step < distance[source], node_at[place_of[source] + step], 0)
    edges = np.searchsorted(source, np.arange(nodes + 1))
    weight = trie.log_weight[piece]
    mass = np.full(nodes, NONE)
    mass[0] = 0.0
    value = np.empty(len(source))
    level = edges[np.searchsorted(distance, np.arange(1, distance[-1] + 2))]
    for a, b in zip(level[:-1], level[1:]):
        if a == b:
            continue
        value[a:b] = weight[a:b] + mass[target[a:b]]
        cuts = np.flatnonzero(np.diff(source[a:b], prepend=-1))
        most = np.maximum.reduceat(value[a:b], cuts)
        sizes = np.diff(np.append(cuts, b - a))
        most = np.where(np.isfinite(most), most, 0.0)
        total = np.add.reduceat(np.exp(value[a:b] - np.repeat(most, sizes)), cuts)
        with np.errstate(divide="ignore"):
            mass[source[a:b][cuts]] = most + np.log(total)
    reach = np.isfinite(mass[source])
    log_p = np.where(reach, value - np.where(reach, mass[source], 0.0), NONE)
    degree = np.diff(edges)
    sums = np.concatenate([[0.0], np.cumsum(np.exp(log_p))])
    up_to = sums[1:] - np.repeat(sums[edges[:-1]], degree)
    up_to[edges[1:][degree > 0] - 1] = np.inf
    return Lattice(distance, edges, target, piece, log_p, up_to, np.repeat(degree, degree)), first


def uncrossed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, trie: Trie) -> np.ndarray:
    """The places in long words that no piece of any segmentation crosses, so that both sides are independent."""
    long = ends - starts > LONG_WORD
    at = ta.spans(np.arange(len(data)), starts[long], ends[long])
    is_lead = (data[at] & 0xC0) != 0x80
    lead, limit = at[is_lead], np.repeat(ends[long], (ends - starts)[long])[is_lead]
    reach = lead + character_size(data[lead])
    who, state, steps = np.arange(len(lead)), np.ones(len(lead), np.int64), 0
    while len(who):
        state = trie.ways[state, data[lead[who] + steps]].astype(np.int64)
        steps += 1
        hit = who[trie.piece[state] >= 0]
        reach[hit] = np.maximum(reach[hit], lead[hit] + steps)
        on = (state > 0) & (lead[who] + steps < limit[who])
        who, state = who[on], state[on]
    return lead[1:][lead[1:] >= np.maximum.accumulate(reach)[:-1]]


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One index for each distinct value, and which of them each value is."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    head = np.ones(len(order), np.bool_)
    head[1:] = ordered[1:] != ordered[:-1]
    kind = np.empty(len(order), np.int32)
    kind[order] = np.cumsum(head, dtype=np.int32) - 1
    return order[head], kind


def character_size(lead: np.ndarray) -> np.ndarray:
    return 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)


def uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    """Numbers between 0 and 1, fixed by key and salt."""
    return ((ta.mix(keys + np.uint64((salt * ta.MULTIPLIER) & (2**64 - 1))) >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def walk(lattice: Lattice, node: np.ndarray, key: np.ndarray, end: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Sample a path from each node to the end of its word: all edges in order, and how many each has.

    ``key`` is the row's key and ``end`` the place of the word's end in the row.
    """
    edges, counts = [], []
    for i in range(0, len(node), CHUNK):
        at, row_key, to = node[i:i + CHUNK], key[i:i + CHUNK], end[i:i + CHUNK]
        who = np.arange(len(at))
        steps = []
        while len(who):
            edge = lattice.edges[at]
            place = (to - lattice.distance[at]).astype(np.uint64)
            aim = uniform(row_key + place * np.uint64(ta.INVERSE), salt)
            on = np.flatnonzero(aim >= lattice.up_to[edge])
            while len(on):
                edge[on] += 1
                on = on[aim[on] >= lattice.up_to[edge[on]]]
            steps.append((who, edge))
            at = lattice.target[edge]
            on = np.flatnonzero(at)
            who, at, row_key, to = who[on], at[on], row_key[on], to[on]
        count = np.bincount(np.concatenate([w for w, _ in steps]), minlength=len(node[i:i + CHUNK]))
        offsets = np.cumsum(count) - count
        path = np.empty(int(count.sum()), np.int64)
        for n, (w, edge) in enumerate(steps):
            path[offsets[w] + n] = edge
        edges.append(path)
        counts.append(count)
    return np.concatenate(edges), np.concatenate(counts)


def departures(log_p: np.ndarray, degree: np.ndarray, before: float, value: float, key: np.uint64, salt: int) -> np.ndarray:
    """For the pieces of a path, the largest noisy value among the segmentations that depart there.

    ``value`` is the value of the path itself, which bounds them. The sets shrink
    along the path; the result ends where no noise could lift one above the best.
    """
    size = FIRST_LOOK
    while True:
        chance = log_p[:size]
        prefix = before + np.cumsum(chance) - chance
        rest = np.where(degree[:size] > 1, prefix + np.log(-np.expm1(np.minimum(chance, -1e-16))), NONE)
        noise = -np.log(uniform(key + np.arange(len(chance), dtype=np.uint64), salt))
        values = rest - np.log(np.exp(rest - value) + noise)
        values[np.isneginf(rest)] = NONE
        if size >= len(log_p) or prefix[-1] + MAX_NOISE < values.max():
            return values
        size *= 4


class Row(NamedTuple):
    """The paths found so far of one text, with what departs from each."""
    paths: list[np.ndarray]
    totals: list[float]
    left: list[np.ndarray]
    used: list[dict[int, list[int]]]


def depart(lattice: Lattice, row: Row, value: float, parent: int, draw: random.Random) -> tuple[int, list[int], float]:
    """Where the best set leaves its parent path, the new edges up to the end of that word, and their log-probability."""
    at = int(np.argmax(row.left[parent]))
    old = row.paths[parent]
    head = old[:at]
    before = float(lattice.log_p[head].sum())
    node = int(np.searchsorted(lattice.edges, old[at], side="right")) - 1
    used = row.used[parent].setdefault(at, [int(old[at])])
    options = [e for e in range(lattice.edges[node], lattice.edges[node + 1]) if e not in used]
    edge = choose(lattice, options, draw)
    used.append(edge)
    options.remove(edge)
    rest = float(np.exp(lattice.log_p[options]).sum())
    row.left[parent][at] = NONE
    if rest > 0:
        mass = before + math.log(rest)
        row.left[parent][at] = mass - math.log(math.exp(mass - value) - math.log(1 - draw.random()))
    new = [edge]
    while node := int(lattice.target[new[-1]]):
        new.append(choose(lattice, range(lattice.edges[node], lattice.edges[node + 1]), draw))
    return at, new, before


def choose(lattice: Lattice, options: Sequence[int], draw: random.Random) -> int:
    chances = np.exp(lattice.log_p[list(options)]).tolist()
    return draw.choices(options, chances)[0] if len(chances) > 1 and sum(chances) > 0 else options[0]


def slice_samples(part: ta.Slice, keys: np.ndarray, trie: Trie, k: int) -> Iterator[list[tuple[np.ndarray, float, float]]]:
    """For each row its samples: piece ids, log-probability and log of the inclusion probability."""
    if not len(part.data):
        yield from ([(np.empty(0, np.int32), 0.0, 0.0)] for _ in range(part.rows))
        return
    filled = np.diff(part.offsets) > 0
    data = np.insert(part.data, part.offsets[:-1][filled], 32)  # the space that SentencePiece puts before a text
    offsets = part.offsets + np.concatenate([[0], np.cumsum(filled)])
    begins = np.zeros(len(data) + 1, np.bool_)
    begins[offsets] = True
    space, line = data == 32, data == 10
    begins[1:-1] |= (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    cuts = np.flatnonzero(begins)
    if (np.diff(cuts) > LONG_WORD).any():
        begins[uncrossed(data, cuts[:-1], cuts[1:], trie)] = True
        cuts = np.flatnonzero(begins)
    starts, ends = cuts[:-1], cuts[1:]
    row_of = np.searchsorted(offsets, starts, side="right") - 1
    sample_of, kind = distinct(ta.span_hashes(data, starts, ends))
    lattice, first = build_lattice(data, starts[sample_of], ends[sample_of], trie)
    node, end_in_row = first[kind], ends - offsets[row_of]
    word_at = np.searchsorted(row_of, np.arange(part.rows + 1))
    fresh = [walk(lattice, node, keys[row_of], end_in_row, s) for s in range(k)]
    piece_at = [np.concatenate([[0], np.cumsum(count)]) for _, count in fresh]
    for r in range(part.rows):
        a, b = word_at[r], word_at[r + 1]
        if a == b:
            yield [(np.empty(0, np.int32), 0.0, 0.0)]
            continue
        draw = random.Random(int(keys[r]))
        value = -math.log(-math.log(draw.random() or 0.5))
        row = Row([], [], [], [])
        at, before, new = -1, 0.0, fresh[0][0][piece_at[0][a]:piece_at[0][b]]
        with np.errstate(all="ignore"):
            for s in range(1, k + 1):
                log_p = lattice.log_p[new]
                after = log_p[at + 1:]
                row.paths.append(new)
                row.totals.append(float(log_p.sum()))
                values = departures(after, lattice.degree[new[at + 1:]], before, value, keys[r], 900 + s) if len(after) else after
                row.left.append(np.concatenate([np.full(at + 1, NONE), values]))
                row.used.append({})
                best = [x.max() for x in row.left]
                parent = int(np.argmax(best))
                value = float(best[parent])
                if s == k or value == NONE:
                    break
                at, middle, before = depart(lattice, row, value, parent, draw)
                old = row.paths[parent][:at]
                w = a + int(np.count_nonzero(lattice.target[old] == 0)) + 1
                new = np.concatenate([old, middle, fresh[s][0][piece_at[s][w]:piece_at[s][b]]])
                before += float(lattice.log_p[middle[0]])
        yield [(lattice.piece[path], total, log_inclusion(total - value)) for path, total in zip(row.paths, row.totals)]


def log_inclusion(x: float) -> float:
    """log(1 - exp(-exp(x))), the chance that a noisy value exceeds a bound that lies ``x`` below its centre."""
    return x if x < -30 else float(np.log(-np.expm1(-np.exp(min(x, 700.0)))))


def sampled_segmentations(docs: DataFrame, samples: int = SAMPLES, seed: int = SEED, model_path: str | None = None) -> DataFrame:
    """``doc_id, sample, pieces, log_p, log_inclusion``: up to ``samples`` different segmentations of every text."""
    pieces = read_pieces(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = build_trie(pieces)
        for batch in batches:
            ids = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.uint64)
            keys = ta.mix(ids + np.uint64((seed * ta.MULTIPLIER) & (2**64 - 1)))
            for part in ta.slices(batch.column("text"), SLICE_BYTES):
                rows = list(slice_samples(part, keys[part.first:part.first + part.rows], trie, samples))
                flat = [x for row in rows for x in row]
                counts = [len(row) for row in rows]
                lengths = np.cumsum([0] + [len(x[0]) for x in flat])
                doc = batch.column("doc_id").slice(part.first, part.rows).take(pa.array(np.repeat(np.arange(part.rows), counts)))
                yield pa.RecordBatch.from_arrays(
                    [doc, pa.array([i for n in counts for i in range(n)], pa.int32()),
                     pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate([x[0] for x in flat]), pa.int32())),
                     pa.array([x[1] for x in flat], pa.float64()), pa.array([x[2] for x in flat], pa.float64())],
                    ["doc_id", "sample", "pieces", "log_p", "log_inclusion"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(
        run, "doc_id long, sample int, pieces array<int>, log_p double, log_inclusion double")


def piece_bytes(pieces: Pieces) -> list[bytes]:
    """What each piece id stands for."""
    values = [(text or "").encode() for text in pieces.texts]
    for byte, i in enumerate(pieces.byte_ids):
        values[i] = bytes([byte])
    return values


def decode(ids: list[int], pieces: Pieces) -> str:
    """The text of a segmentation."""
    values = piece_bytes(pieces)
    return b"".join([values[i] for i in ids]).decode()[1:]


def decoded(segmentations: DataFrame, model_path: str | None = None) -> DataFrame:
    """``segmentations`` with the column ``text``, restored from ``pieces``; null pieces give a null text."""
    model = read_pieces(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = piece_bytes(model)
        for batch in batches:
            texts = [None if ids.as_py() is None else b"".join([values[i] for i in ids.as_py()]).decode("utf-8", "replace")[1:]
                     for ids in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    others = segmentations.drop("text")
    return others.mapInArrow(run, StructType([*others.schema.fields, StructField("text", StringType())]))


def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled segmentations of every document."""
    return sampled_segmentations(read_table(spark, data_dir, "documents"))
