"""Encode texts with a SentencePiece vocabulary by sampled segmentations.

A text's segmentations form a lattice over its characters.  Perturbing every
segmentation's log-probability with Gumbel noise and keeping the k largest
draws k distinct ones without replacement.  The search never lists them: like
A*, it keeps the largest perturbed value that each unexplored branch can reach
and always expands the best branch.  On an explored path every branch bound is
one array expression, so a whole batch of texts is searched together.

The noise is a hash of the row's key, so a text gets the same segmentations
wherever and however often it is encoded.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm import words
from clinlake.session import prepare_workers

U64 = np.uint64
SPACE = "▁"
#: Stands for a SPACE character of the text itself, which goes by its bytes.
LITERAL = "\udc00"
#: Words with the spaces before them.
_UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: A longer unit is split where no piece reaches across.
_LONG = 24
_FACTOR = 0xC2B2AE3D27D4EB4F


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id; ``first_byte`` is the id of the piece for byte zero."""

    pieces: tuple[str, ...]
    first_byte: int
    special: int

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a model file with byte pieces; by default the one in the folder
        that TOKENIZER_DIR names."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        pieces = tuple(model.id_to_piece(i) for i in range(model.get_piece_size()))
        first = pieces.index("<0x00>")
        return cls(pieces, first, first)

    def decode(self, ids) -> str:
        """The text of a segmentation."""
        first = self.first_byte
        raw = b"".join(
            bytes([i - first]) if first <= i < first + 256 else self.pieces[i].replace(SPACE, " ").encode() for i in ids if i >= self.special
        )
        return raw.decode("utf-8", "replace")[1:]


class Lattice:
    """Lattices of many units, side by side in flat arrays.  A node is a
    character and an edge a piece that starts there; its chance is that of all
    segmentations through it among those that reach its start."""

    def __init__(self, vocabulary: Vocabulary):
        self.first_byte, self.size = vocabulary.first_byte, len(vocabulary.pieces)
        # The model file ranks its pieces; frequencies of ranked pieces fall off as 1 / rank.
        ranked = vocabulary.pieces[self.first_byte + 256 :]
        weight = 1 / (np.arange(len(ranked)) + 10.0)
        weight /= weight.sum()
        self.rare = weight[-1] / 2
        self.longest = max(map(len, ranked))
        self.pairs = {piece[i : i + 2] for piece in ranked for i in range(len(piece) - 1)}
        self.by_word = not any(pair[1] == SPACE != pair[0] for pair in self.pairs)
        hashes = np.array([self._hash(piece) for piece in ranked], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.weights = hashes[order], weight[order]
        self.codes = (order + self.first_byte + 256).astype(np.int64)
        # By hash, whether it may be a piece (1) and whether a longer piece may begin with it (2).
        self.filter = np.zeros(1 << 20, dtype=np.uint8)
        self.filter[self._slot(self.hashes)] = 1
        begun = {piece[:i] for piece in ranked for i in range(1, len(piece))}
        self.filter[self._slot(np.array([self._hash(piece) for piece in begun], dtype=np.uint64))] |= 2

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for char in piece:
            value = (value * _FACTOR + ord(char) + 1) & 0xFFFFFFFFFFFFFFFF
        return value

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * U64(0x9E3779B97F4A7C15)) >> U64(44)

    def units(self, text: str) -> list[str]:
        """Cut a text at places that no piece reaches across."""
        found = _UNIT.findall(text) if self.by_word else [text] if text else []
        if max(map(len, found), default=0) <= _LONG:
            return found
        out = []
        for unit in found:
            cuts = [i for i in range(1, len(unit)) if unit[i - 1 : i + 1] not in self.pairs] if len(unit) > _LONG else []
            out += [unit[a:b] for a, b in zip([0, *cuts], [*cuts, len(unit)])]
        return out

    def build(self, units: list[str]) -> np.ndarray:
        """Lay out the lattices of ``units``; returns the first node of each."""
        chars = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        sizes = np.array([len(u) for u in units], dtype=np.int64)
        end = np.repeat(np.cumsum(sizes), sizes)
        single = np.zeros(len(chars), dtype=bool)
        live, value = np.arange(len(chars)), np.zeros(len(chars), dtype=np.uint64)
        edges = []
        for length in range(1, self.longest + 1):
            on = live + length <= end[live]
            live, value = live[on], value[on] * U64(_FACTOR) + chars[live[on] + length - 1] + U64(1)
            seen = self.filter[self._slot(value)]
            maybe = np.flatnonzero(seen & 1)
            start, wanted = live[maybe], value[maybe]
            place = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            hit = self.hashes[place] == wanted
            start, place = start[hit], place[hit]
            edges.append((start, start + length, self.codes[place], self.weights[place]))
            if length == 1:
                single[start] = True
            longer = np.flatnonzero(seen & 2)
            live, value = live[longer], value[longer]
        # A character without a piece goes by its bytes: one id, or the character itself beyond the ids.
        other = np.flatnonzero(~single)
        code = chars[other].astype(np.int64)
        edges.append((other, other + 1, np.where(code < 128, self.first_byte + code, self.size + code), np.full(len(other), self.rare)))
        # Long pieces first: they are taken most often.
        start, stop, code, weight = map(np.concatenate, zip(*edges[::-1]))
        order = np.argsort(start, kind="stable")
        start, stop, code, weight = start[order], stop[order], code[order], weight[order]

        # Sum the chances from the ends of the units backwards, as logarithms: those of long units are tiny.
        left = end - np.arange(len(chars))
        left = left.astype(np.min_scalar_type(int(left.max(initial=0))))
        by_left = np.argsort(left[start], kind="stable")
        cuts = np.searchsorted(left[start][by_left], np.arange(1, int(left.max(initial=0)) + 2))
        mass, final, log = np.zeros(len(chars) + 1), stop == end[start], np.log(weight)
        for low, high in zip(cuts, cuts[1:]):
            part = by_left[low:high]
            if len(part):
                own = log[part] + np.where(final[part], 0, mass[stop[part]])
                first = np.flatnonzero(np.diff(start[part], prepend=-1))
                most = np.maximum.reduceat(own, first)
                above = np.exp(own - np.repeat(most, np.diff(np.append(first, len(part)))))
                log[part], mass[start[part[first]]] = own, most + np.log(np.add.reduceat(above, first))
        self.log = np.minimum(log - mass[start], 0)
        chance = np.exp(self.log)
        running = np.cumsum(chance)
        first = np.flatnonzero(np.diff(start, prepend=-1))
        base = np.repeat(running[first] - chance[first], np.diff(np.append(first, len(start))))
        self.reached = start + np.minimum(running - base, 1)
        self.reached[np.append(first, len(start))[1:] - 1] = np.arange(1, len(first) + 1)
        self.first, self.start, self.code, self.ahead = first, start, code, np.where(final, -1, stop)
        return np.cumsum(sizes) - sizes

    def edges_of(self, edge: int) -> np.ndarray:
        """All edges that leave the node where ``edge`` starts."""
        return np.arange(*np.searchsorted(self.start, (self.start[edge], self.start[edge] + 1)))


def _uniform(keys: np.ndarray) -> np.ndarray:
    return ((words.mix(keys) >> U64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _draw(lattice: Lattice, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sample a path from each node to the end of its unit: (edges, steps per
    node), the edges in the order of the nodes."""
    live, at = np.arange(len(nodes)), nodes
    steps, taken = np.zeros(len(nodes), dtype=np.int64), []
    while len(live):
        edge, wanted = lattice.first[at], at + _uniform(keys[live] + U64(len(taken)))
        short = np.flatnonzero(lattice.reached[edge] <= wanted)
        while len(short):
            edge[short] += 1
            short = short[lattice.reached[edge[short]] <= wanted[short]]
        steps[live] += 1
        taken.append((live, edge))
        at = lattice.ahead[edge]
        on = at >= 0
        live, at = live[on], at[on]
    place = np.cumsum(steps) - steps
    out = np.empty(int(steps.sum()), dtype=np.int64)
    for step, (who, edge) in enumerate(taken):
        out[place[who] + step] = edge
    return out, steps


def _below(location: np.ndarray, bound: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Gumbel noise around ``location`` given that it stays below ``bound``."""
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        value = location - np.log(np.exp(np.minimum(location - bound, 700)) - np.log(u))
    return np.where(np.isneginf(location), -np.inf, np.minimum(value, bound))


@dataclass
class _Path:
    """A sampled segmentation: its edges, the unit of each, the best value that
    leaves it at each step, and the edges used up at the step it came from."""

    value: float
    edges: np.ndarray
    unit: np.ndarray
    before: np.ndarray
    bounds: np.ndarray
    origin: int
    used: list[int]


def _search(lattice: Lattice, units: list[np.ndarray], keys: np.ndarray, k: int) -> list[list[_Path]]:
    """The k + 1 largest perturbed values of each text; the last one only as a
    bound on the others' paths."""
    root = -np.log(-np.log(_uniform(keys)))
    found: list[list[_Path]] = [[] for _ in units]
    none = np.empty(0, dtype=np.int64)
    # What to sample next: text, value, path kept so far and its units, used edges, first node, next unit.
    todo = [(i, root[i], none, none, [], -1, 0) for i in range(len(units)) if len(units[i])]
    for turn in range(k):
        nodes = [np.concatenate(([n], units[i][j:])) if n >= 0 else units[i][j:] for i, _, _, _, _, n, j in todo]
        sizes = np.array([len(n) for n in nodes], dtype=np.int64)
        if not len(sizes):
            break
        own = np.repeat(keys[[t[0] for t in todo]], sizes)
        count = np.arange(len(own), dtype=np.uint64) - np.repeat(np.cumsum(sizes) - sizes, sizes).astype(np.uint64)
        base = words.mix(own + U64(turn + 1)) + count * U64(1 << 20)
        edges, steps = _draw(lattice, np.concatenate(nodes), base)
        noise = _uniform(np.repeat(base, steps) + np.arange(len(edges), dtype=np.uint64) * U64(0xD1B54A32D192ED03))
        ends = np.concatenate(([0], np.cumsum(steps)))[np.concatenate(([0], np.cumsum(sizes)))]
        for (i, value, kept, kept_units, used, n, j), a, b, first, size in zip(todo, ends, ends[1:], np.cumsum(sizes) - sizes, sizes):
            path = np.concatenate((kept, edges[a:b]))
            unit = np.concatenate((kept_units, np.repeat(np.arange(size) + j - (n >= 0), steps[first : first + size])))
            logs = lattice.log[path]
            before = np.concatenate(([0.0], np.cumsum(logs)))
            new = slice(len(kept), None)
            with np.errstate(divide="ignore"):
                bounds = np.full(len(path), -np.inf)
                bounds[new] = _below(before[:-1][new] + np.log(-np.expm1(logs[new])), value, noise[a:b])
                if used:
                    rest = max(0.0, 1 - np.exp(lattice.log[used]).sum()) if len(used) < len(lattice.edges_of(used[0])) else 0.0
                    u = _uniform(keys[i : i + 1] + U64(turn * 7919 + 13))
                    bounds[len(kept) - 1] = _below(before[len(kept) - 1] + np.log(np.array([rest])), value, u)[0]
            found[i].append(_Path(value, path, unit, before, bounds, len(kept) - 1 if used else -1, used))
        if turn + 1 == k:
            break
        todo = []
        for i, paths in enumerate(found):
            path = max(paths, key=lambda p: p.bounds.max(), default=None)
            if path is None or np.isneginf(path.bounds.max()):
                continue
            at = int(path.bounds.argmax())
            value, path.bounds[at] = path.bounds[at], -np.inf
            used = path.used if at == path.origin else [int(path.edges[at])]
            free = np.setdiff1d(lattice.edges_of(used[0]), used)
            chance = np.cumsum(np.exp(lattice.log[free]))
            u = _uniform(keys[i : i + 1] + U64(turn * 104729 + 7))[0]
            edge = int(free[min(np.searchsorted(chance, u * chance[-1], side="right"), len(free) - 1)])
            kept = np.concatenate((path.edges[:at], [edge]))
            todo.append((i, value, kept, path.unit[: at + 1], [*used, edge], int(lattice.ahead[edge]), int(path.unit[at]) + 1))
    return found


def _ids(codes: np.ndarray, lattice: Lattice) -> np.ndarray:
    """Piece ids, with characters that take several bytes written out."""
    if not len(codes) or codes.max() < lattice.size:
        return codes.astype(np.int32)
    out: list[int] = []
    for code in codes.tolist():
        if code < lattice.size:
            out.append(code)
        else:
            char = chr(code - lattice.size)
            out += [lattice.first_byte + b for b in (SPACE if char == LITERAL else char).encode()]
    return np.array(out, dtype=np.int32)


def segmentations(texts: list[str | None], keys: np.ndarray, lattice: Lattice, k: int) -> Iterator[tuple[int, int, np.ndarray, float, float]]:
    """(text, rank, ids, log-probability, inclusion) of k distinct sampled
    segmentations of each text, or of all if there are fewer."""
    known: dict[str, int] = defaultdict(count().__next__)
    units = []
    for text in texts:
        marked = SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE) if text else ""
        units.append(np.fromiter(map(known.__getitem__, lattice.units(marked)), dtype=np.int64))
    first = lattice.build(list(known))
    units = [first[u] for u in units]
    for i, paths in enumerate(_search(lattice, units, keys, k)):
        if not paths:
            yield i, 1, np.empty(0, dtype=np.int32), 0.0, 1.0
            continue
        # A sample is drawn with the chance that its noise lifts it over the best one left out.
        left = max(p.bounds.max() for p in paths)
        for rank, path in enumerate(paths, 1):
            chance = float(path.before[-1])
            inclusion = 1.0 if np.isneginf(left) else float(-np.expm1(-np.exp(min(chance - left, 700))))
            yield i, rank, _ids(lattice.code[path.edges], lattice), chance, inclusion


def sample_segmentations(docs: DataFrame, vocabulary: Vocabulary, k: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """k distinct segmentations of every text, sampled without replacement.

    Returns ``id_col``, sample (rank of the perturbed value, from 1), pieces
    (vocabulary ids), log_probability and inclusion (chance to be among the
    samples, for reweighting).  A null or empty text has one sample without
    pieces; rows with equal key and text get equal samples.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(vocabulary)
    columns = [id_col, "sample", "pieces", "log_probability", "inclusion"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(shared.value)
        for batch in batches:
            texts = pd.Series(batch["text"].to_pylist(), dtype=object)
            keys = batch["key"].to_numpy().view(np.uint64)
            for part in words.pieces(texts, 1 << 19):
                at, rank, ids, chance, inclusion = zip(*segmentations(texts.iloc[part].tolist(), keys[part], lattice, k))
                # The pieces of all rows stay one array, with the place where each row's begin.
                begin = np.concatenate(([0], np.cumsum([len(own) for own in ids]))).astype(np.int32)
                pieces = pa.ListArray.from_arrays(begin, np.concatenate(ids))
                found = [pa.array(rank, pa.int32()), pieces, pa.array(chance, pa.float64()), pa.array(inclusion, pa.float64())]
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(np.array(at) + part.start)), *found], names=columns)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"`{id_col}` {kind}, sample int, pieces array<int>, log_probability double, inclusion double")


def decode(pieces_col: str, vocabulary: Vocabulary):
    """Column with the text of each array of piece ids."""

    @F.pandas_udf("string")
    def text(pieces: pd.Series) -> pd.Series:
        return pieces.map(lambda ids: None if ids is None else vocabulary.decode(ids))

    return text(F.col(pieces_col))
