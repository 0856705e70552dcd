"""Byte-level BPE encoding and decoding with a public rank file.

Texts are split without a regular expression. Every character gets a class; a class changes the
state of a small automaton, so it is a function from states to states. Composing these functions is
associative: blocks of characters are composed side by side, and then each block's real states
follow from its first one. A change of state marks the boundary. The split equals the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.text import EXACT_CASE, span_hashes, text_runs

# States: before a token, in letters, in numbers, in other signs, in white space, after a space that
# joins the next token, and with two or one characters of a contraction to come.
FRESH, LETTER, NUMBER, OTHER, BLANK, JOINING, TWO, ONE = range(8)
# Classes of characters beyond LETTER, NUMBER, OTHER and BLANK (white space before more of it or the end).
LAST_BLANK, JOINING_SPACE, SHORT_CONTRACTION, LONG_CONTRACTION = 5, 6, 7, 0
_CLASSES = 8
#: Characters that count as white space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_LONG_PIECE = 48
_MOST_CACHED = 200_000
_IDS_AT_ONCE, _TEXTS_AT_ONCE = 1 << 17, 1 << 9


@cache
def _characters() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    out[WHITE_SPACE] = BLANK
    return out


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a token starts, by class and state; classes from 8 on start a text."""
    step, starts = np.zeros((2 * _CLASSES, 8), np.uint8), np.ones((2 * _CLASSES, 8), bool)
    for kind in range(_CLASSES):
        for state in range(8):
            after, new = kind, True
            if state in (TWO, ONE):
                after, new = (ONE if state == TWO else FRESH), False
            elif kind in (SHORT_CONTRACTION, LONG_CONTRACTION):
                joined = state in (OTHER, JOINING)
                after, new = (OTHER if joined else ONE if kind == SHORT_CONTRACTION else TWO), not joined
            elif kind == LAST_BLANK:
                after = FRESH
            elif kind == JOINING_SPACE:
                after = JOINING
            else:
                new = state != kind and not (state == JOINING and kind != BLANK)
            step[kind, state], starts[kind, state] = after, new
    step[_CLASSES:] = step[:_CLASSES, FRESH:FRESH + 1]
    return step, starts


def _states(kinds: np.ndarray, step: np.ndarray, width: int = 64) -> np.ndarray:
    """The state before each character, if the first one starts from FRESH.

    Each block of `width` characters becomes one function, composed for all blocks and states at
    once; running through these functions gives the state at which each block really starts.
    """
    table, blocks = step.ravel().astype(np.intp), -(-len(kinds) // width)
    padded = np.zeros(blocks * width, np.intp)
    padded[:len(kinds)] = kinds
    rows = np.ascontiguousarray(padded.reshape(blocks, width).T) * 8
    whole = np.tile(np.arange(8), (blocks, 1))
    for row in rows:
        whole += row[:, None]
        whole = table.take(whole)
    return _through(rows, table, _block_starts(whole, width)).T.ravel()[:len(kinds)]


def _block_starts(functions: np.ndarray, width: int) -> np.ndarray:
    """The state before each of a row of functions, by the same composition of blocks."""
    n = len(functions)
    if n <= width:
        out, state = np.empty(n, np.intp), FRESH
        for i in range(n):
            out[i] = state
            state = functions[i, state]
        return out
    padded = np.concatenate([functions, np.tile(np.arange(8), (-n % width, 1))])
    rows, table = np.arange(len(padded)).reshape(-1, width).T * 8, padded.ravel()
    whole = np.tile(np.arange(8), (len(padded) // width, 1))
    for row in rows:
        whole = table.take(whole + row[:, None])
    return _through(rows, table, _block_starts(whole, width)).T.ravel()[:n]


def _through(rows: np.ndarray, table: np.ndarray, state: np.ndarray) -> np.ndarray:
    """The states before each step of all blocks, from the states at which the blocks start."""
    out = np.empty(rows.shape, np.intp)
    for i, row in enumerate(rows):
        out[i] = state
        state = table.take(row + state)
    return out


def split(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the tokens to merge start, in the UTF-8 bytes of consecutive texts."""
    if not len(data):
        return np.zeros(0, np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = _characters()[points]
    first = np.zeros(len(points) + 4, bool)
    first[np.searchsorted(at, offsets)] = True
    ahead = np.concatenate([points, np.zeros(3, np.uint32)])
    following = np.append(kinds[1:], BLANK)
    last_blank = (kinds == BLANK) & (following != BLANK) & ~first[1:len(points) + 1]
    quote = np.flatnonzero((points == ord("'")) & ~first[1:len(points) + 1])
    one, two = ahead[quote + 1], ahead[quote + 2]
    long = np.zeros(len(quote), bool)
    for pair in ("re", "ve", "ll"):
        long |= (one == ord(pair[0])) & (two == ord(pair[1])) & ~first[quote + 2]
    kinds = np.where(last_blank, np.where(points == 0x20, JOINING_SPACE, LAST_BLANK), kinds).astype(np.uint8)
    kinds[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_CONTRACTION
    kinds[quote[long]] = LONG_CONTRACTION
    kinds += (first[:len(points)] * _CLASSES).astype(np.uint8)
    step, starts = _automaton()
    return at[starts[kinds, _states(kinds, step)]]


class ByteBpe:
    """Merges the pieces of texts by rank, and turns ids back into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        pieces = sorted((i, piece) for piece, i in ranks.items())
        self.bytes = np.frombuffer(b"".join(piece for _, piece in pieces), np.uint8)
        self.starts, self.lengths = np.zeros((2, pieces[-1][0] + 1), np.int64)
        known = [i for i, _ in pieces]
        self.lengths[known] = [len(piece) for _, piece in pieces]
        self.starts[known] = np.cumsum(self.lengths[known]) - self.lengths[known]
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = [(ranks[p[:i]] << 32 | ranks[p[i:]], r) for p, r in ranks.items() for i in range(1, len(p))
                 if p[:i] in ranks and p[i:] in ranks]
        self.keys, self.merged = np.array(sorted(pairs), np.int64).reshape(-1, 2).T.copy()
        self.cache: dict[bytes, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into; a large number if it doesn't."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.merged[at], 1 << 40)

    def _merge_many(self, pieces: list[bytes]) -> None:
        """Merge short pieces side by side, the lowest rank first and the leftmost of equals."""
        pieces = sorted(pieces, key=len)
        for k in range(0, len(pieces), 4096):
            part = pieces[k:k + 4096]
            width = len(part[-1]) + 1
            ids = np.full((len(part), width), -1, np.int64)
            lengths = np.array([len(p) for p in part])
            ids[np.arange(width) < lengths[:, None]] = self.single[np.frombuffer(b"".join(part), np.uint8)]
            rows = np.arange(len(part))
            ranks = self._rank(ids[:, :-1], ids[:, 1:])
            while len(rows):
                best = ranks[rows].argmin(1)
                low = ranks[rows, best]
                rows, best, low = rows[low < 1 << 40], best[low < 1 << 40], low[low < 1 << 40]
                if not len(rows):
                    break
                shift = np.minimum(np.arange(width) + (np.arange(width) > best[:, None]), width - 1)
                own = np.take_along_axis(ids[rows], shift, 1)
                own[:, -1] = -1
                own[np.arange(len(rows)), best] = low
                ids[rows] = own
                moved = np.take_along_axis(ranks[rows], np.minimum(shift[:, :-1], width - 2), 1)
                moved[:, -1] = 1 << 40
                for side in (np.maximum(best - 1, 0), best):
                    moved[np.arange(len(rows)), side] = self._rank(own[np.arange(len(rows)), side], own[np.arange(len(rows)), side + 1])
                ranks[rows] = moved
            counts, packed = (ids >= 0).sum(1).tolist(), ids.astype(np.int32)
            for piece, row, n in zip(part, packed, counts, strict=True):
                self.cache[piece] = row[:n].tobytes()

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge one piece of any length with a heap of its pairs."""
        ids: list[int | None] = [int(self.single[b]) for b in piece]
        ends = list(range(1, len(piece) + 1))
        before = list(range(-1, len(piece) - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and ends[i] < len(piece):
                end = ends[ends[i]]
                if end - i <= self.longest and (rank := self.ranks.get(piece[i:end])) is not None:
                    heapq.heappush(heap, (rank, i, end))

        for i in range(len(piece)):
            offer(i)
        while heap:
            rank, i, end = heapq.heappop(heap)
            if ids[i] is None or ends[i] >= len(piece) or ends[ends[i]] != end or ends[i] == end:
                continue
            ids[ends[i]] = None
            ids[i], ends[i] = rank, end
            if end < len(piece):
                before[end] = i
            offer(before[i])
            offer(i)
        return np.array([i for i in ids if i is not None], np.int32).tobytes()

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, four bytes each; those of short ones are remembered."""
        new = [p for p in pieces if p not in self.cache]
        if len(self.cache) > _MOST_CACHED:
            self.cache, new = {}, pieces
        self._merge_many([p for p in new if len(p) <= _LONG_PIECE])
        return [self.cache[p] if len(p) <= _LONG_PIECE else self._merge_long(p) for p in pieces]

    def encode(self, column: pa.Array) -> pa.ListArray:
        """The ids of each text; null texts have none. The list's offsets keep the texts apart."""
        ids, sizes = [], [np.zeros(1, np.int64)]
        for _, _, data, offsets in text_runs(column):
            starts = split(data, offsets)
            ends = np.append(starts[1:], len(data))[:len(starts)]
            _, first, which = np.unique(span_hashes(data, starts, ends, codes=EXACT_CASE)[0], return_index=True, return_inverse=True)
            raw = data.tobytes()
            merged = self._merge([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)])
            lengths = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
            flat = np.frombuffer(b"".join(merged), np.int32)
            counts = lengths[which]
            ends = np.concatenate([[0], np.cumsum(counts)])
            ids.append(flat[np.repeat((np.cumsum(lengths) - lengths)[which] - ends[:-1], counts) + np.arange(ends[-1])])
            sizes.append(np.diff(ends[np.searchsorted(starts, offsets)]))
        total = np.cumsum(np.concatenate(sizes))
        return pa.ListArray.from_arrays(pa.array(total, pa.int32()), pa.array(np.concatenate(ids or [np.zeros(0, np.int32)])))

    def decode(self, column: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; a null list gives null, and an unknown id an error."""
        cuts = column.offsets.to_numpy()
        ids = column.values.to_numpy()[cuts[0]:cuts[-1]]
        sizes = self.lengths[ids]
        if not sizes.all():
            raise ValueError("a list holds an id that stands for no token")
        ends, parts = np.append(0, np.cumsum(sizes)), [self.bytes[:0]]
        for k in range(0, len(ids), _IDS_AT_ONCE):
            own = slice(k, k + _IDS_AT_ONCE)
            parts.append(self.bytes[np.repeat(self.starts[ids[own]] - ends[:-1][own], sizes[own]) + np.arange(ends[k], ends[min(k + _IDS_AT_ONCE, len(ids))])])
        texts = pa.Array.from_buffers(pa.large_binary(), len(column), [None, *map(pa.py_buffer, (ends[cuts - cuts[0]], np.concatenate(parts)))])
        return pc.if_else(column.is_valid(), texts, None).cast(pa.binary())

    def round_trip(self, column: pa.Array) -> pa.StructArray:
        """The ids of each text, and the bytes that these stand for."""
        ids = self.encode(column)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def checked(self, column: pa.Array) -> pa.StructArray:
        """The ids of each text, and whether they decode to it; a null text counts as empty."""
        both = self.round_trip(column)
        same = pc.equal(both.field("decoded"), column.fill_null("").cast(pa.binary()))
        return pa.StructArray.from_arrays([both.field("ids"), same], ["ids", "intact"])


def _in_parts(work: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """Do the work for some texts at a time, so that only its results are held for a whole batch."""
    return lambda column: pa.concat_arrays([work(column.slice(i, _TEXTS_AT_ONCE)) for i in range(0, max(len(column), 1), _TEXTS_AT_ONCE)])


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a line for each token, with its bytes in base 64 and its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def encoder(spark: SparkSession, path: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Functions that encode a text column to array<int> and decode it to binary, by a local rank file.

    The file is read once, by the driver. Texts are encoded whole and without special tokens; a null
    text gives an empty list.
    """
    shared = spark.sparkContext.broadcast(ByteBpe(load_ranks(path)))
    return (F.arrow_udf(lambda column: shared.value.encode(column), "array<int>"),
            F.arrow_udf(lambda column: shared.value.decode(column), "binary"))


def round_trip(spark: SparkSession, path: str) -> Callable[[str | Column], Column]:
    """A function that gives a text's `ids` and the bytes `decoded` from them as one struct, so that it is encoded once."""
    shared = spark.sparkContext.broadcast(ByteBpe(load_ranks(path)))
    return F.arrow_udf(lambda column: _in_parts(shared.value.round_trip)(column), "ids array<int>, decoded binary")


def checked_ids(spark: SparkSession, path: str) -> Callable[[str | Column], Column]:
    """A function that gives a text's `ids`, and as `intact` whether they decode to the same text."""
    shared = spark.sparkContext.broadcast(ByteBpe(load_ranks(path)))
    return F.arrow_udf(lambda column: _in_parts(shared.value.checked)(column), "ids array<int>, intact boolean")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents and decode them again; return the digests of ids and decoded bytes."""
    both = round_trip(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", both("text").alias("found"))
    return docs.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("found.ids", ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("found.decoded", 256).alias("decoded_sha256"))
