"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over consecutive words: its hash covers some positions and ignores the
others, so a passage with replaced words still gives equal hashes. Hashes that documents share with
test items are joined, and around each hit the words are compared one by one. The masks are chosen so
that however the replaced words of a passage are placed, one of them ignores all it has to.

Items with fewer words than a passage are found where all their words follow each other, by a mask of their own length.
Characters of scripts without spaces are words by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.text import LETTER_RUNS, Tokens, text_runs, token_hashes, tokens
from airlake.session import ensure_checkpoint_dir

#: The heaviest masks are taken of which so many are enough: heavy ones have fewer chance hits, light ones are fewer.
_MOST_MASKS = 8
_MOST_PATTERNS = 1000
#: Phrases of fewer words occur everywhere: a document is only dropped for one if it holds nothing else.
_PHRASE = 5


def _alone() -> np.ndarray:
    """Whether a character is a word by itself, by the first two bytes of its UTF-8 form.

    These are Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
    """
    out = np.zeros(1 << 16, bool)
    for first, last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)):
        out[[int.from_bytes(chr(c).encode()[:2]) for c in range(first, last + 1, 64)]] = True
    return out


_ALONE = _alone()


def _patterns(least: int, share: float) -> list[int]:
    """Equal words, as bits, of the shortest passages with each number of replaced words.

    Lengths under twice `least` are enough: of a longer passage's halves, one has the share of equal words.
    """
    out, most = [], -1
    for n in range(least, 2 * least):
        replaced = int((1 - share) * n + 1e-9)
        if replaced > most:
            out += [(1 << n) - 1 - sum(1 << i for i in at) for at in combinations(range(n), replaced)]
            most = replaced
        if len(out) > _MOST_PATTERNS:
            break
    return out


def masks(least: int, share: float) -> list[str]:
    """Masks (1 for word positions that count) of which at least one fits in every passage.

    A passage has `least` words or more, of which `share` are equal.
    """
    if least < 1 or not 0 < share <= 1:
        raise ValueError("a passage needs at least one word, and a share of equal words above 0 and up to 1")
    # Halving goes on below `least`: passages of few words have few patterns, and every longer one holds one of them.
    short = next(n for n in range(min(least, 20), 0, -1) if n == 1 or len(_patterns(n, share)) <= _MOST_PATTERNS)
    patterns = np.array(_patterns(short, share))
    longest, fewest_equal = int(patterns.max()).bit_length(), min(p.bit_count() for p in patterns.tolist())
    for weight in range(fewest_equal, 0, -1):
        some = np.array([1 + sum(1 << i for i in at) for at in combinations(range(1, longest), weight - 1)])
        fits = np.zeros((len(some), len(patterns)), bool)
        for shift in range(longest):
            fits |= (some[:, None] << shift & ~patterns) == 0
        chosen, left = [], np.ones(len(patterns), bool)
        while left.any() and len(chosen) < _MOST_MASKS:
            best = int(fits[:, left].sum(1).argmax())
            chosen.append(f"{some[best]:b}"[::-1])
            left &= ~fits[best]
        if not left.any():
            break
    return chosen


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The mask's hash at each position where it fits."""
    n = max(0, len(words) - len(mask) + 1)
    out = np.full(n, int(mask, 2), np.uint64)
    for k in (k for k, used in enumerate(mask) if used == "1"):
        out ^= words[k:k + n]
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (runs of letters, so that punctuation doesn't matter), and rows' bounds."""
    found = tokens(data, offsets, LETTER_RUNS)
    alone = np.flatnonzero(_ALONE[data[:-1].astype(np.uint16) << 8 | data[1:]]) if len(data) else data[:0].astype(np.int64)
    if len(alone):
        cuts = np.concatenate([alone, alone + np.where(data[alone] < 0xF0, 3, 4)])
        run = np.searchsorted(found.starts, cuts, "right") - 1
        starts = np.union1d(found.starts, cuts[cuts < found.ends[run]])
        ends = np.minimum(np.append(starts[1:], len(data)), found.ends[np.searchsorted(found.starts, starts, "right") - 1])
        found = Tokens(starts, ends, np.searchsorted(starts, offsets))
    return token_hashes(data, found), found.bounds


def _item_seeds(used: list[str], least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each test item its words' hashes, and its seeds with their positions."""
    for batch in batches:
        rows = []
        for first, last, data, offsets in text_runs(batch["text"]):
            words, bounds = _words(data, offsets)
            for a, b in zip(bounds[:last - first], bounds[1:], strict=False):
                found = [_seeds(words[a:b], mask) for mask in (used if b - a >= least else ["1" * max(b - a, 1)])]
                places = np.concatenate([np.arange(len(f), dtype=np.int32) for f in found])
                rows.append((words[a:b].view(np.int64), np.concatenate(found).view(np.int64), places))
        lists = [pa.array([r[k] for r in rows], pa.list_(kind)) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int32()))]
        yield pa.RecordBatch.from_arrays([batch["item_id"], *lists], ["item_id", "item_words", "seeds", "places"])


def _bitmap(seeds: DataFrame, most_bits: int) -> np.ndarray:
    """A Bloom filter of the items' seeds with four bits each, at most 2 ** most_bits bits large.

    Spark sets the bits; the driver only joins the finished pieces.
    """
    bits = int(min(most_bits, max(20, np.ceil(np.log2(64 * max(seeds.count(), 1))))))
    low = (1 << bits) - 1
    half = F.col("seed").bitwiseAND(2**32 - 1), F.shiftrightunsigned("seed", 32)
    own = [(half[0] + k * half[1]).bitwiseAND(low) + 1 for k in range(4)]
    pieces = (seeds.select(F.explode(F.array(*own)).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toArrow())
    out = np.zeros((1 << bits) // 8, np.uint8)
    for piece, part in zip(pieces["piece"].to_pylist(), pieces["bits"].to_pylist(), strict=True):
        out[(piece - 1) * 4096:piece * 4096] = np.frombuffer(part, np.uint8)
    return out


def _known(bitmap: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Positions of the seeds that the filter lets through."""
    low = np.uint64(8 * len(bitmap) - 1)
    at = np.arange(len(seeds))
    for k in range(4):
        bit = ((seeds[at] & np.uint64(2**32 - 1)) + np.uint64(k) * (seeds[at] >> np.uint64(32))) & low
        at = at[(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    return at


def _stretches(bitmap: np.ndarray, used: list[str], margin: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """The stretches of each document that hold seeds of test items, with `margin` words around them."""
    rows, owner = [], []
    for first, last, data, offsets in text_runs(batch["text"]):
        words, bounds = _words(data, offsets)
        hits = []
        for mask in used:
            seeds = _seeds(words, mask)
            at = _known(bitmap, seeds)
            row = np.searchsorted(bounds, at, "right") - 1
            inside = at + len(mask) <= bounds[row + 1]
            hits.append((at[inside], seeds[at[inside]], row[inside]))
        at, seeds, row = (np.concatenate(x) for x in zip(*hits, strict=True))
        order = np.argsort(at, kind="stable")
        at, seeds, row = at[order], seeds[order], row[order]
        cuts = np.flatnonzero((np.diff(at) > margin) | (np.diff(row) > 0)) + 1
        for own in np.split(np.arange(len(at)), cuts) if len(at) else []:
            r = row[own[0]]
            start = max(bounds[r], at[own[0]] - margin)
            end = min(bounds[r + 1], at[own[-1]] + margin)
            owner.append(first + r)
            rows.append((bounds[r + 1] - bounds[r], start - bounds[r], words[start:end].view(np.int64), seeds[own].view(np.int64),
                         (at[own] - start).astype(np.int32)))
    kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()))
    columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
    kept = batch.select(["doc_id", "text_hash"]).take(pa.array(owner, pa.int64()))
    return pa.RecordBatch.from_arrays([*kept.columns, *columns], ["doc_id", "text_hash", "doc_words", "start", "words", "seeds", "places"])


def _longest(words: np.ndarray, item: np.ndarray, shift: int, share: float) -> tuple[int, int, int]:
    """The longest passage at this shift of which `share` of the words are equal: item's start, length, equal words."""
    first, last = max(0, -shift), min(len(item), len(words) - shift)
    same = words[first + shift:last + shift] == item[first:last]
    sums = np.concatenate([[0.0], np.cumsum(same - share)])
    starts = np.searchsorted(-np.minimum.accumulate(sums), -(sums + 1e-9))
    end = int(np.argmax(np.arange(len(sums)) - starts))
    start = int(starts[end])
    return first + start, end - start, int(same[start:end].sum())


def _overlap(least: int, share: float) -> Column:
    """Compare a stretch with an item; null if too few words in a row are equal."""
    kind = pa.struct([("item_start", pa.int32()), ("n_words", pa.int32()), ("n_equal", pa.int32())])

    def compare(words: pa.Array, items: pa.Array, shifts: pa.Array) -> pa.Array:
        out = []
        for a, b, shift in zip(words, items, shifts.to_pylist(), strict=True):
            found = _longest(a.values.to_numpy(), b.values.to_numpy(), shift, share)
            out.append(dict(zip(kind.names, found, strict=True)) if found[1] >= min(least, len(b)) else None)
        return pa.array(out, kind)

    return F.arrow_udf(compare, "item_start int, n_words int, n_equal int")("words", "item_words", F.least("shift", F.lit(0)))


def benchmark_overlaps(docs: DataFrame, items: DataFrame, least: int = 10, share: float = 0.8,
                       most_bits: int = 30) -> DataFrame:
    """The documents that hold passages of test items, with replaced words allowed, and one such passage of each.

    `docs` has doc_id and text, `items` has item_id and text; other columns don't matter. A passage
    is a run of at least `least` words of which `share` are equal, in the same order; letter case,
    digits and punctuation are ignored. An item with fewer words is found where all of them follow each other.
    There is a row for each document text that overlaps with an item, however many do: doc_id, text_hash (xxhash64 of
    the text, to tell apart rows that repeat an id), doc_words, item_id, doc_start and item_start (in words), n_words and
    n_equal. Items with equal words are reported as the one with the smallest id. Null texts, and texts without words, match
    nothing. `most_bits` bounds the filter that tasks hold (2 ** 30 bits are 128 MB); larger test sets let more
    false candidates through to the join, which drops them.

    Many items may share an opening. Each hash is therefore first compared with one of its items, which settles most
    documents; the others of its items are only compared with documents that are still open.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    wanted = items.select("item_id", "text").where(F.col("text").isNotNull())
    used = masks(least, share)
    kind = wanted.schema["item_id"].dataType.simpleString()
    tests = wanted.mapInArrow(partial(_item_seeds, used, least), f"item_id {kind}, item_words array<bigint>, seeds array<bigint>, places array<int>")
    tests = tests.where(F.size("item_words") > 0).groupBy("item_words").agg(
        F.min("item_id").alias("item_id"), F.first("seeds").alias("seeds"), F.first("places").alias("places")).withColumn(
        "item", F.monotonically_increasing_id()).checkpoint()
    seeds = tests.select("item", F.size("item_words"), F.inline(F.arrays_zip("seeds", "places"))).toDF("item", "item_size", "seed", "item_place")
    sizes = [r[0] for r in tests.groupBy(F.least(F.size("item_words"), F.lit(least)).alias("n")).agg(F.max(F.size("item_words"))).collect() if r[0] < least]
    longest = tests.agg(F.max(F.size("item_words"))).first()[0] or 0
    every = used + ["1" * n for n in sizes]
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(seeds, most_bits))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_stretches(shared.value, every, longest, batch) for batch in batches)

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where(F.col("text").isNotNull())
    found = texts.mapInArrow(find, f"doc_id {kind}, text_hash bigint, doc_words bigint, start bigint, words array<bigint>, seeds array<bigint>, places array<int>")
    found = found.withColumn("stretch", F.monotonically_increasing_id()).checkpoint()

    def compared(stretches: DataFrame, seeds: DataFrame) -> DataFrame:
        """The best passage that each document shares with the items of these seeds."""
        hits = stretches.select("stretch", F.inline(F.arrays_zip("seeds", "places"))).toDF("stretch", "seed", "place")
        pairs = hits.join(seeds, "seed").select("stretch", "item", "item_size", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
        beside = F.slice("words", F.greatest("shift", F.lit(0)) + 1, F.col("item_size"))
        passages = (pairs.join(stretches.drop("seeds", "places"), "stretch").withColumn("words", beside)
                    .join(tests.select("item", "item_id", "item_words"), "item")
                    .select("doc_id", "text_hash", "doc_words", "item_id", "start", "shift", _overlap(least, share).alias("found"))
                    .where("found is not null"))
        best = F.max_by(F.struct("item_id", (F.col("start") + F.col("shift") + F.col("found.item_start")).alias("doc_start"), "found.*"),
                        F.struct("found.n_equal", -F.col("start"), -F.col("shift")))
        return passages.groupBy("doc_id", "text_hash", "doc_words").agg(best.alias("best")).select("doc_id", "text_hash", "doc_words", "best.*")

    first = F.min(F.struct("item", "item_place", "item_size"))
    one_each = seeds.groupBy("seed").agg(first.alias("first"), F.count("item").alias("n"))
    settled = compared(found, one_each.select("seed", "first.*")).checkpoint()
    several = seeds.join(one_each.where("n > 1").select("seed", F.col("first.item").alias("_item"), F.col("first.item_place").alias("_place")), "seed")
    others = several.where("item <> _item or item_place <> _place").select("item", "item_size", "seed", "item_place")
    same = found["doc_id"].eqNullSafe(settled["doc_id"]) & (found["text_hash"] == settled["text_hash"])
    return settled.unionByName(compared(found.join(settled, same, "left_anti"), others))


def drop_contaminated(docs: DataFrame, items: DataFrame, least: int = 10, share: float = 0.8) -> DataFrame:
    """Keep the documents that hold no passage of a test item; columns stay as they are.

    Items of one to four words are everyday phrases: a document is dropped for one only if it holds nothing else.
    """
    found = benchmark_overlaps(docs, items, least, share).where((F.col("n_words") >= _PHRASE) | (F.col("n_words") == F.col("doc_words"))).select(
        F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash")).distinct().checkpoint()
    same = docs["doc_id"].eqNullSafe(found["bad_id"]) & (F.xxhash64(docs["text"]) == found["bad_hash"])
    return docs.join(found, same, "left_anti")


def contaminated_documents(spark, sf_dir: str) -> DataFrame:
    """The documents that hold passages of benchmark items, each with an item and the places."""
    return benchmark_overlaps(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark")))
