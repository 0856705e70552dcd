"""Token counts of whole texts under a public byte-level BPE tokenizer, with bounded memory for huge texts.

An encoding takes some hundred bytes for each token, so a text beyond `_PIECE` characters is encoded in
pieces that overlap. Two pieces are spliced where both start a word, at a place that is proven to be a
word's start in the whole text:

- the left piece starts at such a place, and words are found from left to right without looking back, so all
  its words are right but for those at its end, where following characters are missing: no rule of the
  pattern looks further ahead than a contraction, and no special token is longer than the margin;
- from a right start on, the right piece finds the words that the whole text has.

Where no common start lies in the overlap, as within a word of many thousand characters, the overlap is
doubled, and the piece with it, so that even a text of one word is passed in few steps.
"""

from __future__ import annotations

import json
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

_PIECE = 1 << 16
_OVERLAP = 1 << 8
_AT_ONCE = 64


def load_tokenizer(path: str) -> Tokenizer:
    """Read a tokenizer file; refuse one whose words depend on more than the text from their start on."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    rules = json.loads(text)
    split = rules.get("pre_tokenizer") or {}
    if rules.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError(f"{path} is no byte-level tokenizer that takes texts as they are")
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _word_starts(found: Encoding, at: int) -> dict[int, int]:
    """The tokens before each word of a piece, by the word's place in the text; the piece starts at `at`."""
    words = found.word_ids
    return {at + start: i for i, (start, _) in enumerate(found.offsets) if not i or words[i] != words[i - 1]}


def count_long(tokenizer: Tokenizer, text: str, piece: int = _PIECE, overlap: int = _OVERLAP) -> int:
    """The number of tokens of a text that is encoded in overlapping pieces."""
    margin = max([3, *(len(t.content) for t in tokenizer.get_added_tokens_decoder().values())])
    total, begin, end = 0, 0, min(piece, len(text))
    left = tokenizer.encode(text[:end], add_special_tokens=False)
    starts = _word_starts(left, 0)
    while end < len(text):
        width = overlap
        while True:
            at = max(begin, end - width)
            stop = min(len(text), at + max(piece, 2 * width))
            right = tokenizer.encode(text[at:stop], add_special_tokens=False)
            following = _word_starts(right, at)
            common = max((p for p in following if begin <= p <= end - margin and p in starts), default=None)
            if common is not None and stop > end:
                break
            width *= 2
        total += starts[common] - starts[begin]
        begin, end, left, starts = common, stop, right, following
    return total + len(left) - starts.get(begin, 0)


def token_counter(spark: SparkSession, path: str, piece: int = _PIECE, overlap: int = _OVERLAP) -> Column:
    """A function from a text column to its number of tokens (long), by a tokenizer file that the driver reads.

    Texts are counted whole, without added special tokens; strings of special tokens within a text count
    as one token. Null and empty texts have none.
    """
    shared = spark.sparkContext.broadcast(load_tokenizer(path))

    def count(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has its own cores
        tokenizer, out = shared.value, []
        for first in range(0, len(texts), _AT_ONCE):
            part = [t or "" for t in texts.slice(first, _AT_ONCE).to_pylist()]
            short = [t if len(t) <= piece else "" for t in part]
            found = tokenizer.encode_batch_fast(short, add_special_tokens=False)
            out += [len(e) if len(t) <= piece else count_long(tokenizer, t, piece, overlap) for e, t in zip(found, part, strict=True)]
        return pa.array(out, pa.int64())

    return F.arrow_udf(count, "long")


def count_tokens(docs: DataFrame, path: str, limit: int = 512) -> DataFrame:
    """Size of each document: doc_id, n_bytes (of the UTF-8 text), n_tokens, and over_limit, if it has more than `limit` tokens.

    There is a row for each row of `docs`, repeated ids included; columns beyond doc_id and text don't matter.
    """
    count = token_counter(docs.sparkSession, path)
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
    return sized.withColumn("over_limit", F.col("n_tokens") > limit)


def document_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of all documents, and whether they exceed a context of 512 tokens."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
