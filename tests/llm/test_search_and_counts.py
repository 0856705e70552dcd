"""Token counts, periodic runs and lexical search against plain Python and the public library. All texts here are made up."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airlake.llm import lexical_search, repeats, token_counts

PIECES = ["'", "'s", "'re", "'LL", " ", "  ", "\n", "\t", "a", "re", "é", "12", "²", "!?", "日本", "🙂", "\x00", "don't",
          "<|endoftext|>", "<|endof", "text|>", "a" * 25, " " * 9]
#: Columns that clash with names that the operators use themselves.
EXTRA = "*", "doc_id as item", "0 as words", "'x' as terms", "1 as score", "text as collapsed", "2 as h"


def _path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_spliced_counts_equal_whole_ones():
    own, draw = Tokenizer.from_file(_path()), np.random.default_rng(1)
    tokenizer = token_counts.load_tokenizer(_path())
    for i in range(1500):
        text = "".join(draw.choice(PIECES, draw.integers(0, 90)))
        assert token_counts.count_long(tokenizer, text, 40, 1 + i % 20) == len(own.encode(text, add_special_tokens=False)), text


def test_token_counts_of_documents(spark):
    own = Tokenizer.from_file(_path())
    texts = [None, "", " ", "One two", "One two", "a" * 90_000, "It's <|endoftext|> ünd 日本. " * 6000, "x y " * 257]
    docs = spark.createDataFrame([(i if i != 3 else None, t) for i, t in enumerate(texts)] + [(7, "again")], "doc_id long, text string")
    got = Counter(tuple(r) for r in token_counts.count_tokens(docs.selectExpr(*EXTRA), _path()).collect())
    sizes = [(i, t or "", len(own.encode(t or "", add_special_tokens=False))) for i, t in [(r.doc_id, r.text) for r in docs.collect()]]
    assert got == Counter((i, len(t.encode()), n, n > 512) for i, t, n in sizes)
    assert token_counts.count_tokens(docs.limit(0), _path()).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _runs(words, least=12):
    """Every maximal stretch at every lag; the smallest lag of a stretch is its period."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        i = 0
        while i + lag < len(words):
            start = i
            while i + lag < len(words) and words[i] == words[i + lag]:
                i += 1
            if i - start + lag >= max(least, 2 * lag):
                found.setdefault((start, i - start + lag), lag)
            i += i == start
    return sorted((start, lag, length) for (start, length), lag in found.items())


def _loops(count):
    """Random texts of few different words, most of which go round in circles from some word on."""
    draw = np.random.default_rng(2)
    for i in range(count):
        words = [f"w{k}" for k in draw.integers(0, (2, 5, 40)[i % 3], draw.integers(1, 90))]
        start, period = int(draw.integers(0, len(words))), int(draw.integers(1, 12))
        yield " ".join(words[:start] + [words[k] for k in start + np.arange(len(words) - start) % period if k < len(words)])


def test_periodic_runs_equal_brute_force(spark):
    texts = [*_loops(400), None, "", " \n", "Go go " * 9, "go " * 12, "go " * 11, "é 日本\t" * 700 + "end", *["same text " * 8] * 3,
             " ".join(map(str, range(3000))) + " a b c" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr(*EXTRA)
    report = {r.doc_id: tuple(r)[1:] for r in repeats.run_report(docs).collect()}
    for row in repeats.collapse_runs(docs).collect():
        words = _words(texts[row.doc_id])
        runs = _runs(words)
        again = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert [(r.start, r.period, r.length) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)
        top = max(((length, -start, -period) for start, period, length in runs), default=None)
        assert report[row.doc_id] == (
            len(runs), *((-top[1], top[0], -top[2], 1000 * top[0] // -top[2]) if top else (None,) * 4),
            hashlib.sha256("".join(f"{s},{n},{p}\n" for s, p, n in runs).encode()).hexdigest(), hashlib.sha256(row.collapsed.encode()).hexdigest())
    assert repeats.run_report(docs.limit(0)).count() == 0


def _ranked(docs, items, k=10):
    """All scores of all documents, as the definition states them."""
    low = [(i, Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))) for i, t in docs]
    n, total = sum(1 for _, c in low if c), sum(sum(c.values()) for _, c in low)
    df = Counter(t for _, c in low for t in c)
    for item, text in items:
        wanted = Counter(re.findall(r"[^\W_]+", text.lower()))
        scores = []
        for i, c in low:
            slow = 25 + 75 * sum(c.values()) * n // total
            score = sum(m * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * slow))
                        for t, m in wanted.items() if t in c)
            scores.append((-score, i is None, i))
        yield from ((item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1) if s)


def test_search_equals_scoring_every_document(spark):
    draw = np.random.default_rng(3)
    names = [a + b for a in "ba ke lo mi nu ra so ti ve zu".split() for b in "dan fel gor hin jur pok".split()]
    text = lambda topic, n: " ".join(draw.choice(names[topic * 12:topic * 12 + 20], n))
    docs = [(i, text(i % 5, 5 + i % 50)) for i in range(900)] + [(900 + i, "Same, text! badan") for i in range(30)]
    docs += [(None, "badan kefel"), (3000, None), (3001, ""), (3002, "badan " * 9000), (3003, "?!"), (5, "kefel 日本")]
    items = [(i, text(i % 5, 4 + i % 9)) for i in range(70)] + [(70, "unknown words"), (71, "Badan badan"), (72, "日本"), (73, "badan")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr(*EXTRA).repartition(3)
    wanted = spark.createDataFrame([*items, (74, None), (75, ""), items[0]], "item_id long, text string").selectExpr("*", "1 as rank", "2 as item")
    expected = Counter(_ranked(docs, items))
    assert Counter(tuple(r) for r in lexical_search.ranked_documents(table, wanted).collect()) == expected
    assert Counter(tuple(r) for r in lexical_search.ranked_documents(table, wanted, most_bytes=900).collect()) == expected
    for some, others in ((table.limit(0), wanted), (table, wanted.limit(0)), (table.where("text is null"), wanted)):
        assert lexical_search.ranked_documents(some, others).count() == 0


def test_batches_of_other_topics_are_left_out(monkeypatch):
    docs = lexical_search.Rows(np.arange(0, 641, 1), np.repeat([0, 1], 320), np.arange(640) % 320 + 1)
    items = lexical_search.Rows(np.arange(9), np.zeros(8, np.int64), np.ones(8, np.int64))
    seen, score = [], lexical_search._Group._score
    monkeypatch.setattr(lexical_search._Group, "_score", lambda self, items, some: seen.append(some) or score(self, items, some))
    group, = lexical_search._groups(items, 10)
    group.search(docs, np.arange(640))
    assert len(seen) == 1 and group.ids[0].tolist() == list(range(319, 309, -1))


def test_registered_jobs_read_whole_tables(spark, tmp_path):
    docs = spark.createDataFrame([(i, "badan kefel " * i) for i in range(300)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.where("doc_id in (3, 5)").select(F.col("doc_id").alias("item_id"), "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    sizes = {r.doc_id: r for r in token_counts.document_sizes(spark, str(tmp_path)).collect()}
    assert len(sizes) == 300 and sizes[299].n_bytes == 299 * 12 and sizes[299].over_limit and not sizes[1].over_limit
    assert lexical_search.benchmark_neighbours(spark, str(tmp_path)).count() == 20
