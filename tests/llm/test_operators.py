"""Training-data operators against brute force, round trips and held-out accuracy. All texts here are made up."""

import hashlib
import math
import os
import re
import tracemalloc
import zlib
from collections import Counter
from urllib.parse import urljoin

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from airlake.llm import decontamination, language, language_model, neighbours, quality, simhash, tokenizer, toxicity, urls, warc
from airlake.llm.components import components
from airlake.session import run_dir

WORDS = [a + b for a in "ba ke lo mi nu ra so ti ve zu".split() for b in "dan fel gor hin jur".split()]
DOCS = "doc_id long, text string, lang string, text_hash string"


def _text(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_components_equal_the_reachable_minimum(spark):
    draw = np.random.default_rng(1)
    links = [(int(a), int(b)) for a, b in draw.integers(0, 300, (220, 2))] + [(5, i) for i in range(400, 460)] + [(7, 7), (None, 3)]
    lowest = {n: n for link in links for n in link if n is not None}
    for _ in lowest:
        for a, b in links:
            if a is not None:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(lowest[n] == c for n, c in got.items())
    assert {n for a, b in links if a is not None and a != b for n in (a, b)} == set(got)


def test_near_duplicates_equal_brute_force(spark):
    texts = [_text(i % 40, 30 + i % 40) + (" " + WORDS[i % 7] if i % 3 else "") for i in range(160)] + [None, "", "  ", "One", "one", _text(1) * 300]
    rows = [(i if i != 5 else None, t, "en", "x") for i, t in enumerate(texts)] + [(7, texts[7], "en", "x")]

    def mark(text):
        words = _words(text)
        parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [mark(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    docs = spark.createDataFrame(rows, DOCS)
    got = simhash.near_duplicates(docs).collect()
    key = lambda x: tuple(-1 if v is None else v for v in x)
    assert sorted([(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got], key=key) == \
        sorted([(r[0], m, first[g]) for r, m, g in zip(rows, marks, group)], key=key)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


@pytest.mark.parametrize(("distance", "crowd"), [(4, 1000), (4, 3e-5), (4, 1e-6), (3, 1e-9), (0, 4), (7, 1e-4)])
def test_groups_are_whole_whatever_the_segments(spark, distance, crowd):
    draw, marks = np.random.default_rng(distance), []
    for _ in range(60):
        mark = int(draw.integers(0, 2**63)) * 2 + 1
        for _ in range(5):
            marks.append(mark)
            for b in draw.choice(64, distance, replace=False):
                mark ^= 1 << int(b)
    marks = sorted(set(marks))
    group = list(range(len(marks)))
    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= distance:
                group = [group[j] if g == group[i] else g for g in group]
    rows = spark.createDataFrame([(m - (m >> 63 << 64),) for m in marks], "fingerprint long")
    found = {r.fingerprint % 2**64: r.group for r in simhash.fingerprint_groups(rows, distance, crowd).collect()}
    got = [found.get(m, m) for m in marks]
    assert len(set(zip(got, group))) == len(set(got)) == len(set(group))


def test_segments_grow_with_the_corpus():
    assert [(len(s), len(s[0])) for s in (simhash.segments(4, n) for n in (10**8, 10**9, 10**10))] == [(3, 21), (10, 25), (20, 32)]


def test_passages_with_replaced_words_are_found(spark):
    items = [(1, _text(900, 40)), (2, _text(901, 30)), (3, "too short"), (4, None), (5, _text(900, 40).upper())]
    changed = _text(900, 40).split()
    changed[12] = changed[27] = "otherword"
    docs = [(10, f"{_text(1)} {' '.join(changed)} {_text(2)}"), (11, _text(3, 500)), (12, _text(901, 30)), (None, None), (13, ""),
            (14, _text(4, 9000) + " " + _text(901, 30) + " too short"), (14, _text(5))]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in docs], DOCS)
    items = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, items)
    assert sorted((r.doc_id, r.item_id, r.doc_start, r.n_words, r.n_equal) for r in found.collect()) == [
        (10, 1, 60, 40, 38), (12, 2, 0, 30, 30), (14, 2, 9000, 30, 30)]
    assert sorted(str(r.doc_id) for r in decontamination.drop_contaminated(docs, items).collect()) == ["11", "13", "14", "None"]
    assert decontamination.benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_short_and_unspaced_items_are_found(spark):
    chinese = "机器学习模型需要大量干净的训练数据才能给出可靠的回答"
    thai = "ข้อมูลฝึกที่สะอาดช่วยให้แบบจำลองตอบได้ดีขึ้น"
    items = spark.createDataFrame([(1, _text(700, 8)), (2, chinese), (3, "Badan"), (4, _text(701, 1) + "x kefel lodan"), (5, "?!"), (6, thai)], "item_id long, text string")
    docs = [(1, f"xx {_text(700, 8)} yy"), (2, f"前言。{chinese[:12]}呢{chinese[13:]}。结束"), (3, "badan!"), (4, "one badan in a longer text"), (5, _text(700, 8).replace(" ", " z ")),
            (6, "?!"), (7, f"some words {_text(701, 1)}x, kefel lodan more"), (8, "今天天气很好我们去公园玩吧"), (9, "คำ" + thai)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_overlaps(docs, items).collect()}
    short = {i for i, in docs.where("text rlike '(?i)\\\\bbadan\\\\b'").select("doc_id").collect()}
    assert {i: r.item_id for i, r in found.items() if i not in short} == {i: n for i, n in ((1, 1), (2, 2), (7, 4), (9, 6)) if i not in short}
    assert short <= set(found) and (found[2].n_words, found[2].n_equal) == (len(chinese), len(chinese) - 1)
    kept = {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()}
    assert kept == {4, 5, 6, 7, 8}


def test_a_shared_opening_gives_a_row_for_each_document(spark):
    opening = _text(800, 14)
    items = spark.createDataFrame([(i, f"{opening} {_text(810 + i, 20)}") for i in range(60)], "item_id long, text string")
    docs = [(i, f"{_text(900 + i)} {opening if i % 2 else opening[:40]} {_text(990 + i)}") for i in range(60)]
    # One document has few words of the opening, and goes on as one of the items does.
    docs.append((60, f"{_text(1)} {' '.join(opening.split()[-6:])} {' '.join(_text(833, 20).split()[:5])} {_text(2)}"))
    found = {r.doc_id: r.item_id for r in decontamination.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert set(found) == {*range(1, 60, 2), 60} and found[60] == 23


def test_overlaps_equal_brute_force(spark):
    draw = np.random.default_rng(9)
    few = WORDS[:6]
    items = [(i, " ".join(draw.choice(few, draw.integers(1, 25)))) for i in range(12)]
    docs = [(i, " ".join(draw.choice(few, draw.integers(0, 45)))) for i in range(80)]

    def overlaps(doc, item):
        if len(item) < 10:
            return any(doc[i:i + len(item)] == item for i in range(len(doc) - len(item) + 1))
        return any(sum(a == b for a, b in zip(doc[i:i + n], item[j:j + n])) >= 0.8 * n - 1e-9
                   for n in range(10, 20) for i in range(len(doc) - n + 1) for j in range(len(item) - n + 1))

    expected = {i for i, text in docs if any(overlaps(text.split(), item.split()) for _, item in items)}
    found = decontamination.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == expected and len(expected) < 80


def test_every_allowed_pattern_of_replaced_words_is_found(spark):
    items, docs = [], []
    for i in range(240):
        words, n = _text(2000 + i, 10 + i % 50).split(), 10 + i % 50
        items.append((i, " ".join(words)))
        for k in (range(4, n, 5), range(5, n, 6), np.random.default_rng(i).choice(n, n // 5, replace=False))[i % 3]:
            words[k] = "otherword"
        docs.append((i, f"{_text(5000 + i)} {' '.join(words)} {_text(6000 + i)}"))
    found = decontamination.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id for r in found.collect() if r.doc_id == r.item_id and r.n_words >= 10 and r.n_equal >= 0.8 * r.n_words} == set(range(240))


@pytest.mark.parametrize(("least", "share"), [(10, 0.8), (13, 0.9), (8, 0.6), (50, 0.8), (10, 1.0), (1, 0.5)])
def test_a_mask_fits_in_every_passage(least, share):
    draw, used = np.random.default_rng(4), decontamination.masks(least, share)
    for _ in range(2000):
        n = int(draw.integers(least, 3 * least + 1))
        same = np.ones(n, bool)
        same[draw.choice(n, int((1 - share) * n + 1e-9), replace=False)] = False
        assert any(all(same[i + k] for k, u in enumerate(m) if u == "1") for m in used for i in range(n - len(m) + 1))


def test_tokens_equal_the_public_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    own = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=tokenizer.load_ranks(path), special_tokens={})
    draw = np.random.default_rng(3)
    signs = ["'", "'s", "'re", "'LL", " ", "  ", "\n", "\t", "a", "re", "é", "12", "²", "!?", " ", "日本", "🙂", "\x00", "don't"]
    texts = ["".join(draw.choice(signs, draw.integers(0, 15))) for _ in range(3000)] + [None, "", "a" * 5000, "ab! " * 4000 + " " * 900]
    encode, decode = tokenizer.encoder(spark, path)
    both, checked = tokenizer.round_trip(spark, path), tokenizer.checked_ids(spark, path)
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", encode("text").alias("ids"), both("text").alias("both"), checked("text").alias("checked"))
    for row in found.select("*", decode("ids").alias("back")).collect():
        assert row.both.ids == row.ids and row.both.decoded == row.back and (row.checked.ids, row.checked.intact) == (row.ids, True)
        assert row.ids == own.encode_ordinary(row.text or "") and bytes(row.back) == (row.text or "").encode()


def test_archives_return_every_page(spark):
    page = "<p>" + "é" * 700
    rows = [(1, "http://a/\r\n", page), (2, None, page), (3, "u", page), (3, "u", page), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", page)]
    rows += [(10 + i, "http://b", os.urandom(3000).hex() + "\x1f\u008b\x08") for i in range(60)]
    records = warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    files = warc.write_archives(records.coalesce(1), run_dir(spark, "warc-test"))
    for split in (1 << 30, 5000):
        got = warc.read_archives(files, split).collect()
        assert Counter((r.record_id, r.target_uri, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes) for r in got) == Counter(
            (f"urn:page:{'none' if i is None else i}", u, "revisit" if h == page and i != 3 else "response",
             "urn:page:3" if h == page and i != 3 else None, hashlib.sha1((h or "").encode()).hexdigest(), len((h or "").encode())) for i, u, h in rows)


def _packed(head, block=b"", level=6):
    """A gzip member with a made-up record."""
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + f"\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def test_archives_within_archives_and_damaged_records(tmp_path):
    def page(name, payload, level=6):
        return _packed(f"WARC/1.1\r\nwarc-type: response\r\nWARC-RECORD-ID: <{name}>\r\ncontent-type: application/http",
                       b"HTTP/1.1 200 OK\r\ncontent-length: 10\r\n\r\n" + payload, level)

    inner = b"".join(page(f"inner{i}", b"x" * 30) for i in range(9))
    good = {f"p{i}": os.urandom(200 + 40 * i) for i in range(12)}
    parts = [_packed("WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <info>", b"software: x")]
    for i, (name, payload) in enumerate(good.items()):
        parts += [page(name, payload), page(f"holder{i}", payload + inner + payload, 0)]
        if i == 6:
            parts += [page("broken", os.urandom(900))[:-300], b"noise" * 9, zlib.compress(b"no record", wbits=31), _packed("WARC/1.1\r\nWARC-Type: x")]
    path = tmp_path / "made-up.warc.gz"
    path.write_bytes(b"".join(parts))
    size = path.stat().st_size
    for split in (size, 9000, 4000, 2600):
        rows = [r for start in range(0, size, split) for r in warc.read_range(path.as_uri(), start, min(start + split, size))]
        found = {r["record_id"]: r for r in rows}
        assert len(rows) == len(found) == 25 and found["info"]["payload"] == b"software: x"
        assert all(found[name]["payload"] == payload and found[name]["payload_bytes"] == len(payload) for name, payload in good.items())


def test_archives_are_read_by_many_tasks_and_once(spark, monkeypatch):
    rows = [(i, "http://a", os.urandom(2000).hex()) for i in range(600)]
    files = warc.write_archives(warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string")).coalesce(1), run_dir(spark, "warc-test"))
    found = warc.read_archives(files, 100_000)
    assert found.select(F.spark_partition_id()).distinct().count() > 5
    read, archive = [], warc._Archive
    monkeypatch.setattr(warc, "_Archive", lambda file: archive(_Counted(file, read)))
    (path, length), = files.collect()
    assert sum(1 for start in range(0, length, 1 << 19) for _ in warc.read_range(path, start, min(length, start + (1 << 19)))) == 600
    assert sum(read) < 3 * length


class _Counted:
    def __init__(self, file, read):
        self.file, self.read, self.size = file, read, file.size

    def read_at(self, size, at):
        self.read.append(size)
        return self.file.read_at(size, at)


def test_language_model_counts_and_probabilities(spark):
    texts = [_text(i, 40) for i in range(60)] + [_text(3, 40), None, "", "Unseen words here"]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in language_model.log_probabilities(docs, F.col("doc_id") < 61).collect()}
    counts = Counter(w for t in texts[:61] for w in [*_words(t), None])
    total, known = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        words = [*_words(text), None]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (known + 1))) for w in words))
        assert got[i].score < 0
    assert language_model.log_probabilities(docs.limit(0), F.lit(True)).count() == 0


def test_scoring_needs_little_memory_beside_the_block():
    draw, size = np.random.default_rng(5), 1_200_000
    words = (draw.integers(2, 3000, (size // 1000, 1000)) * 2 + 1).astype(np.uint64)
    block = language_model._block([(i, i % 10 > 0, own) for i, own in enumerate(words)])
    asked = pd.DataFrame([(1, *r) for r in language_model._Grams(block).requests(1)], columns=["block", "kind", "share", "hashes", "counts"])
    answers = pd.concat([language_model._answers(own) for _, own in asked.groupby("kind")])
    weights = language_model.mixture_weights(language_model._held_out_cells(block, answers, size), 3000)
    held = _peak(lambda: language_model._Grams(block))
    assert _peak(lambda: language_model._scored(block, answers, size, 3000, weights)) < held + 8 * size
    assert _peak(lambda: language_model._held_out_cells(block, answers, size)) < held + 8 * size


def _peak(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_mixture_is_learned_from_every_document(spark, monkeypatch):
    learned, weights = [], language_model.mixture_weights
    monkeypatch.setattr(language_model, "mixture_weights", lambda cells, n_words: learned.append(cells["n"].sum()) or weights(cells, n_words))
    docs = spark.range(0, 800, 1, 8).select(F.col("id").alias("doc_id"), F.repeat(F.lit(_text(1) + " "), 100).alias("text"))
    assert language_model.log_probabilities(docs, F.col("doc_id") >= 0).first().train_tokens == 800 * 6001
    assert learned == [800 * 6001]


def test_mixture_is_a_distribution():
    cells = language_model.pd.DataFrame({"level": [3, 3, 0], "pair": [2, 999, 999], "word": [9, 12, 999], "n": [50, 30, 5]})
    weights = language_model.mixture_weights(cells, 100)
    assert np.allclose(weights.sum(1), 1) and weights[3, 0] > 0.3 and weights[0, 0] < 1e-6


def test_neighbours_have_high_recall(spark):
    vectors = np.random.default_rng(5).standard_normal((1500, 32)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000 + i, vectors[0].tolist()) for i in range(40)]
    rows += [(3000, None), (3001, [0.0] * 32), (3002, [float("nan")] * 32), (3003, [1.0]), (3004, [None] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, table.where("vec_id % 50 = 0"), block=400).toPandas()
    own = np.concatenate([vectors, np.tile(vectors[0], (40, 1))]).astype(float)
    own, ids = own / np.linalg.norm(own, axis=1, keepdims=True), np.array([r[0] for r in rows[:1540]])
    hits = 0
    for query, found in got.groupby("query_id"):
        near = (own @ own[ids == query][0]).round(9)
        near[ids == query] = -2
        assert found["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(ids[np.lexsort((ids, -near))[:5]]) & set(found["vec_id"]))
    assert hits >= 0.9 * 5 * got["query_id"].nunique() and got["query_id"].nunique() == 31
    assert got[got["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == [2000, 2001, 2002, 2003, 2004]


def test_an_index_retrieves_every_code_within_a_radius():
    draw = np.random.default_rng(6)
    block = draw.integers(0, 256, (3000, neighbours.PARTS), np.uint8)
    block[:900] = block[0] ^ np.packbits(draw.random((900, 8 * neighbours.PARTS)) < draw.uniform(0, 0.5, (900, 1)), axis=1)
    index, apart = neighbours.CodeIndex(block), np.bitwise_count(block ^ block[0]).sum(1)
    for radius in (0, 3, 16, 31, 40, 54, 128):
        assert index.within(block[0], radius).tolist() == np.flatnonzero(apart <= radius).tolist()
    assert len(index.fetched(block[0], 15)) < 1000


def test_small_tables_return_all_candidates(spark):
    vectors = np.random.default_rng(8).standard_normal((6, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table).collect()
    assert sorted((r.query_id, r.vec_id) for r in got) == [(a, b) for a in range(6) for b in range(6) if a != b]


def test_block_decisions_reach_aliases(spark):
    link = '<link href="{}" rel="canonical">'
    pages = [(1, "http://a.org/x#top", link.format("http://b.net/es/1")), (2, "http://b.net/es/1", None), (4, "http://d.org/z", link.format("/q")),
             (3, "http://c.org/y", '<META http-equiv="Refresh" content="0; URL=http://a.org/x">'), (5, None, None), (6, "nourl", ""),
             (7, "http://WWW.Example.com/en/", ""), (8, "http://f.org/q", link.format("http://g.net/fr/")), (9, "http://f.org/q", link.format("http://x.com/"))]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in urls.judge(pages, urls.page_links(pages), urls.RULES).collect()}
    assert got == {1: ("a.org", None, "block"), 2: ("b.net", "net/es/", "block"), 3: ("c.org", None, "block"), 4: ("d.org", None, "allow"),
                   5: ("", None, "allow"), 6: ("", None, "allow"), 7: ("www.example.com", "www.example.com/en/", "allow"),
                   8: ("f.org", None, "allow"), 9: ("f.org", None, "allow")}


def test_relative_links_are_read_as_browsers_do(spark):
    base = "http://A.org/x/y/page?q=1#top"
    links = ["next.html", "?id=2", "../up", "../../../far/./z/..", "./", "/r?a=../b", "//B.net/c", "https://C.org", "#part", "mailto:someone", "a/b/../c", "..", "d?u=http://e/"]
    rows = spark.createDataFrame([(base, to) for to in [*links, "http://f.org/?a=1&amp;b=2"]], "url string, to string")
    pages = rows.select("url", F.format_string('<link rel="canonical" href="%s">', "to").alias("html"))
    expected = {urljoin(base, to).split("#")[0].lower() for to in links if ":" not in to.split("/")[0] or "://" in to} | {"http://f.org/?a=1&b=2"}
    got = {r[0] for r in urls.page_links(pages).select(urls.normal_form(F.col("target"))).collect()}
    assert got == {url if url.count("/") > 2 else url + "/" for url in expected}


def test_language_is_learned(spark):
    endings = {"aa": "ung", "bb": "heit", "cc": "ción", "dd": "ado"}
    rows = [(i, " ".join(w + endings[k] for w in _text(i, 20).split()), k, "x") for i in range(200) for k in endings]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "12 !", "aa", None), (902, "", None, None)], DOCS)
    model = language.train_language_model(docs.where("doc_id % 2 = 0"))
    got = docs.select("*", language.language_of(docs, model).alias("found")).where("doc_id % 2 = 1 or doc_id >= 900").collect()
    assert all(r.found.lang_pred == ("und" if r.doc_id >= 900 else r.lang) for r in got)
    assert language.keep_known_languages(docs, model).columns == docs.columns
    nothing = language.train_language_model(docs.limit(0))
    assert {r[0] for r in docs.select(language.language_of(docs, nothing)["lang_pred"]).collect()} == {"und"}


def test_toxicity_and_quality_are_learned(spark):
    texts = [(i, _text(i, 80) + (" nastyword " + _text(i + 5000, 20) if i % 4 == 0 else "") + (" %%% &&&" * 20 if i % 3 == 0 else "")) for i in range(900)]
    docs = spark.createDataFrame([*texts, (9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 4 == 0)) for i, _ in texts if i % 5] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    model, weights = toxicity.train_toxicity_model(docs, labels), quality.train_quality_model(docs, labels)
    got = docs.select("doc_id", toxicity.toxicity_of(docs, model).alias("t"), quality.quality_of(docs, weights).alias("q")).collect()
    assert all(0 <= r.t <= 1 and 0 <= r.q <= 1 for r in got)
    rest = [r for r in got if r.doc_id % 5 == 0 and r.doc_id < 900]
    assert np.mean([(r.t >= 0.3) == (r.doc_id % 4 == 0) for r in rest]) > 0.95
    assert np.mean([(r.q >= 0.7) == (r.doc_id % 3 != 0) for r in rest]) > 0.95
    assert toxicity.train_toxicity_model(docs, labels.limit(0)).scale.tolist() == [0, 0, 0]


def test_without_labels_documents_are_kept(spark):
    docs = spark.createDataFrame([(i, _text(i), None, "x") for i in range(20)] + [(20, "12 !", None, "x")], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, toxicity.train_toxicity_model(docs, labels)).count() == 21
    assert language.keep_known_languages(docs, language.train_language_model(docs)).count() == 20


def test_network_gradients():
    draw, weights = np.random.default_rng(2), {k: v.astype(np.float64) for k, v in toxicity.new_weights().items()}
    inputs, windows = draw.standard_normal((40, toxicity.INPUTS)), draw.integers(0, 39, (5, toxicity.WINDOW))
    windows[0, 9:] = -1
    slope, keep = draw.standard_normal(5), {}
    toxicity.forward(weights, inputs, windows, keep)
    for name, gradient in toxicity.gradients(weights, inputs, windows, slope, keep).items():
        at, step = np.unravel_index(np.abs(gradient).argmax(), gradient.shape), 1e-2
        loss = []
        for sign in (1, -1):
            moved = {**weights, name: weights[name].copy()}
            moved[name][at] += sign * step
            loss.append(slope @ toxicity.forward(moved, inputs, windows))
        assert (loss[0] - loss[1]) / (2 * step) == pytest.approx(gradient[at], rel=0.02, abs=1e-3)


def test_no_text_at_all():
    nothing = pa.array([], pa.string())
    assert len(simhash.fingerprints(nothing)) == 0
    assert len(quality.score_texts(np.zeros(10, np.float32), nothing)) == 0
