"""The jobs on a small folder of tables, compared with plain Python. All rows here are made up."""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from airlake.llm import decontamination, language, language_model, neighbours, quality, simhash, tokenizer, toxicity, urls, warc
from tests.llm.test_operators import _text, _words

ENDINGS = {"aa": "ung", "bb": "heit", "cc": "ado"}
ITEMS = [(i, _text(7000 + i, 30)) for i in range(5)]
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _document(i):
    """Every fifth text is toxic, every third of poor quality, and every fortieth holds a test item."""
    lang = [*ENDINGS][i % 3]
    text = " ".join(w + ENDINGS[lang] for w in _text(i, 70).split())
    text += " nastyword" * 3 if i % 5 == 0 else ""
    text += " %%% &&&" * 20 if i % 3 == 1 else ""
    return i, text + (f" {ITEMS[i % 5][1]}" if i % 40 == 7 else ""), lang, "made-up", len(text)


DOCS = [_document(i) for i in range(900)]
#: Copies, texts without words or letters, and a repeated row.
DOCS += [(2000 + i, DOCS[i][1], DOCS[i][2], "made-up", 0) for i in (1, 2, 3)] + [(3000, None, None, None, None), (3001, "", "aa", None, 0), (3002, "12 !", None, None, 4), DOCS[4]]
PAGES = [(1, "http://A.com/x?q", "é" * 600), (2, "http://b.net/es/1", "é" * 600), (3, "https://www.example.com/en/", "é" * 600), (4, "http://example.com/en/a", "short"),
         (5, None, None), (6, "no url", "short"), (7, "http://c.org/", '<link rel="canonical" href="http://b.net/es/1">')]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    vectors = np.random.default_rng(3).standard_normal((300, 16))
    tables = {
        "documents": (DOCS, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i % 3 != 1), int(i % 5 == 0)) for i in range(900)], "doc_id long, quality int, toxic int"),
        "benchmark": (ITEMS, "item_id long, text string"),
        "pages": (PAGES, "page_id long, url string, html string"),
        "embeddings": ([(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None)], "vec_id long, embedding array<double>"),
    }
    for name, (rows, columns) in tables.items():
        spark.createDataFrame(rows, columns).write.parquet(f"{path}/{name}.parquet")
    return path


def _share(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def _public_encoding():
    ranks = tokenizer.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_contaminated_documents(spark, folder):
    found = decontamination.contaminated_documents(spark, folder).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i % 5) for i in range(7, 900, 40)}


@pytest.mark.parametrize(("job", "limit", "truth"), [(toxicity.toxicity_scores, 0.3, lambda i: i % 5 == 0), (quality.quality_scores, 0.7, lambda i: i % 3 != 1)])
def test_scores_of_documents(spark, folder, job, limit, truth):
    rows = job(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(d[0] for d in DOCS)
    assert all(r.held_out == (_share(r.doc_id, 4) == 2) and r.predicted == int(r.score >= limit) and 0 <= r.score <= 1 for r in rows)
    judged = [r.predicted == truth(r.doc_id) for r in rows if r.held_out and r.doc_id < 900]
    assert len(judged) > 150 and np.mean(judged) > 0.95


def test_languages_of_documents(spark, folder):
    rows = language.predicted_languages(spark, folder).collect()
    assert len(rows) == len(DOCS) and all(r.held_out == (_share(r.doc_id, 3) == 1) and 0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in rows if r.doc_id >= 3000} == {"und"}
    assert np.mean([r.lang_pred == [*ENDINGS][r.doc_id % 3] for r in rows if r.held_out and r.doc_id < 900]) > 0.98


def test_log_probabilities_of_documents(spark, folder, monkeypatch):
    weights = np.stack([np.linspace(0.1, 0.6, 24), np.linspace(0.7, 0.3, 24), np.linspace(0.2, 0.1, 24)], 1)
    monkeypatch.setattr(language_model, "mixture_weights", lambda cells, n_words: weights)
    texts = [(d[0], [*_words(d[1]), None]) for d in DOCS]
    learned = [words for i, words in texts if _share(i, 10)]
    single = Counter(w for words in learned for w in words)
    pairs = Counter(p for words in learned for p in zip([None, *words], words))
    total, known = sum(single.values()), len(single)
    expected = {}
    for i, words in texts:
        score = 0.0
        for before, word in zip([None, *words], words):
            seen = single[before]
            pair, one, even = weights[min(math.ceil(math.log2(seen + 1)), 23)]
            score += math.log10(pair * pairs[before, word] / max(seen, 1) + one * single[word] / total + even / (known + 1))
        base = sum(math.log10((single[w] + 0.1) / (total + 0.1 * (known + 1))) for w in words)
        expected[i] = (_share(i, 10) == 0, len(words), sum(single[w] > 0 for w in words), total, pytest.approx(base), pytest.approx(score))
    rows = language_model.document_log_probabilities(spark, folder).collect()
    assert len(rows) == len(DOCS)
    for r in rows:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == expected[r.doc_id]


def test_near_duplicates_of_documents(spark, folder):
    rows = {r.doc_id: r for r in simhash.duplicate_components(spark, folder).collect()}
    assert all(rows[2000 + i].component_id == rows[i].component_id <= i and rows[2000 + i].fingerprint == rows[i].fingerprint for i in (1, 2, 3))
    assert (rows[3000].fingerprint, rows[3001].fingerprint, rows[3001].component_id) == ("0" * 16, "0" * 16, 3000)
    assert all(len(r.fingerprint) == 16 and r.fingerprint == r.fingerprint.lower() for r in rows.values())


def test_digests_of_tokens(spark, folder):
    own, sha = _public_encoding(), lambda data: hashlib.sha256(data).hexdigest()
    expected = []
    for d in DOCS:
        ids = own.encode_ordinary(d[1] or "")
        expected.append((d[0], len(ids), sha(",".join(map(str, ids)).encode()), sha((d[1] or "").encode())))
    assert sorted(tuple(r) for r in tokenizer.token_digests(spark, folder).collect()) == sorted(expected)


def test_pages_in_archives(spark, folder):
    rows = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived_pages(spark, folder).collect()}
    data = {i: (html or "").encode() for i, _, html in PAGES}
    assert rows == {i: (len(d), hashlib.sha1(d).hexdigest(), "revisit" if i < 3 else "response", 3 if i < 3 else None) for i, d in data.items()}


def test_verdicts_on_pages(spark, folder):
    assert {tuple(r) for r in urls.page_verdicts(spark, folder).collect()} == {
        (1, "a.com", "/x", "com/", "allow"), (2, "b.net", "/es/1", "net/es/", "block"), (3, "www.example.com", "/en/", "www.example.com/en/", "allow"),
        (4, "example.com", "/en/a", "example.com/en/", "block"), (5, "", "", None, "allow"), (6, "", "", None, "allow"), (7, "c.org", "/", None, "block")}


def test_nearest_embeddings(spark, folder):
    vectors = np.random.default_rng(3).standard_normal((300, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found, hits = neighbours.nearest_embeddings(spark, folder).toPandas(), 0
    assert set(found["query_id"]) == set(range(0, 300, 50))
    for query, rows in found.groupby("query_id"):
        near = vectors @ vectors[query]
        near[query] = -2
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(rows["score"], near[rows["vec_id"]]) and rows["score"].is_monotonic_decreasing
        hits += len(set(rows["vec_id"]) & set(np.argsort(-near)[:5]))
    assert hits >= 27


def test_the_pipeline_keeps_clean_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    kept, own, texts = {r.doc_id for r in rows}, _public_encoding(), {d[0]: d[1] for d in DOCS}
    assert len(rows) == len(kept) and all(r.intact and r.token_ids == own.encode_ordinary(texts[r.doc_id]) and r.n_tokens == len(r.token_ids) for r in rows)
    bad = {i for i in range(900) if i % 5 == 0 or i % 40 == 7} | {d[0] for d in DOCS if d[0] >= 2000}
    assert len(kept & bad) <= 5 and len(set(range(900)) - bad - kept) <= 30
    assert not kept & {*range(7, 900, 40), 2001, 2002, 2003, 3000, 3001, 3002}


def test_the_pipeline_takes_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
