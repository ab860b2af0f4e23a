"""Ranked search, piece encoding and resampling against plain computations over small made-up tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from ledgerline.llm import ranked_search as searching
from ledgerline.llm.corpus_jobs import piece_model_file
from ledgerline.llm.pieces import decode_texts, encode_texts
from ledgerline.llm.ranked_search import best_documents, ranked_search
from ledgerline.llm.resampling import resample

# further columns carry the names of inner ones
DOCS = "doc_id long, text string, id string, score string, rank string, n string, ids string"
ITEMS = "item_id long, text string, terms string"


def _documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, text, "x", "x", "x", "x", "x") for i, text in zip(ids, texts)], DOCS)


def _items(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, text, "x") for i, text in zip(ids, texts)], ITEMS)


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def _random_texts(seed, count, longest):
    rng = np.random.default_rng(seed)
    return [" ".join(f"w{n}" for n in rng.zipf(1.3, rng.integers(1, longest)) if n < 500) for _ in range(count)]


def _ranking(texts, ids, query, top):
    """Scores of all documents for one query, computed one by one."""
    held = [(i, Counter(_terms(text))) for i, text in zip(ids, texts)]
    n_docs = sum(1 for _, terms in held if terms)
    total = sum(sum(terms.values()) for _, terms in held)
    found = []
    for i, terms in held:
        score = 0
        for term in set(_terms(query)):
            df = sum(1 for _, other in held if term in other)
            if term in terms:
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                m = 50 + 50 * sum(terms.values()) * n_docs // total
                score += weight * (10**9 * terms[term] // (1000 * terms[term] + 20 * m))
        if score > 0:
            found.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:top], 1)]


@pytest.mark.parametrize("block_entries", [50, 1_000_000])
def test_ranked_search_agrees_with_scoring_every_document(spark, monkeypatch, block_entries):
    monkeypatch.setattr(searching, "BLOCK_ENTRIES", block_entries)
    texts = _random_texts(5, 150, 60) + [None, "", "...", "w1 " * 30_000 + "rare Ünder", "W7 w9 rare", "W7 w9 rare", "ünder"]
    queries = ["w7 w9 w9 RARE w1", "Ünder w2", None, "", "unknown", " ".join(f"w{n}" for n in range(80))]
    found = ranked_search(_documents(spark, texts), _items(spark, queries), top=20).collect()
    for number, query in enumerate(queries):
        rows = sorted((r["rank"], r["id"], r["score"]) for r in found if r["query_id"] == number)
        assert rows == _ranking(texts, range(len(texts)), query, 20)


def test_ranked_search_in_portions_and_with_missing_or_equal_ids(spark, monkeypatch):
    monkeypatch.setattr(searching, "TERMS_TOGETHER", 2)
    texts = ["a b", "a b", "b c", "c d", "e"]
    found = ranked_search(_documents(spark, texts, [3, 3, None, 1, 2]), _items(spark, ["a", "c", "d", "e"], [1, 1, None, 7]))
    rows = sorted((r["query_id"] or 0, r["rank"], r["id"] or 0) for r in found.collect())
    assert [(query, i) for query, _, i in rows] == [(0, 1), (1, 1), (1, 3), (1, 3), (1, 0), (7, 2)]  # missing ids last


def test_ranked_search_of_empty_tables(spark):
    docs, items = _documents(spark, ["a b"]), _items(spark, ["a"])
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0


def test_best_documents_reads_until_all_scores_are_exact():
    rng = np.random.default_rng(2)
    lists, total = [], np.zeros(3000, dtype=np.int64)
    for length in (3000, 2500, 900, 40, 1):
        documents, impacts = rng.permutation(3000)[:length], np.sort(rng.integers(1, 50, length))[::-1]
        total[documents] += impacts
        lists.append((documents, impacts.astype(float)))
    found, sums = best_documents(lists, 3000, 25)
    expected = sorted(range(3000), key=lambda d: (-total[d], d))[:25]
    assert found.tolist() == expected and sums.tolist() == total[expected].tolist()


def test_pieces_equal_those_of_the_library(spark):
    library = SentencePieceProcessor(model_file=piece_model_file())
    rng = np.random.default_rng(3)
    signs = list("  \n\tthe in er▁ .,<0x>àé漢字́😀{}();=\x00")
    texts = [None, "", " ", "   a  b ", "▁", "<s> </s> <0x41>", "x" * 50_000, " " * 5_000, "the " * 20_000]
    texts += ["".join(rng.choice(signs, rng.integers(1, 50))) for _ in range(2000)]
    texts += ["".join(library.id_to_piece(int(n)) for n in rng.integers(259, 32_000, 4)).replace("▁", " ") for _ in range(2000)]
    encoded = encode_texts(_documents(spark, texts), piece_model_file())
    found = {r["id"]: (r["ids"], r["text"]) for r in decode_texts(encoded, piece_model_file()).collect()}
    for number, text in enumerate(texts):
        ids = library.encode(text or "")
        assert found[number] == (ids, library.decode(ids)), text


def test_pieces_of_empty_tables_and_missing_ids(spark):
    docs = _documents(spark, ["a"], [None])
    assert encode_texts(docs.limit(0), piece_model_file()).count() == 0
    missing = spark.createDataFrame([(1, None)], "id long, ids array<int>")
    assert decode_texts(missing, piece_model_file()).first()["text"] is None


def _drawn(texts, ids, targets, percent, least_words, longest, buckets, seed):
    """The same draw, one text at a time."""
    def runs(text):
        words = _terms(text)
        return [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    def counts(all_texts):
        return Counter(zlib.crc32(run.encode()) % buckets for text in all_texts for run in runs(text))
    ours, wanted = counts(texts), counts(targets)
    size, target_size = sum(ours.values()), sum(wanted.values())
    rows = []
    for i, text in zip(ids, texts):
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (size + buckets) / ((ours[b] + 1) * (target_size + buckets))))
                 for b in (zlib.crc32(run.encode()) % buckets for run in runs(text))]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(_terms(text)), len(gains), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    long_enough = sorted((row for row in rows if row[1] >= least_words), key=lambda row: (-row[4], row[0]))
    for rank, row in enumerate(long_enough[:len(long_enough) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_agrees_with_one_text_at_a_time(spark, longest):
    texts = _random_texts(8, 200, 60) + [None, "", "ÀB Àb", "w1 w2 " * 20_000, "w3 w4 " * 15, "w3 w4 " * 15]
    targets = _random_texts(9, 20, 30) + [None, ""]
    found = resample(_documents(spark, texts), _items(spark, targets), 30, 10, longest, 300, 7)
    rows = sorted((r["id"], r["n_words"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in found.collect())
    assert rows == _drawn(texts, range(len(texts)), targets, 30, 10, longest, 300, 7)


def test_resampling_of_empty_tables_and_missing_ids(spark):
    docs, items = _documents(spark, ["a b c"] * 3, [None, 1, 1]), _items(spark, ["a"])
    assert resample(docs.limit(0), items).count() == 0
    rows = resample(docs, items.limit(0), percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]


def test_resampling_prefers_documents_like_the_target(spark):
    rng = np.random.default_rng(4)
    like = [" ".join(f"good{n}" for n in rng.integers(0, 50, 60)) for _ in range(100)]
    unlike = [" ".join(f"other{n}" for n in rng.integers(0, 50, 60)) for _ in range(900)]
    found = resample(_documents(spark, like + unlike), _items(spark, like[:30]), percent=10)
    drawn = [r["id"] for r in found.where("rank is not null").collect()]
    assert len(drawn) == 100 and sum(i < 100 for i in drawn) >= 80

