"""The ready-made corpus jobs against plain versions, on the smallest tables and those with nulls and repeats."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import test_near_copies
import test_repeated_text
from ledgerline.llm import queries
from table_helpers import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def table(folder, name, *columns):
    return [tuple(r.values()) for r in pq.read_table(f"{folder}/{name}.parquet", columns=list(columns)).select(columns).to_pylist()]


def found(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()), key=repr)


def test_repeated_passages(spark, folder):
    want = [(d, n, n - len(kept), spans, sha256(kept).hexdigest())
            for d, n, spans, kept in test_repeated_text.brute_force(table(folder, "documents", "doc_id", "text"))]
    got = found(queries.repeated_passages(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == sorted(want, key=repr)


def test_packed_sequences(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    want, total = [], 0
    for doc, text in table(folder, "documents", "doc_id", "text"):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        total += len(ids)
        want += [(doc, at // 4096, at, len(ids[at:at + 4096]), zlib.crc32(np.array(ids[at:at + 4096], "<u4").tobytes()))
                 for at in range(0, len(ids), 4096)]
    rows = queries.packed_sequences(spark, folder).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    room = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == room[r.sequence_id]
        room[r.sequence_id] += r.length
    assert max(room.values()) <= 4096 and len(room) <= math.ceil(total / 4096) + 1


def test_near_copy_components(spark):
    folder = os.path.join(data_root(), "sf0.001")
    assert found(queries.near_copy_components(spark, folder), "doc_id", "n_shingles", "component_id") == sorted(
        test_near_copies.brute_force(table(folder, "documents", "doc_id", "text")), key=repr)


def test_toxicity_scores(spark, folder):
    rows = queries.toxicity_scores(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(d for d, in table(folder, "documents", "doc_id"))
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_document_shards(spark, folder):
    texts = dict(table(folder, "documents", "doc_id", "text"))
    rows = queries.document_shards(spark, folder).collect()
    assert len(rows) == len(texts)
    bytes_of, slots = Counter(), {}
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "bytes", None)
        bytes_of[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(8))
    largest = max(len((t or "").encode()) for t in texts.values())
    assert max(bytes_of.values()) - min(bytes_of.values()) <= max(largest, 0.02 * sum(bytes_of.values()) / 8)


def test_nearest_embeddings(spark, folder):
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in table(folder, "embeddings", "vec_id", "embedding")
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    want = []
    for query in np.flatnonzero(ids % 100 == 0):
        score = vectors @ vectors[query]
        order = [i for i in np.lexsort((ids, -score)) if i != query][:10]
        want += [(int(ids[query]), n, int(ids[i]), int(score[i])) for n, i in enumerate(order, 1)]
    assert found(queries.nearest_embeddings(spark, folder), "query_id", "rank", "vec_id", "score") == sorted(want, key=repr)


def test_source_mix(spark, folder):
    texts = {d: (len(WORD.findall(t or "")), s) for d, t, s in table(folder, "documents", "doc_id", "text", "source")}
    total = Counter()
    for size, source in texts.values():
        total[source] += size
    rows = queries.source_mix(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        size, source = texts[r.doc_id]
        assert (r.size, r.source_size) == (size, total[source]) and 0 <= r.taken <= 3 * size
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(total.values()), rel=1e-6)


def test_url_verdicts(spark, folder):
    def judged(url):
        if url is None or "://" not in url:
            return "", "", None
        host, rest = re.fullmatch(r"([^/?#]*)(.*)", url.split("://", 1)[1], re.S).groups()
        host, path = re.sub("[A-Z]+", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest)[0]
        fits = [rule for rule in queries.URL_RULES if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])]
        return host, path, max(fits, key=len, default=None)
    rows = queries.url_verdicts(spark, folder).collect()
    urls = dict(table(folder, "pages", "page_id", "url"))
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule) == judged(urls[r.page_id])
        assert r.verdict == queries.URL_RULES[r.rule] if r.rule else r.verdict in ("allow", "block")


def test_subword_round_trip(spark, folder):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    want = []
    for doc, text in table(folder, "documents", "doc_id", "text"):
        ids = library.encode(text or "", add_eos=True)
        want.append((doc, len(ids), *(sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids)))))
    assert found(queries.subword_round_trip(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(want, key=repr)


def test_aligned_tokens(spark, folder):
    rows = queries.aligned_tokens(spark, folder).collect()
    texts = dict(table(folder, "documents", "doc_id", "text"))
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.n_groups <= min(r.n_a, r.n_b) and max(r.n_a, r.n_b) <= r.n_links < r.n_a + r.n_b + 1
        assert r.n_best <= r.n_links <= r.count_sum and (r.groups_sha256 == "") == (r.n_a == 0)
        assert r.n_a or not texts[r.doc_id] or "▁" in texts[r.doc_id]
