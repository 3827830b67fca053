"""Tokenizer, vector and archive operators against libraries and brute force."""

import base64
import hashlib
import os
import random
import zlib
from itertools import product

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import merge_codec, packing, vector_duplicates, vector_search, warc

TEXTS = ["Plain text, with 12 words.", None, "", "  two  spaces ", "a\nb\r\n\tc", "\U0001f600 ½ x² 漢字 \x00\x1c", "▁ <s> </s> <0x0A>",
         "word" * 3000, "it's we'll 'tis", "é" * 40, "many words " * 700,
         "a <|endoftext|> b", "<|endoftext|>", "<|endoftext| >"]
FOLDER = os.environ["TOKENIZER_DIR"]


def test_pieces_equal_the_library(docs):
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in merge_codec.encode_documents(docs(TEXTS), model).collect():
        ids = [library.bos_id(), *library.encode(TEXTS[row.doc_id] or ""), library.eos_id()]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.decoded == library.decode(ids)


def test_each_new_word_is_merged_once_and_with_others(monkeypatch):
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        codec = merge_codec.MergeCodec(file.read())
    monkeypatch.setattr(merge_codec, "TOGETHER", 50)
    alone = []
    monkeypatch.setattr(codec, "merge", lambda word, merge=codec.merge: alone.append(word) or merge(word))
    draw = random.Random(5)
    texts = [" ".join("".join(draw.choices("abeinorst", k=draw.randint(1, 20))) for _ in range(n)) for n in (0, 1, 30, 200)]
    found = codec.encode([*texts, "漢字😀 " + texts[2]])
    codec.check()
    for text, ids in zip([*texts, "漢字😀 " + texts[2]], found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == codec.library.encode(text, add_bos=True, add_eos=True)
    assert len(alone) <= 1


def test_packed_pieces_hold_every_token(docs):
    tokenizer = Tokenizer.from_str(packing.byte_vocabulary())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}
    sizes = {i: len(x) for i, x in ids.items()}
    rows = packing.pack_documents(docs(TEXTS), packing.byte_vocabulary(), capacity=100).collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for place in places.values():
        place.sort()
        assert [at for at, _ in place] == [sum(n for _, n in place[:i]) for i in range(len(place))] and sum(n for _, n in place) <= 100
    assert {i: sum(r.length for r in rows if r.doc_id == i) for i in sizes} == sizes
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())


@pytest.mark.parametrize("counts", [{5: 7, 3: 9, 2: 4}, {10: 3}, {1: 25}, {7: 2, 6: 2, 4: 2, 3: 2}, {}])
def test_runs_fill_the_smallest_gap(counts):
    gaps, used = [], 0
    for size in sorted(counts, reverse=True):
        for _ in range(counts[size]):
            fitting = [g for g in gaps if g >= size]
            if fitting:
                gaps[gaps.index(min(fitting))] -= size
            else:
                gaps.append(10 - size)
                used += 1
    rounds = packing.match_runs(counts, 10)
    last = {length: rank for length, rank, *_ in rounds.tolist()}
    assert set(last) == set(counts)
    opened = max((first + -(-(counts[n] - rank) // each) if rank == last[n] else first + 1 for n, rank, first, each, _ in rounds.tolist()), default=0)
    assert opened == used


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters with equal and nearly equal members, and unusable vectors."""
    random = np.random.default_rng(3)
    centres = random.normal(size=(30, 12))
    rows = [(i, (centres[i % 30] + random.normal(size=12) * random.choice([0, 0.1, 0.4])).tolist()) for i in range(600)]
    odd = [(600, None), (601, [0.0] * 12), (602, [float("nan")] * 12), (603, [None] * 12), (604, [1.0] * 5)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), np.array([v for _, v in rows], dtype=np.float32).astype(float)


def test_vector_links_equal_all_pairs(vectors):
    table, values = vectors
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(len(unit))
    for _ in unit:
        group = np.minimum(group, np.where(linked, group, len(unit)).min(axis=1))
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.near_duplicate_vectors(table, tile=64).collect()}
    assert found == {i: (int(linked[i].sum()), int(group[i])) for i in range(len(unit))} | {i: (0, i) for i in range(600, 605)}


@pytest.mark.parametrize("near", [3, 400])
def test_rounding_does_not_decide_at_the_threshold(spark, near):
    # (9, a, b, c, d) has a cosine of exactly 0.9 with (1, 0, 0, 0, 0) if the squares of the rest sum to 19.
    # More such vectors take the other way of comparing.
    found = [(9, *v) for v in product(range(-4, 5), repeat=4) if sum(x * x for x in v) == 19][:near]
    assert len(found) >= min(near, 100)
    rows = [(0, [1.0, 0.0, 0.0, 0.0, 0.0]), *((i, [float(x) for x in v]) for i, v in enumerate(found, 1))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    links = {r.vec_id: r.n_links for r in vector_duplicates.near_duplicate_vectors(table).collect()}
    assert links[0] == len(found)


def test_recall_where_not_everything_is_searched(vectors, monkeypatch):
    monkeypatch.setattr(vector_search, "FEWEST", 60)
    test_nearest_vectors(vectors)


def test_nearest_vectors(vectors):
    table, values = vectors
    rows = vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for query in range(0, 600, 20):
        away = np.sqrt(((values - values[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(600), away)) if i != query][:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query)
        assert [r for r, *_ in mine] == list(range(1, 11)) and all(s == pytest.approx(away[i]) for _, i, s in mine)
        hits += len({i for _, i, _ in mine} & set(best))
    assert hits >= 0.9 * 300


def test_blocks_of_queries_find_the_same(vectors, monkeypatch):
    def found():
        return sorted(map(tuple, vector_search.nearest_neighbours(vectors[0], F.col("vec_id") % 20 == 0).collect()))

    whole = found()
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    monkeypatch.setattr(vector_search, "ENTRIES", 50)
    assert len(whole) == 300 and found() == whole


def test_vectors_of_every_length_meet(spark):
    lengths = {0: 3, 1: 3, 2: 3, 3: 2, 4: 2, 5: 1, 6: 1, 7: 5}
    table = spark.createDataFrame([(i, [1.0] * n) for i, n in lengths.items()], "vec_id long, embedding array<float>")
    same = {i: [j for j, m in lengths.items() if m == n] for i, n in lengths.items()}
    links = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.near_duplicate_vectors(table).collect()}
    assert links == {i: (len(ids) - 1, ids[0]) for i, ids in same.items()}
    found = vector_search.nearest_neighbours(table, F.lit(True)).collect()
    assert sorted((r.query_id, r.vec_id) for r in found) == [(i, j) for i, ids in same.items() for j in ids if i != j]


def test_archives_round_trip(spark, tmp_path):
    # One payload pretends to hold records of its own.
    trap = "x" + warc.MAGIC + "WARC-Record-ID: <urn:page:9>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" + warc.MAGIC + "\r\n\r\ny"
    head = warc.MAGIC + "WARC-Type: revisit\r\nWARC-Record-ID: <urn:page:9>\r\n"
    broken = ["x" + head + "Content-Length: 3\r\n\r\nabc\r\n\r\n", "x" + head + f"Content-Length: {'9' * 30}\r\n\r\n",
              "x" + head.replace("9", "9" * 30) + "Content-Length: 3\r\n\r\nabc", "x" + head + "Content-Length: 3\r\n\r\nContent-Length: x\r\n\r\n"]
    pages = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: trap, 6: "line\r\n\r\n", 7: trap, 8: warc.MAGIC} | dict(enumerate(broken, 10))
    table = spark.createDataFrame([(i, "http://a b/\n", h) for i, h in pages.items()], "page_id long, url string, html string").coalesce(2)
    warc.write_archives(table, str(tmp_path / "archives"))
    found = {r.page_id: tuple(r)[1:] for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    for i, html in pages.items():
        payload = (html or "").encode()
        stored = max(j for j, other in pages.items() if (other or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found.pop(i) == (len(payload), digest, *(("response", None) if stored == i else ("revisit", stored)))
    assert not found


def test_pages_without_an_id_are_archived_too(spark, tmp_path):
    trap = "x" + warc.MAGIC + "y"
    pages = [(1, "a"), (None, "b"), (2, "c"), (None, "a"), (None, trap), (None, None), (3, "d")]
    table = spark.createDataFrame([(i, "http://a/", h) for i, h in pages], "page_id long, url string, html string").coalesce(1)
    warc.write_archives(table, str(tmp_path / "archives"))
    rows = warc.read_archives(spark, str(tmp_path / "archives")).collect()
    digests = [base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for _, h in pages]
    expected = [(i, len(h or ""), d, "response", None) for (i, h), d in zip(pages, digests, strict=True)]
    expected[3] = (None, 1, digests[3], "revisit", 1)
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
