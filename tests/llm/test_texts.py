"""Text operators against plain restatements on small rows.

The texts are made up for the test: copies, repeated passages, personal data
that belongs to nobody, broken spacing, nulls and very long words.
"""

import random
import re
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import language, near_copies, passages, private_terms, sharding

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("abcdefgé", k=RANDOM.randint(1, 7))) for _ in range(400)]


def prose(words):
    return " ".join(RANDOM.choices(VOCABULARY, k=words))


PASSAGE = prose(30)
FIRST = prose(200)
TEXTS = [
    FIRST, FIRST, FIRST.upper(), FIRST + " " + prose(20), prose(10) + "\n" + PASSAGE + "\t" + prose(9), PASSAGE, f"{prose(3)}  {PASSAGE}",
    None, "", "  \n", "one", "one", "two words", "x" * 50_000, "a\x0bb\x1cc d e f", prose(5000), *(prose(60) for _ in range(10)),
]
WORD = re.compile("[^\x20\x09-\x0D]+")


def test_near_copies_equal_all_pairs(docs):
    lowered = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in TEXTS]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in lowered]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, j in combinations(range(len(TEXTS)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs(TEXTS)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_repeated_rows_and_missing_ids_among_near_copies(spark):
    one, two, three = (prose(50) for _ in range(3))
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (2, three), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, table, "").collect()
    assert sorted((r.text for r in kept), key=str) == sorted([one, two, three, None], key=str)
    assert {r.text: r.doc_id for r in kept if r.doc_id < 1 << 62} == {one: 1, three: 2}


def test_small_trees_keep_each_pair_with_enough_room():
    draw = np.random.default_rng(3)
    points = draw.integers(0, 4, (60, near_copies.GROUPS)).astype(np.uint8)
    points[1::3] = points[::3]
    sizes, known, tree = points.sum(axis=1, dtype=np.int64), draw.integers(0, 40, 60), np.repeat([0, 1, 2, 5], [1, 32, 3, 24])
    room = {(i, j) for i, j in combinations(range(60), 2) if tree[i] == tree[j] and known[i] != known[j]
            and 175 * int(np.minimum(points[i], points[j]).sum()) >= 75 * int(sizes[i] + sizes[j])}
    i, j = near_copies.leaf_pairs(pd.Series([p.tobytes() for p in points]), sizes, known, tree, 75)
    assert room and set(zip(i.tolist(), j.tolist(), strict=True)) == room
    none = np.zeros(0, np.int64)
    assert [len(x) for x in near_copies.leaf_pairs(pd.Series([], dtype=object), none, none, none, 75)] == [0, 0]


def test_a_pair_that_shares_many_shingles_is_met_once():
    shared = np.array([[-7, 3, 5, 9], [-7, 3, 5, 8], [1, 3, 5, 9]])
    i, j, token = (np.array(x) for x in zip((0, 1, -7), (0, 1, 3), (0, 1, 5), (0, 2, 3), (0, 2, 5), (0, 2, 9), (1, 2, 3), (1, 2, 5)))
    met = near_copies.first_met(token, shared, i, j)
    assert met.tolist() == [True, False, False, True, False, False, True, False]


def test_chains_of_links_lead_to_their_smallest_document(spark):
    ties = spark.createDataFrame([(0, 1), (1, 2), (2, 3), (3, 4), (0, 5), (7, 9)], "a long, b long")
    assert dict(near_copies.highest_known(ties).collect()) == {1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 9: 7}


def test_marks_of_windows_spread_evenly():
    marks = np.unique(passages.window_marks(np.random.default_rng(3).integers(0, 1 << 64, 50_000, np.uint64), 13, 5))
    assert np.bincount((marks >> np.uint64(62)).astype(int)).max() < 0.3 * len(marks)


@pytest.mark.parametrize("compared", [passages.COMPARED, 5])
def test_repeated_passages_equal_a_window_scan(docs, monkeypatch, compared):
    monkeypatch.setattr(passages, "COMPARED", compared)
    first, expected = {}, {}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), i) < i:
                gone |= set(range(at, at + 13))
        expected[i] = (len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone))
    rows = passages.without_repeated_passages(docs(TEXTS).withColumn("kept", F.lit(1))).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == expected


def test_windows_of_a_frequent_phrase_are_compared_in_parts(spark):
    hashes, ids = np.repeat(np.arange(500, dtype=np.uint64), 2), np.arange(1000)
    row = (7, np.zeros(1000, np.int32).tobytes(), hashes.tobytes(), ids.tobytes())
    rows = spark.createDataFrame([row, row], "bucket int, starts binary, hashes binary, ids binary")
    found = [(r.part, np.frombuffer(r.hashes, np.uint64)) for r in passages.bounded_groups(rows, 100).collect()]
    assert sum(len(h) for _, h in found) == 2000 and max(len(h) for _, h in found) <= 50
    assert len({(part, h) for part, own in found for h in own.tolist()}) == 500


@pytest.mark.parametrize("text,spans", [
    ("a@b.c_d@e.f.g", [("email", 0, 5), ("email", 5, 13)]),
    ("x@y 1.2.3.4.5.6.7.8 300.1.1.1", [("ip", 4, 11), ("ip", 12, 19)]),
    ("\U0001f600 4111 1111 1111 1111, 4111-1111-1111-1112", [("card", 2, 21)]),
    ("call +1 (415) 555-2671 or +12", [("phone", 5, 22)]),
    ("@" * 99, []), ("1" * 5000, []), (None, []), ("", []),
])
def test_personal_data(docs, text, spans):
    rows = private_terms.base_spans(docs([text])).collect()
    assert sorted((r.kind, r.start, r.end) for r in rows) == sorted(spans)


def test_words_that_reveal_an_address_go_too(docs):
    around = [("we", "then"), ("one", "with"), ("he", "for"), ("they", "by")]
    texts = [f"{a} Quixbert {b} z@q.example.com" for a, b in around] + ["only quixbert"] + [f"plain text {i}" for i in range(200)]
    table = docs(texts)
    clean = [r.text for r in private_terms.sanitised(table, private_terms.private_spans(table)).orderBy("doc_id").collect()]
    assert clean[0] == "we [TERM] then [EMAIL]" and clean[4] == "only [TERM]" and clean[5:] == texts[5:]


@pytest.mark.parametrize("form", ["{name} {mail}", "{mail} {name}", "{name} {far} {mail}", "{name} {far} a@b.example.org {far} {mail} {far}"])
def test_a_name_counts_anywhere_in_a_document(docs, form):
    # Names, addresses and texts are made up for the test.
    plain = [f"plain text {prose(40)}" for _ in range(200)]
    ends = ["", " then", " with", " for us"]
    texts = [form.format(name="Quixbert", mail="z@q.example.com", far=" ".join(plain[i].split()[:30])) + end for i, end in enumerate(ends)]
    table = docs(texts + plain)
    clean = [r.text for r in private_terms.sanitised(table, private_terms.private_spans(table)).orderBy("doc_id").collect()]
    assert not any("Quixbert" in text for text in clean) and clean[4:] == plain


def test_texts_with_one_id_keep_their_own_cuts(spark):
    # Addresses are made up for the test.
    rows = [(1, "write to someone@q.example.com now", "a"), (1, "nothing private stands in this text", "b"), (None, "or to me@q.example.com", "c"), (2, None, "d")]
    table = spark.createDataFrame(rows, "doc_id long, text string, _of string").withColumn("kept", F.col("_of"))
    wanted = {"a": "write to [EMAIL] now", "b": rows[1][1], "c": "or to [EMAIL]", "d": None}
    assert {r._of: r.text for r in private_terms.sanitised(table, private_terms.private_spans(table)).collect()} == wanted
    staged = corpus_pipeline.replace_private_data(spark, corpus_pipeline.cut_repeated_passages(spark, table, ""), "")
    assert staged.columns == table.columns
    assert {r._of: (r.text, r.kept) for r in staged.collect()} == {k: (v, k) for k, v in wanted.items()}


def test_three_surroundings_are_always_enough(docs):
    # Names and addresses are made up for the test.
    names = ["qu" + "".join(chr(ord("a") + i // 26**k % 26) for k in range(3)) + "x" for i in range(2000)]
    table = docs([f"{word} {name} {i}@q.example.com" for i, name in enumerate(names) for word in ("we", "he", "me")])
    found = private_terms.revealing_terms(table, private_terms.base_spans(table))
    assert {r.term for r in found.collect()} == set(names)


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "вгдеж"}
    rows = [(i, " ".join("".join(RANDOM.choices(letters[lang], k=5)) for _ in range(30)), lang) for i, lang in enumerate(list(letters) * 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language.learn_filters(table.filter("doc_id < 90"))
    asked = table.filter("doc_id >= 90").union(spark.createDataFrame([(900, None, "x"), (901, "12 !", "x")], table.schema))
    found = asked.select("doc_id", "lang", language.language_of(spark, F.col("text"), filters).alias("f")).select("*", "f.*").collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in found)
    assert language.learn_filters(table.limit(0)).languages == []


def test_every_labelled_language_is_learned(spark):
    rows = [(i, " ".join("".join(chr(0x4E00 + 5 * (i % 130) + RANDOM.randrange(5)) for _ in range(4)) for _ in range(40)), f"l{i % 130}") for i in range(390)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language.learn_filters(table.filter("doc_id < 260"))
    assert filters.languages == sorted({lang for *_, lang in rows})
    assert language.judge(filters, [text for _, text, _ in rows[260:]])[0] == [lang for *_, lang in rows[260:]]


def test_a_new_shard_only_takes(spark):
    ids = spark.range(5000).union(spark.createDataFrame([(None,)], "id long"))
    rows = ids.select(sharding.shard_of(F.col("id"), 24).alias("old"), sharding.shard_of(F.col("id"), 25).alias("new")).collect()
    assert {r.new for r in rows if r.old != r.new} == {24}
    assert 100 < sum(r.old != r.new for r in rows) < 320


def test_empty_tables(docs):
    empty = docs(["x"]).limit(0)
    for operator in (near_copies.near_copies, passages.without_repeated_passages, private_terms.private_spans):
        assert operator(empty).count() == 0


def test_hashes_of_words_ignore_spacing():
    import pyarrow as pa

    from shelfwise.llm.words import hash_words

    words = hash_words(pa.array(["a  b", None, "b\na", "", "ab"]))
    assert words.first.tolist() == [0, 2, 2, 4, 4, 5]
    assert words.hashes[:2].tolist() == words.hashes[2:4][::-1].tolist() and len(set(words.hashes.tolist())) == 3
