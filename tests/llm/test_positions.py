"""Benchmark decontamination against a plain search through all words."""

import random
import re

from lakeshore.llm.positions import contamination, index_documents, near_matches, phrases_of, with_counts

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
DOCS = "doc_id long, text string, n_words string, place string, phrase string"


def cut(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORDS.findall(lower)


def searched(text, items):
    """Words of a text inside a window of an item, and the items with one."""
    words, hit, named = cut(text), set(), set()
    for item_id, item in items:
        item = cut(item)
        size = min(10, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                named.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in named if i is not None)


def compare(spark, docs, items):
    table = spark.createDataFrame([(*row, "a", "b", "c") for row in docs], DOCS)
    questions = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(table, questions, ["doc_id"]).collect()
    expected = sorted(((doc_id, *searched(text, items)) for doc_id, text in docs), key=repr)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=repr) == expected
    return expected


def test_all_windows_are_found(spark):
    # Made-up texts of few words, so that windows overlap, repeat and nearly match.
    draw = random.Random(3)
    letters = ["a", "B", "c", "É", "d1", "日本"]

    def text(size):
        return "".join(draw.choice(letters) + draw.choice([" ", ", ", "\n", "-", "\x00"]) for _ in range(size))

    items = [(i, text(size)) for i, size in enumerate([10, 12, 15, 30, 3, 2, 11, 25])]
    items += [(8, "B"), (9, None), (10, "?!"), (None, "only here"), (0, text(14)), (11, items[3][1]), (11, items[3][1])]
    docs = [(i, text(draw.randrange(0, 60)) + draw.choice(items)[1:][0].__str__() + text(5)) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "?"), (3, "B b b"), (3, "B b b"), (None, items[2][1]), (None, "x only here"),
             (63, (items[3][1] + " ") * 300)]
    expected = compare(spark, docs, items)
    assert sum(row[2] > 0 for row in expected) > 20


def test_empty_tables(spark):
    compare(spark, [], [(1, "a b c")])
    compare(spark, [(1, "a b c")], [])


def test_near_matches_ignore_order(spark):
    # Made-up texts: the phrase's words in another order, apart, and one missing.
    docs = [(1, "z one three y two"), (2, "one " + "y " * 20 + "two three"), (3, "one two"), (4, "ONE, two three!")]
    table = spark.createDataFrame([(*row, "", "", "") for row in docs], DOCS)
    postings = index_documents(table, ["doc_id"])
    phrases = with_counts(phrases_of(spark.createDataFrame([(1, "one two three")], "item_id long, text string")), postings)
    assert near_matches(postings, phrases, 4).count() == 2
    assert near_matches(postings, phrases, 3).count() == 1
    assert near_matches(postings, phrases, 30).count() == 3
