"""Document operators against brute force on small rows, odd ones included."""

import collections
import itertools
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshore.llm import (
    imatch, packing, passages, perplexity, quality, segmentation, sharding, simhash, tokens,
    toxicity,
)
from lakeshore.llm.components import components
from lakeshore.llm.labelled import labelled_sample

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def both(rows, documents):
    return rows.select("doc_id", "text", "lang").unionByName(
        documents.select(F.col("doc_id") + 100, "text", "lang").toDF("doc_id", "text", "lang"))


def test_quality_rules_match_a_plain_count(rows, documents):
    found = perplexity.quality_rules(both(rows, documents)).collect()
    assert len(found) == rows.count() + documents.count()
    for row in found:
        words = WORD.findall(row.text or "")
        triples = list(zip(words, words[1:], words[2:]))
        count = collections.Counter(triples)
        covered = {i + k for i, t in enumerate(triples) if count[t] > 1 for k in range(3)}
        lines = [x for x in (row.text or "").split("\n") if WORD.search(x)]
        r = row.rules
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == sum((row.text or "").count(x) for x in "#*$%&|<>")
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert sum(r.rules.kept for r in found) > 0.9 * sum(not r.rules.base_failed for r in found)


def test_kneser_ney_is_a_distribution():
    text = np.frombuffer(b"the cat sat on the mat and the cat ate the rat " * 5, np.uint8)
    code, _ = perplexity.characters(text, np.array([0, len(text)]))
    keys, counts = np.unique(perplexity.grams(code), return_counts=True)
    above, at = np.unique(keys >> np.uint64(12), return_index=True)
    model = perplexity.build_model(keys, counts, above, np.add.reduceat(counts, at),
                                   [(counts == i).sum() for i in (1, 2, 3, 4)])
    every = np.arange(1 << 12, dtype=np.uint64)
    for context in (above[3], np.uint64(0x123456789ABC)):
        assert np.exp(model.score(context << np.uint64(12) | every)).sum() == pytest.approx(1, abs=0.03)


def plain_perplexity(texts):
    """Interpolated modified Kneser-Ney over 5 codes, written out: mean negative log-probability."""
    def codes(text):
        pairs = ([ord(c)] if ord(c) < 0x780 else [("high", ord(c) >> 10), ("low", ord(c) & 1023)] for c in text)
        return [code for pair in pairs for code in pair]

    tables = {5: collections.Counter(tuple(codes(t)[i:i + 5]) for t in texts for i in range(len(codes(t)) - 4))}
    for order in (4, 3, 2, 1):
        tables[order] = collections.Counter(gram[1:] for gram in tables[order + 1])
    cuts, following = {}, {}
    for order, table in tables.items():
        n = [max(1, sum(c == i for c in table.values())) for i in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        raw = [i + 1 - (i + 2) * y * n[i + 1] / n[i] for i in range(3)]
        cuts[order] = [min(max(d, 0.1), i + 0.9) for i, d in enumerate(raw)]
        for gram, count in table.items():
            following.setdefault(gram[:-1], []).append((count, cuts[order][min(count, 3) - 1]))

    def chance(gram):
        if not gram:
            return 1 / 4096
        after, cut = following[gram[:-1]], cuts[len(gram)][min(tables[len(gram)][gram], 3) - 1]
        return (tables[len(gram)][gram] - cut + sum(d for _, d in after) * chance(gram[1:])) / sum(c for c, _ in after)

    return [-np.mean([np.log(chance(tuple(codes(t)[i:i + 5]))) for i in range(len(codes(t)) - 4)]) for t in texts]


@pytest.mark.parametrize("shared", [0, 10_000_000])
def test_perplexity_matches_a_plain_model(spark, monkeypatch, shared):
    # Made-up texts; in small blocks, or with the model shared by all tasks.
    monkeypatch.setattr(perplexity, "BLOCK_BYTES", 300)
    monkeypatch.setattr(perplexity, "MAX_SHARED", shared)
    texts = ["the cat sat on the mat", "the rat ate the cat", "ψυχή και σώμα, ψυχή", "日本語の本、日本の語", "مرحبا ܫܠܡܐ 🙂🙃🙂"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.rules.log_perplexity for r in perplexity.quality_rules(docs).collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx(plain_perplexity(texts), abs=1e-4)


@pytest.mark.parametrize("stage", [perplexity.kept_documents, simhash.without_near_duplicates,
                                   passages.without_repeated_passages])
def test_stages_keep_columns_of_any_name(documents, stage):
    names = ["rules", "rules_lang", "band_low", "band_lang", "low", "own", "block", "scores", "gram", "row_id",
             "row_doc", "least", "fingerprint", "passage_doc", "passages", "doc", "partners"]
    docs = documents.select("*", *(F.concat(F.lit(name), "doc_id").alias(name) for name in names))
    kept = stage(docs)
    assert kept.columns == docs.columns
    for row in kept.collect():
        assert [row[name] for name in names] == [f"{name}{row.doc_id}" for name in names]


def test_rare_languages_keep_all_their_grams(spark, monkeypatch):
    # Made-up texts: one short text in letters of its own beside a much repeated one.
    monkeypatch.setattr(perplexity, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(perplexity, "MAX_SHARED", 0)
    texts = ["the cat sat on the mat and the cat ate the rat " * 20] * 30 + ["ψυχή και σώμα, ψυχή"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string")
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    keys, counts = perplexity.count_texts([pa.array(texts)])
    above, at = np.unique(keys >> np.uint64(12), return_index=True)
    model = perplexity.build_model(keys, counts, above, np.add.reduceat(counts, at),
                                   [(counts == i).sum() for i in (1, 2, 3, 4)])
    wanted = perplexity.log_perplexity(model, data, offsets)
    found = {r.doc_id: r.rules.log_perplexity for r in perplexity.quality_rules(docs).collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx(wanted.tolist(), abs=1e-4)
    table = perplexity.probabilities(spark.createDataFrame(
        list(zip(keys.astype(int).tolist(), counts.tolist())), "gram long, n long"))
    assert table.count() == len(keys)


def held_out_accuracy(documents, labels, label, score):
    rows = documents.join(labels, "doc_id").where(F.col(label).isNotNull()).select(
        F.col(label).alias("truth"), score.alias("score")).collect()
    return np.mean([(r.score >= 0.5) == r.truth for r in rows])


def test_classifiers_on_held_out_documents(spark, data_root, labels, rows):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    odd = F.col("doc_id") % 2 == 1
    sample, shift = labelled_sample(docs, labels, "toxic", odd, 1000)
    machine = toxicity.fit(sample, shift)
    score = toxicity.toxicity(F.col("text"), machine)
    assert held_out_accuracy(docs.where(~odd), labels, "toxic", score) > 0.93
    assert all(0 <= r[0] <= 1 for r in rows.select(score).collect())
    sample, shift = labelled_sample(docs, labels, "quality", odd, 1000)
    score = quality.quality(F.col("text"), quality.fit(docs, sample, shift))
    assert held_out_accuracy(docs.where(~odd), labels, "quality", score) > 0.95
    assert all(0 <= r[0] <= 1 for r in rows.select(score).collect())


def test_toxicity_learns_pairs_of_terms_that_are_neutral_alone():
    # Made-up terms: each of 0 to 3 is as common in both classes; only which two meet tells.
    random = np.random.default_rng(5)
    n = 4000
    left, right = random.integers(0, 2, (2, n))
    other = 10 + random.integers(0, 200, (n, 30))
    rows, buckets = toxicity.distinct(
        np.repeat(np.arange(n), 32), np.c_[left, 2 + right, other].ravel())
    labels = (left == right).astype(float)
    learned = rows < n // 2
    machine = toxicity.train(rows[learned], buckets[learned], labels[:n // 2])
    known = ~learned & machine.active[buckets]
    odds, _ = machine.parts(rows[known] - n // 2, buckets[known], n - n // 2)
    assert ((odds > 0) == labels[n // 2:]).mean() > 0.9


def test_token_counts_equal_the_library(rows, documents, vocabularies):
    path = vocabularies("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in tokens.token_counts(both(rows, documents), path, 512).collect():
        text = row.text or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.over_limit) == (len(text.encode()), row.n_tokens > 512)


def brute_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(rows, documents):
    found = simhash.near_duplicates(both(rows, documents)).collect()
    prints = [brute_fingerprint(r.text) for r in found]
    assert [r.fingerprint % (1 << 64) for r in found] == prints
    group = list(range(len(found)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    for g in set(group):
        own = [r for r, other in zip(found, group) if other == g]
        ids = [r.doc_id for r in own if r.doc_id is not None]
        assert {r.component_id for r in own} == {min(ids, default=None)}
        assert sum(r.first_row for r in own) == 1


def test_trie_join_matches_all_pairs():
    random = np.random.default_rng(3)
    keys = np.unique(random.integers(0, 1 << 18, 200).astype(np.uint64))
    label = simhash.trie_join(keys, np.zeros(len(keys), int), 2)
    for i, a in enumerate(keys):
        for j, b in enumerate(keys):
            if int(a ^ b).bit_count() <= 2:
                assert label[i] == label[j]


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(links.unionByName(spark.createDataFrame([(90, 91)], "a long, b long")))
    assert {r.node: r.component for r in found.collect()} == {
        **{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_repeated_passages_are_found_and_cut_once(spark):
    # Made-up texts: one passage of 60 words in three documents, once with two words changed.
    own = [[f"{name}{i}" for i in range(80)] for name in "abcd"]
    passage = [f"p{i}" for i in range(60)]
    changed = [*passage[:55], "q", *passage[56:]]
    texts = [own[0] + passage + own[0][:9], passage + own[1], own[2] + changed, own[3], []]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)]
                                 + [(9, None)], "doc_id long, text string")
    found = {r.doc_id: r.passages for r in passages.repeated_passages(docs).collect()}
    assert sum(bool(found[i]) for i in (0, 1, 2)) == 2 and not (found[3] or found[4] or found[9])
    left = {r.doc_id: r.text for r in passages.without_repeated_passages(docs).collect()}
    assert sum("p20 p21" in (t or "") for t in left.values()) == 1
    assert left[3] == " ".join(own[3]) and left[9] is None


def test_positions_in_texts_of_any_length_come_back():
    at = np.array([0, 7, 65_535, 65_536, 3_000_000_000, 0], np.int64)
    last = at + np.array([0, 300, 1, 65_536, 70_000, 2_000_000_000])
    place = passages.places(at, last)
    assert [x.tolist() for x in passages.positions(place)] == [at.tolist(), last.tolist()]
    # The first bytes of early positions are all zero, so that they take little room when compressed.
    assert not place[:2].view(np.uint8).reshape(2, 8)[:, :4].any()


def test_periodic_passages_are_cut_whole(spark):
    # Made-up texts: a line of ten words a hundred times over, in two documents.
    line = " ".join(f"w{i}" for i in range(10))
    docs = spark.createDataFrame([(i, " ".join([f"own{i}", *[line] * 100])) for i in range(2)],
                                 "doc_id long, text string")
    left = [r.text for r in passages.without_repeated_passages(docs).collect()]
    assert sorted(t.count("w3") for t in left) == [0, 100]


def test_passages_that_stand_twice_in_a_text_are_cut_twice(spark):
    # Made-up texts: passages of 60 words, each once in one document and twice in another.
    texts = []
    for i in range(8):
        passage = [f"p{i}x{k}" for k in range(60)]
        own = [f"own{i}x{k}" for k in range(300)]
        texts += [passage, passage + own + passage]
    # Each document is in a partition of its own.
    rows = spark.sparkContext.parallelize([(i, " ".join(t)) for i, t in enumerate(texts)], len(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in passages.without_repeated_passages(docs).collect()}
    found = [tuple(left[2 * i + k].count(f"p{i}x30 ") for k in (0, 1)) for i in range(8)]
    assert set(found) == {(1, 0), (0, 2)}


def test_passages_with_a_changed_word_are_hardly_ever_missed(spark):
    # Made-up texts: passages of 50 words in two documents, once with the middle word changed.
    texts = []
    for i in range(300):
        passage = [f"p{i}x{k}" for k in range(50)]
        texts += [passage, [*passage[:25], "changed", *passage[26:]]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    found = passages.repeated_passages(docs).where(F.size("passages") > 0).count()
    assert 299 <= found <= 300


def test_packing_places_every_token_once(rows, documents, vocabularies):
    path = vocabularies("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = both(rows, documents).where("doc_id <> 4").collect()
    found = collections.defaultdict(list)
    sequences = collections.defaultdict(list)
    for r in packing.packed_documents(both(rows, documents).where("doc_id <> 4"), path, 512).collect():
        found[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc in docs:
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted(found[doc.doc_id], key=lambda r: r.piece)
        assert [(p.start, p.ids_crc32) for p in pieces] == [
            (i, zlib.crc32(ids[i:i + 512].tobytes())) for i in range(0, len(ids), 512)]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512


def test_packing_bound_never_exceeds_the_best():
    random = np.random.default_rng(5)
    for _ in range(50):
        sizes = random.integers(1, 101, random.integers(0, 60))
        bins, offsets, left = packing.best_fit(sizes, 100)
        assert packing.least_bins(sizes, 100) <= len(left)
        assert (np.bincount(bins, sizes, len(left)) + left == 100).all() if len(sizes) else not len(left)
    assert packing.least_bins(np.array([60, 60, 60]), 100) == 3


def test_exchange_between_partitions_keeps_all_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 40)
    pieces = spark.range(400).select("id", (F.pmod(F.xxhash64("id"), F.lit(90)) + 1).alias("length"))
    packed = packing.pack(pieces, 100).collect()
    assert sorted(r.id for r in packed) == list(range(400))
    total = collections.Counter()
    for r in packed:
        total[r.sequence_id] += r.length
    assert max(total.values()) <= 100


def test_shards_are_even_and_keep_copies_together(documents, rows):
    docs = both(rows, documents)
    found = sharding.shard_documents(docs, 4).collect()
    assert len(found) == docs.count()
    by_shard = collections.defaultdict(list)
    for r in found:
        by_shard[r.shard].append(r)
    for own in by_shard.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    size = [sum(r.size for r in own) for own in by_shard.values()]
    assert len(size) == 4 and max(size) - min(size) < 0.01 * sum(size)
    crc = collections.defaultdict(set)
    for r in found:
        crc[r.text_crc32, r.size].add(r.shard)
    assert all(len(s) == 1 for s in crc.values())


def test_fingerprints_and_next_texts(documents, rows):
    docs = both(rows, documents)
    ordered = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect()))
    following = collections.Counter((a[1], a[2], b[2]) for a, b in zip(ordered, ordered[1:] + ordered[:1]))
    found = imatch.with_next_text(docs, 20).collect()
    assert collections.Counter((r.doc_id or 0, r.text, r.next_text) for r in found) == following
    known = imatch.lexicon(docs)
    texts = pa.array([documents.first().text, "", None, documents.first().text])
    prints = imatch.fingerprints(known, texts)
    assert (prints[0] == prints[3]).all() and imatch.likeness(prints[:1], prints[3:])[0] == 1
    assert (prints[1] == 0).all() and (prints[2] == 0).all()


def test_sentencepiece_round_trip_and_distinct_samples(rows, documents, vocabularies):
    path = vocabularies("piece_bpe_32k.model")
    docs = both(rows, documents)
    ids = segmentation.encode(F.col("text"), path)
    for r in docs.select("text", segmentation.decode(ids, path).alias("back")).collect():
        assert r.back == (r.text or "")
    drawn = segmentation.sampled_segmentations(F.col("text"), F.col("doc_id"), path, 3)
    for r in docs.select("text", drawn.alias("s")).select("text", F.posexplode("s")).select(
            "text", "col", segmentation.decode(F.col("col.ids"), path).alias("back")).collect():
        assert r.back == (r.text or "") and 0 < r.col.inclusion <= 1


def test_samples_follow_the_distribution(vocabularies):
    with open(vocabularies("piece_bpe_32k.model"), "rb") as file:
        pieces = segmentation.Pieces.of(file.read())
    text, n = "of the", 4000
    data = np.frombuffer((text * n).encode(), np.uint8)
    samples = segmentation.sample_texts(pieces, data, np.arange(n + 1) * len(text),
                                        segmentation.mix(np.arange(n, dtype=np.uint64)), 2).to_pylist()
    first = collections.Counter(tuple(s[0]["ids"]) for s in samples)
    chance = {tuple(x["ids"]): np.exp(x["log_probability"]) for s in samples for x in s}
    assert all(tuple(s[0]["ids"]) != tuple(s[1]["ids"]) for s in samples)
    for ids, count in first.items():
        assert count / n == pytest.approx(chance[ids], abs=0.03)


def test_inclusion_scores_weigh_every_segmentation_alike(vocabularies):
    with open(vocabularies("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    pieces, library = segmentation.Pieces.of(model), segmentation.processor(model)
    text, n = "\u2581then", 20000
    known = {library.id_to_piece(i): i for i in range(len(pieces.weight))}
    # All ways to cut the word into pieces, written out.
    ways: dict[tuple, float] = {}
    for cuts in itertools.product([0, 1], repeat=len(text) - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(text)]
        parts = [text[a:b] for a, b in zip([0, *ends], ends)]
        if all(p in known for p in parts):
            ids = tuple(known[p] for p in parts)
            ways[ids] = float(np.prod(pieces.weight[list(ids)]))
    total = sum(ways.values())
    data = np.frombuffer(("then" * n).encode(), np.uint8)
    samples = segmentation.sample_texts(pieces, data, np.arange(n + 1) * 4,
                                        segmentation.mix(np.arange(n, dtype=np.uint64)), 3).to_pylist()
    weight = collections.Counter()
    for s in samples:
        assert len({tuple(x["ids"]) for x in s}) == len(s) == min(3, len(ways))
        for x in s:
            chance = ways[tuple(x["ids"])] / total
            assert x["log_probability"] == pytest.approx(np.log(chance), abs=1e-9)
            weight[tuple(x["ids"])] += chance / x["inclusion"] / n
    # Weighted by 1 / inclusion, samples without replacement estimate each chance without bias.
    for ids, w in ways.items():
        if w / total > 0.001:
            assert weight[ids] == pytest.approx(w / total, rel=0.15)


def test_the_own_encoding_always_has_a_chance(vocabularies):
    with open(vocabularies("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    # Made-up text: indented code, a long address and a very long word.
    text = ("def f():\n        return 1\n\nwrite to.some.department.of.information"
            "@international-example-organisation.org  or" + "responsibilities" * 300)
    pieces, data = segmentation.Pieces.of(model), np.frombuffer(text.encode(), np.uint8)
    found, _, start = segmentation.text_lattice(pieces, data, np.array([0, len(data)]))
    begins, at = iter(start.tolist()), None
    library = segmentation.processor(model)
    for i in library.encode(text):
        at = next(begins) if at is None else at
        size = 1 if i in pieces.byte_ids else len(library.id_to_piece(i))
        here = slice(found.begin[at], found.begin[at + 1])
        edge, = np.flatnonzero(found.size[here] == size) + found.begin[at]
        assert found.chance[edge] > 0 and found.piece[edge] in (i, 0)
        at = at + size if found.left[at] > size else None
    assert at is None and next(begins, None) is None
    assert np.allclose(np.add.reduceat(found.chance, found.begin[:-1]), 1, atol=1e-4)


def test_samples_depend_on_key_and_text_alone(vocabularies):
    with open(vocabularies("piece_bpe_32k.model"), "rb") as file:
        pieces = segmentation.Pieces.of(file.read())

    def drawn(texts, keys):
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
        return [[x["ids"] for x in s] for s in segmentation.sample_texts(
            pieces, data, offsets, np.array(keys, np.uint64), 3).to_pylist()]

    texts = ["the quick brown fox", "some other words here", "the quick brown fox"]
    together = drawn(texts, [7, 8, 9])
    assert together == [drawn([t], [k])[0] for t, k in zip(texts, [7, 8, 9])]


@pytest.mark.parametrize("job", [
    lambda d, v: perplexity.kept_documents(d), lambda d, v: simhash.without_near_duplicates(d),
    lambda d, v: passages.without_repeated_passages(d), lambda d, v: sharding.shard_documents(d),
    lambda d, v: packing.packed_documents(d, v("word_bpe_49k.json")),
    lambda d, v: imatch.with_next_text(d), lambda d, v: tokens.token_counts(d, v("byte_bpe_50k.json"), 5)])
def test_empty_tables_give_empty_results(job, rows, vocabularies):
    assert job(rows.limit(0), vocabularies).count() == 0
