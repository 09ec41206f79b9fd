"""Ranked search, sequence packing and hard negatives against slow, literal versions, on rows made up for the tests."""

import os
import random
from collections import defaultdict

import numpy as np
import plain_answers as plain
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import hard_negatives as negatives
from shelfwise.llm import queries
from shelfwise.llm.packing import Packer, Piece, packed_sequences, tokenized
from shelfwise.llm.ranked_search import ranked_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts(n=150):
    """Texts of 1 to 400 words with frequent and rare ones, copies and odd rows."""
    rng = random.Random(5)
    words = lambda k: " ".join(f"W{int(rng.paretovariate(0.6)) % 900}," for _ in range(k))
    texts = [words(rng.choice([1, 5, 40, 400])) for _ in range(n)]
    return [*texts, None, "", " .\n", "w1 " * 30_000, "é 漢字 w2", *texts[:9]]


def _docs(spark, texts, parts=4):
    rows = [(i if i % 17 else None, t, 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score int, query string").repartition(parts)


def test_ranked_documents_equal_scoring_every_document(spark):
    texts = _texts()
    docs = [(i if i % 17 else None, t) for i, t in enumerate(texts)]
    items = [(1, "w1 w2 w3 W1"), (2, texts[0]), (3, None), (4, "unheard"), (5, "..."), (6, "w7 é w8 w650"), (None, "w2")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {(item, *found) for item, text in items for found in plain.ranked(docs, text, 7)}
    for parts, characters in ((1, 10**6), (5, 10**6), (3, 5)):  # the last takes several passes
        got = ranked_documents(_docs(spark, texts, parts), benchmark, 7, pass_characters=characters).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want


def test_ranked_documents_of_small_index_segments(spark, monkeypatch):
    from shelfwise.llm import ranked_search as search

    texts = _texts(40)
    words = search.Queries.of(["w1 w2 w2", texts[3]])
    results = search.Results(2, 5)
    column = search.pa.record_batch({"text": search.pa.array(texts)})
    parts = [search.postings(words.words, data, offsets) for _, data, offsets in search.text_blocks(column)]
    lengths, docs, terms, counts = parts[0]
    have = int(np.count_nonzero(lengths))
    weights = [int(1000 * np.log((2 * have + 2) / (2 * np.count_nonzero(terms == w) + 1))) for w in range(len(words.words))]
    corpus = search.Corpus(have, int(lengths.sum()), np.array(weights))
    monkeypatch.setattr(search, "CELLS", 10)  # one document at a time
    for start in range(0, len(texts), 10):
        here = (docs >= start) & (docs < start + 10)
        ids = np.arange(len(texts))[start : start + 10]
        search.Segment(ids, lengths[ids], docs[here] - start, terms[here], counts[here], corpus).search(words, results)
    want = [(q, doc, score) for q, text in enumerate(["w1 w2 w2", texts[3]]) for _, doc, score in plain.ranked(list(enumerate(texts)), text, 5)]
    assert list(zip(results.query, results.doc, results.score)) == want


def test_ranked_search_of_empty_tables(spark):
    docs, items = _docs(spark, ["w1"]), spark.createDataFrame([(1, "w1")], "item_id long, text string")
    for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs, items.select("item_id", F.lit("-").alias("text")))):
        found = ranked_documents(d, i)
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and not found.collect()


@pytest.mark.parametrize("window, most_open", [(64, 2048), (64, 3), (1000, 2048)])
def test_packed_sequences_hold_every_token_once(spark, window, most_open):
    texts = _texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = packed_sequences(rows, TOKENIZER, 2, window, most_open).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    docs, sequences = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        assert p.length == len(p.tokens) // 4 > 0
        docs[p.doc_id][p.start] = sequences[p.sequence_id][p.offset] = p
    for doc, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = [docs[doc][start] for start in sorted(docs[doc])]
        assert np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist() == want
        assert {p.doc_tokens for p in own} == {len(want)}
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
    lengths = []
    for own in sequences.values():
        ordered = [own[offset] for offset in sorted(own)]
        assert [p.offset for p in ordered] == np.cumsum([0, *[p.length for p in ordered[:-1]]]).tolist()
        lengths.append(sum(p.length for p in ordered))
    # All are full but for what each task has left, cut at powers of two.
    assert all(n == window or n & (n - 1) == 0 for n in lengths)
    assert sum(n < window for n in lengths) <= 3 * window.bit_length()
    assert len(pieces) == sum(map(len, docs.values()))


def test_packer_chooses_the_level_with_the_least_sum_of_squares():
    rng, packer = random.Random(3), Packer(window=12)
    for _ in range(400):
        size, before = rng.randint(1, 12), packer.levels.copy()

        def squares(level):
            after = before.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 12
            return (after**2).sum()

        packer.add(Piece(0, 0, size, bytes(4 * size)))
        options = [0, *[level for level in range(1, 13 - size) if before[level]]]
        assert (packer.levels**2).sum() == min(map(squares, options))
        assert {level: len(found) for level, found in packer.open.items() if found} == {i: n for i, n in enumerate(packer.levels) if n}


def test_tokens_of_white_space_and_separators_equal_the_tokenizers():
    texts = ["a\x1cb \x1f c", " wide space\u0085x", "I'll o'S  é ́x", "12 34,5", "<|endoftext|> x<|endoftext|>y", "İSTANBUL ΣΑΣ"]
    with open(TOKENIZER, encoding="utf-8") as file:
        model = file.read()
    want = [Tokenizer.from_str(model).encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(t, "<u4").tolist() for t in tokenized(texts, model)] == want


def test_packing_no_documents(spark):
    assert not packed_sequences(_docs(spark, ["x"]).limit(0), TOKENIZER, 2).collect()


def _vectors(rng, n=160):
    centres = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    rows = []
    for i in range(n):
        label = rng.randrange(4)
        shift = 0 if rng.random() < 0.8 else 1
        rows.append((i, label, [c + rng.gauss(0, 0.5) for c in centres[(label + shift) % 4]]))
    rows += [(1000, 1, rows[8][2]), (1001, 2, rows[8][2]), (1002, 2, rows[9][2][:7]), (1003, 3, rows[8][2][:7]), (1004, 2, rows[8][2][:7])]
    return [*rows, (1005, 3, [0.0] * 20), (1006, 1, [-x for x in rows[8][2]])]


def test_hard_negatives_equal_scoring_every_row(spark):
    rows = _vectors(random.Random(11))
    bad = [(None, 1, rows[0][2]), (2000, None, rows[0][2]), (2004, 1, None), (2008, 1, [None] * 20), (2012, 1, [float("nan")] * 20), (2016, 1, [])]
    table = spark.createDataFrame([(*r, 0) for r in rows + bad], "vec_id long, label int, embedding array<float>, rank int").repartition(4)
    whole = [(i, label, np.floor(np.float32(v).astype(float) * 256).astype(int).tolist()) for i, label, v in rows]
    want = plain.hard_negatives(whole, {i for i, *_ in rows if i % 4 == 0}, 3, 6)
    assert len(want) > 300
    for portion in (1000, 15):
        got = negatives.hard_negatives(table, F.col("vec_id") % 4 == 0, 3, 6, portion=portion)
        assert sorted(map(tuple, got.collect())) == want
    assert not negatives.hard_negatives(table, F.col("vec_id") < 0).collect()
    assert not negatives.hard_negatives(table.limit(0), F.col("vec_id") % 4 == 0).collect()


def test_hard_negatives_list_repeated_rows_each(spark):
    a, b = [1.0, 0.0], [0.5, 0.0]
    rows = [(0, 1, a), (0, 1, a), (1, 1, a), (2, 2, b), (2, 2, b)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = negatives.hard_negatives(table, F.col("vec_id") == 1).collect()
    # The anchor's two equal positives each have both equal negatives.
    assert sorted((r.positive_id, r["rank"], r.negative_id) for r in got) == [(0, 1, 2), (0, 1, 2), (0, 2, 2), (0, 2, 2)]


def test_intervals_hold_the_scores():
    rng = np.random.default_rng(1)
    whole = np.floor(rng.standard_normal((300, 100)) * 200)
    turned = whole @ negatives.rotation(100)
    alignment = np.abs(turned).sum(1) / 10
    rest = np.sqrt((whole**2).sum(1) - alignment**2)
    vectors = negatives.Vectors(np.arange(300), np.zeros(300), whole, negatives.packed_bits(turned > 0), alignment, rest)
    widths = []
    for row in whole[:40]:
        anchor = negatives.Anchor(0, -1, 0, row, np.zeros(1), np.zeros(1))
        least, most = anchor.intervals(vectors)
        assert (least <= whole @ row).all() and (whole @ row <= most).all()
        widths.append((most - least).mean() / (row @ row))
    assert np.mean(widths) < 1.5  # without codes, an interval is two squared lengths wide


def test_jobs_return_digests_of_what_the_operators_find(spark, tmp_path):
    texts = _texts(20)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "w1 w2")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.benchmark_search(spark, str(tmp_path)).orderBy("rank").collect()
    assert [tuple(r)[1:] for r in found] == plain.ranked(list(enumerate(texts)), "w1 w2", 20)
    packed = queries.training_sequences(spark, str(tmp_path), TOKENIZER)
    assert packed.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    empty = packed.filter("doc_tokens = 1").collect()
    assert {r.ids_crc32 for r in empty} == {__import__("zlib").crc32(b"\2\0\0\0")}
