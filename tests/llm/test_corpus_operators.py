"""Each corpus operator against a slow, literal version, on rows made up for the tests."""

import math
import random
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import plain_answers as plain
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import benchmark_hits, without_benchmark_text
from shelfwise.llm.line_dedup import without_repeated_lines
from shelfwise.llm.main_text import extract, main_text, page_blocks, train as train_blocks
from shelfwise.llm.mixing import mixed_documents, source_targets, with_copies
from shelfwise.llm.personal_data import mod_97, personal_data
from shelfwise.llm.quality import quality_scores, train_on
from shelfwise.llm.sharding import assign_shards
from shelfwise.llm.similarity_join import near_duplicates
from shelfwise.llm.token_counts import PRE_TOKEN, token_counts
from shelfwise.llm.vector_search import nearest_vectors


def _sentence(rng, n, words=4000):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def _texts():
    """Odd texts, copies, chains of near copies and shared passages."""
    rng = random.Random(7)
    passage, line = _sentence(rng, 30), "This line stands in Many documents."
    texts = [None, "", " \n\t", "one", "ONE", "Two words", "é ß 漢字 ١٢", _sentence(rng, 40_000), "x" * 100_000, "a " * 3000]
    for _ in range(12):
        words = _sentence(rng, rng.randint(30, 160)).split()
        for _ in range(5):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = f"n{rng.random()}"
        texts.append(f"{passage}\n{line}\n{_sentence(rng, 20)}\n  {line.upper()}\t\n{line}")
    return {i * 3: t for i, t in enumerate(texts + texts[:12])}


TEXTS = _texts()


def _docs(spark, texts=TEXTS):
    rows = [(i, t, f"s{i % 4}" if i % 5 else None, -1, "kept") for i, t in texts.items()]
    # Columns that operators add themselves, and one they don't know.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, note string").repartition(5)


def test_benchmark_windows_are_found_wherever_they_stand(spark):
    words = [t for t in TEXTS.values() if t and len(t.split()) > 40]
    items = [("a", " ".join(words[3].split()[5:30])), ("b", words[0][500:900]), ("c", "TWO words"), ("c2", "two WORDS"), ("d", None), ("e", "..."), ("f", "a " * 20), (None, words[20])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = plain.contamination(TEXTS, [(i, t) for i, t in items if i])
    named = benchmark.filter("item_id is not null")
    for scan_words in (1_000_000, 50):  # in one scan and in several
        got = {r.doc_id: (r.n_words, r["hit_words"], r["items"], r.contaminated) for r in benchmark_hits(_docs(spark), named, scan_words=scan_words).collect()}
        assert got == want
    assert benchmark_hits(_docs(spark), benchmark).filter("contaminated").count() > sum(w[3] for w in want.values())
    clean = without_benchmark_text(_docs(spark), named)
    assert clean.columns == _docs(spark).columns
    assert {r.doc_id for r in clean.collect()} == {d for d, w in want.items() if not w[3]}


@pytest.mark.parametrize("scan_words", [1_000_000, 5])
def test_benchmark_hits_answer_each_row_by_itself(spark, scan_words):
    items = [("a", "one two three four five"), ("b", "six seven eight nine ten")]
    texts = [(1, items[0][1]), (1, items[0][1]), (1, "some other words stand here"), (None, items[1][1]), (None, "and here are some more")]
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    got = Counter((r.doc_id, *r["items"], r.contaminated) for r in benchmark_hits(docs, benchmark, scan_words=scan_words).collect())
    assert got == Counter([(1, "a", True), (1, "a", True), (1, False), (None, "b", True), (None, False)])


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_near_duplicates_are_connected_as_by_comparing_all_pairs(spark, width, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(_docs(spark), width, percent).collect()}
    assert got == plain.near_duplicates(TEXTS, width, percent)


def test_repeated_lines_stay_in_the_last_document(spark):
    rows = without_repeated_lines(_docs(spark)).collect()
    want = plain.kept_lines(TEXTS)
    assert {r.doc_id: r.text for r in rows} == {d: "\n".join(lines) for d, lines in want.items()}
    assert all(r.n_lines - r.n_dropped == len(want[r.doc_id]) and r.note == "kept" for r in rows)


def test_repeated_lines_need_no_checkpoint_folder(spark):
    context = spark.sparkContext
    before = context.getCheckpointDir()
    context.setCheckpointDir(None)
    try:
        assert not context.getCheckpointDir()
        docs = _docs(spark, {i: "a line that all documents hold" for i in range(4)})
        assert {r.doc_id: r.n_dropped for r in without_repeated_lines(docs).collect()} == {0: 1, 1: 1, 2: 1, 3: 0}
    finally:
        context.setCheckpointDir(before)


def test_personal_data_is_found_as_the_patterns_say(spark):
    # Numbers and addresses are invented; the card numbers are public test numbers.
    texts = dict(enumerate([
        None, "", "write to jo.doe+x@mail.example.org, or @nobody, a@b, x@y.z@q.r.s", "4111 1111 1111 1111 and 4111-1111-1111-1112 and 0" * 2,
        "10.0.0.1 1.2.3.4.5 256.1.1.1 001.002.003.004 1.2.3", "+49 (30) 1234-567 +1 2 +123456789012345678 ++44 20 7946 0958.", "7" * 50_000,
        "a" * 50_000 + "@", "漢字 4242424242424242é", "@".join("ab.cd" for _ in range(50)), "IBAN GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32",
        "ssn 123-45-6789", "part 123-45-6789",
    ]))
    rows = personal_data(_docs(spark, texts)).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in rows}
    base = {d: ",".join(f"{k}:{s}:{e}" for k, s, e in found if k not in ("iban", "ssn", "key")) for d, found in spans.items()}
    assert base == {d: plain.base_personal_data(t) for d, t in texts.items()}
    kinds = {d: [k for k, _, _ in found] for d, found in spans.items()}
    assert kinds[10].count("iban") == 1 and "ssn" in kinds[11] and "ssn" not in kinds[12]
    assert mod_97("GB82WEST12345698765432") and not mod_97("GB82WEST12345698765431")


def test_words_nearby_decide_about_uncertain_spans(spark):
    # Account numbers and access keys are invented for the test.
    account, key = "GB82 WEST 1234 5698 7654 32", "q7" * 16
    texts = {
        1: f"pay to {account}", 2: f"for example {account}", 3: f"for example the bank account {account}",
        4: f'token = "{key}"', 5: f"see {key}", 6: f"hash of the token {key}", 7: f"{account} " + "so " * 30 + "example",
        8: "secret " + "x" * 40, 9: "key " + "ab1-" * 40_000, 10: "123-45-6789", 11: "social security 123-45-6789",
    }
    rows = {r.doc_id: [(s.kind, s.score) for s in r.found] for r in personal_data(_docs(spark, texts)).collect()}
    assert rows == {
        1: [("iban", 0.7)], 2: [], 3: [("iban", 0.8)], 4: [("key", 0.6)], 5: [], 6: [], 7: [("iban", 0.7)],
        8: [], 9: [], 10: [], 11: [("ssn", 0.7)],
    }


def test_nearest_vectors_equal_a_full_scan(spark):
    rng = random.Random(3)
    vectors = {i: [rng.choice([-0.5, 0.0, rng.gauss(0, 1)]) for _ in range(6)] for i in range(300)}
    vectors |= {300: vectors[0], 301: vectors[0], 302: [0.0] * 6}
    odd = [(400, None), (401, []), (402, [1.0, None] * 3), (403, [math.nan] * 6), (404, [math.inf] * 6), (405, [1.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").repartition(3)
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in table.filter("vec_id <= 302").collect()}
    queries = [i for i in whole if i % 20 == 0 or i > 299]
    got = defaultdict(list)
    for r in nearest_vectors(table, table.filter("vec_id % 20 = 0 or vec_id > 299"), 5, scan_queries=7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert dict(got) == plain.nearest(whole, queries, 5)


def test_repeated_vectors_and_queries_hide_no_neighbours(spark):
    rng = random.Random(4)
    vectors = {i: [float(rng.randint(-9, 9)) for _ in range(4)] for i in range(60)}
    once = spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<float>")
    table = once.union(once).union(once.filter("vec_id < 30")).repartition(3)
    whole = {i: [int(256 * x) for x in v] for i, v in vectors.items()}
    for k in (5, 100):
        got = defaultdict(list)
        for r in nearest_vectors(table, table.filter("vec_id % 20 = 0"), k, scan_queries=2).orderBy("query_id", "rank").collect():
            got[r.query_id].append((r.vec_id, r.score))
        assert dict(got) == plain.nearest(whole, [0, 20, 40], k)
    # Two queries of one id, with opposite vectors.
    queries = spark.createDataFrame([(-1, [1.0, 0.0, 0.0, 0.0]), (-1, [-1.0, 0.0, 0.0, 0.0])], table.schema)
    got = Counter((r["rank"], r.vec_id) for r in nearest_vectors(table, queries, 3).collect())
    want = [sorted(vectors, key=lambda i: (sign * vectors[i][0], i))[:3] for sign in (-1, 1)]
    assert got == Counter((rank, i) for ids in want for rank, i in enumerate(ids, 1))


@pytest.mark.parametrize("range_bytes", [1 << 30, 400])
def test_shards_hold_every_row_once_and_near_equal_bytes(spark, range_bytes):
    rng = random.Random(5)
    texts = {i: "the same text" * 20 if i % 3 == 0 else _sentence(rng, rng.randint(0, 60)) for i in range(6000)} | {7000: None}
    rows = assign_shards(_docs(spark, texts), 8, range_bytes).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.note) == (len(data) + 8, zlib.crc32(data), "kept")
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert set(sizes) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_filtering_stages_decide_about_each_row(spark, tmp_path):
    rng = random.Random(11)
    good, bad = (lambda: _sentence(rng, 60)), (lambda: " ".join(w + "!!" for w in _sentence(rng, 60).upper().split()))
    labelled = [(i, good() if i % 2 else bad()) for i in range(1000, 1200)]
    spark.createDataFrame([(i, i % 2) for i, _ in labelled], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    leaked, one, two, three = good(), good(), good(), good()
    spark.createDataFrame([("a", leaked)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # Repeated rows, an id with several texts, rows without id, and a group whose smallest id comes last.
    odd = [(1, one), (1, one), (1, leaked), (1, bad()), (None, bad()), (None, leaked), (None, two), (None, two), (9, three), (None, three), (5, three), (7, None)]
    rows = spark.createDataFrame(odd + labelled, "doc_id long, text string").coalesce(1)
    for stage in (corpus_pipeline.good_documents, corpus_pipeline.distinct_documents, corpus_pipeline.clean_documents):
        rows = stage(spark, rows, str(tmp_path))
        assert rows.columns == ["doc_id", "text"]
    got = Counter((r.doc_id, r.text) for r in rows.collect() if (r.doc_id or 0) < 1000)
    assert got == Counter([(1, one), (None, two), (5, three), (7, None)])


def test_mix_shares_the_total_by_weight_up_to_the_cap(spark):
    assert source_targets({"a": 10, "b": 1000, "c": 1000, None: 0}) == pytest.approx({"a": 30, "b": 1320, "c": 660, None: 0})
    rng = random.Random(9)
    docs = _docs(spark, {i: _sentence(rng, 10) for i in range(4000)})
    rows = with_copies(docs).collect()
    taken, target = Counter(), {}
    for r in rows:
        assert r["size"] == 10 and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(40_000)
    assert all(abs(taken[s] - t) < 0.1 * t for s, t in target.items())
    copies = Counter(r.doc_id for r in mixed_documents(docs).collect())
    assert copies == Counter({r.doc_id: r.copies for r in rows if r.copies})


def test_rows_without_id_are_linked_like_others(spark):
    rng = random.Random(21)
    texts = [_sentence(rng, 80).split() for _ in range(3)]
    near = lambda i: " ".join([*texts[i][:-1], "changed"])
    rows = [(7, " ".join(texts[0])), (None, near(0)), (None, " ".join(texts[1])), (None, near(1)), (3, " ".join(texts[2])), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter({(7, 7): 1, (None, 7): 1, (None, None): 3, (3, 3): 1})


def test_small_sources_come_near_their_targets(spark):
    rng = random.Random(3)
    rows = [(i if i % 9 else None, _sentence(rng, int(rng.paretovariate(0.8) * 20) % 3000), f"s{i % 5}") for i in range(250)]
    taken, target = Counter(), {}
    for r in with_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    assert len(target) == 5 and all(abs(taken[s] - t) < 0.02 * t for s, t in target.items())


def test_equal_texts_share_a_shard_unless_they_alone_are_too_much(spark):
    rng = random.Random(8)
    texts = [_sentence(rng, rng.randint(1, 60)) for _ in range(1500)]
    rows = [(i, text) for i, text in enumerate(texts + texts + texts[:700] + ["one text of many copies"] * 4000)]
    places = defaultdict(set)
    for r in assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 6).collect():
        places[r.text].add(r.shard)
    many = places.pop("one text of many copies")
    assert len(many) > 1 and all(len(shards) == 1 for shards in places.values())


def test_stages_keep_columns_named_like_their_own(spark):
    names = ["_key", "_range", "_part", "_rate", "_source", "_copy", "rate", "kept_0", "of_source", "draw", "row"]
    docs = spark.createDataFrame([(i, f"text {i}", "s", *range(len(names))) for i in range(20)], ["doc_id", "text", "source", *names])
    for rows, added in ((mixed_documents(docs), 0), (assign_shards(docs, 2), 4)):
        assert rows.columns == docs.columns + rows.columns[len(docs.columns) :] and len(rows.columns) == len(docs.columns) + added
        assert {tuple(r)[3 : 3 + len(names)] for r in rows.collect()} == {tuple(range(len(names)))}


def test_token_counts_are_those_of_the_best_segmentation(spark, tmp_path):
    import base64

    import regex

    pieces = [bytes([b]) for b in range(256)] + [b"w1", b" w", b" w1", b"12", b"the", b" the", b"he", b"aa", b"aaaa", "é".encode()]
    (tmp_path / "ranks").write_bytes(b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate(pieces)))
    total = sum(1 / (i + 1) for i in range(len(pieces)))
    cost = {p: math.log((i + 1) * total) for i, p in enumerate(pieces)}

    def count(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(min((best[s][0] + cost[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in cost))
        return best[-1][1]

    texts = {i: t for i, t in TEXTS.items() if len(t or "") < 2000} | {9999: "a" * 300 + " the w12 thé"}
    got = {r.doc_id: r.n_tokens for r in token_counts(_docs(spark, texts), str(tmp_path / "ranks")).collect()}
    assert got == {i: sum(count(w.encode()) for w in regex.findall(PRE_TOKEN, t or "")) for i, t in texts.items()}


def test_quality_is_learned_from_labelled_documents(spark):
    rng = random.Random(1)
    texts = {i: _sentence(rng, 60) if i % 3 else " ".join(w + "!!" for w in _sentence(rng, 60).upper().split()) for i in range(300)}
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(200, None), (9000, 1)], "doc_id long, quality int")
    docs = _docs(spark, texts | {300: None, 301: ""})
    scores = {r.doc_id: r.score for r in quality_scores(docs, train_on(docs, labels)).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values()) and scores[300] == scores[301]
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert {r.score for r in quality_scores(docs, train_on(docs, labels.limit(0))).collect()} == {0.5}


def test_main_text_leaves_out_what_surrounds_it(spark):
    # Made-up pages: a menu, an article with an advert in it, comments.
    page = (
        "<head><title>t</title></head><body><nav{o}><ul><li><a href=/>Home</a></li></ul></nav><article{m}><h1>Title {i}</h1><p>Some <b>bo</b>ld &amp; plain\n text.<br>More."
        "<div class=ad{o}>Buy {i} now.</div><p>The end.</article><div class=comments{o}><p>I agree, {i}.</p></div><script>x</script></body>"
    )
    labelled = [(page.format(i=i, m=" data-label=main", o=" data-label=other"),) for i in range(40)]
    pages = [(1, page.format(i=99, m="", o=""), "old"), (2, None, "old"), (3, "", "old"), (4, "</p><<>&#", "old"), (4, "</p><<>&#", "old")]
    got = main_text(spark.createDataFrame(pages, "page_id long, html string, text string"), spark.createDataFrame(labelled, "html string")).collect()
    assert len(got) == 5 and got[0].text == "Title 99 Some bold & plain text. More. The end."
    assert [r.text for r in got[1:3]] == ["", ""]
    assert extract("<div>" * 3000 + "x", train_blocks([p for p, in labelled])) in ("", "x")


@pytest.mark.parametrize("page, want", [
    # Made-up pages.
    ("<html><head><title>t</title><meta charset=utf-8><body><p>One<p>Two", ["One", "Two"]),
    ("<head><title>t</title><style>s</style><article><p>One</article>", ["One"]),
    ("<head><title>t</title>One <b>two</b>", ["One two"]),
    ("<head><template><p>no</p></template><title>t</title></head><p>One", ["One"]),
    ("<article><svg class=icon /><p>One</p><p>Two</p></article>", ["One", "Two"]),
    ("<p>One <svg><svg/><path d=z /></svg>two</p>", ["One two"]),
    ("<article><svg><path d=z><p>One</p></article>", ["One"]),
    ("<svg><foreignObject><p>no</p></foreignObject><text>no</text></svg><p>One", ["One"]),
])
def test_hidden_elements_end_where_browsers_end_them(page, want):
    assert [b.text() for b in page_blocks(page)] == want


def test_empty_tables_give_empty_results(spark):
    docs = _docs(spark).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        benchmark_hits(docs, benchmark), near_duplicates(docs), without_repeated_lines(docs), personal_data(docs),
        assign_shards(docs, 3), mixed_documents(docs), nearest_vectors(vectors, vectors, 5),
    ):
        assert result.count() == 0
    assert benchmark_hits(_docs(spark), benchmark).filter(F.size("hit_words") > 0).count() == 0
