"""The text operators against brute force, exact round trips and held-out labels, with odd rows.

All texts here are made up for the tests, the toxic ones included.
"""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgewright.llm import (
    chat,
    fingerprints,
    hashing,
    language,
    mixing,
    packing,
    sharding,
    text_dedup,
    toxicity,
    url_filter,
    vector_dedup,
)
from edgewright.llm.chat_template import TemplateError, compile_template

DOCS = "doc_id long, text string, lang string, source string, shard string, Slot int"


def words(count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, repeated rows, an empty, a blank and a very long text."""
    texts = [None, "", " \n", "!!!", "one", "one", " ".join(words(60_000, 1)), *(" ".join(words(90, i)) for i in range(40))]
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "x", None) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], rows[9], (None, None, None, None, None, None)], DOCS).repartition(3)


@pytest.mark.parametrize("operator", [
    language.in_known_language, text_dedup.without_near_duplicates, mixing.mix, packing.batches,
    lambda docs: sharding.shuffled(docs, 4),
    lambda docs: toxicity.harmless(docs, docs.selectExpr("doc_id", "cast(doc_id = 9 as int) AS toxic")),
])
def test_operators_take_odd_and_empty_tables(odd_docs, operator):
    found = operator(odd_docs)
    assert {"doc_id", "text", "lang", "source"} <= set(found.columns)
    assert len({name.lower() for name in found.columns}) == len(found.columns)
    assert found.count() > 0
    assert operator(odd_docs.limit(0)).count() == 0


def test_fingerprints_survive_shifts():
    text = " ".join(words(400, 3))
    own = fingerprints.chunk_lengths(text)
    assert sum(size for _, size in own) == len(text)
    assert fingerprints.fingerprint(own) == fingerprints.fingerprint(fingerprints.chunk_lengths(text))
    assert fingerprints.likeness(own, fingerprints.chunk_lengths("inserted " + text)) > 0.9
    assert fingerprints.likeness(own, fingerprints.chunk_lengths(" ".join(words(400, 4)))) == 0
    assert fingerprints.likeness([], []) == 1 and fingerprints.likeness([], own) == 0


def test_source_targets_equal_repeated_resharing(spark):
    sizes = {"a": 100, "b": 5, "c": 40, "d": 0, None: 3}
    rows = mixing.source_rates(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    weight = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2]))
    target, rest, open_ = {}, sum(sizes.values()), set(sizes)
    while open_:
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in full} or share
        rest, open_ = rest - sum(3 * sizes[s] for s in full), open_ - full if full else set()
    assert {r.source: pytest.approx(r.target) for r in rows} == target


def test_mix_comes_near_its_targets(spark):
    """Also for small sources in which a few texts hold most words."""
    draw = random.Random(8)
    rows = [(i, f"s{i % 6}", int(draw.paretovariate(0.9) * 20)) for i in range(300)]
    sizes = spark.createDataFrame(rows, "document long, source string, size long")
    taken, target, longest = {}, {}, {}
    for row in mixing.with_copies(sizes, sizes).collect():
        taken[row.source] = taken.get(row.source, 0) + row.size * row.copies
        target[row.source], longest[row.source] = row.target, max(row.size, longest.get(row.source, 0))
        assert 0 <= row.copies <= 3
    assert len(taken) == 6
    assert all(abs(taken[s] - target[s]) <= max(0.05 * target[s], longest[s] / 2) for s in taken)


def test_chats_are_read_back_exactly(spark):
    said = ["", "\\", "</turn>", "\\</turn>\n### user\n", "### assistant\nhi", "a\\\n", None]
    turns = [(i, turn, role, text) for i, text in enumerate(said)
             for turn, role in enumerate(["user", "assistant", "odd\nrole\\", None])]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    for row in rows:
        text = said[row.conv_id] or ""
        assert chat.turns_of(row.formatted) == [("user", text), ("assistant", text), ("odd\nrole\\", text), ("", text)]
        assert [chat.unescape(row.formatted[a:b]) for a, b in row.spans] == [text]


def test_templates_fold_constants_and_stay_in_their_sandbox():
    run = compile_template("{% if 1 == 1 and not false_ %}{{ 'a' + 'b' }}{% else %}no{% endif %}{{ x.y }}", {})
    assert run(x={"y": 3}) == ("ab3", [])
    for bad in ("{{ x() }}", "{{ x.__class__() }}", "{% if x %}", "{% include x %}", "{{ x | unknown }}", "{{ 1 + }}"):
        with pytest.raises(TemplateError):
            compile_template(bad, {})


def test_shards_are_equal_gapless_and_repeatable(spark):
    docs = spark.range(1003).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    rows = sharding.shuffled(docs, 7, bucket_bytes=10_000).collect()
    shards = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert {r.doc_id for r in rows} == set(range(1003))
    assert sorted(rows) == sorted(sharding.shuffled(docs.repartition(5), 7, bucket_bytes=10_000).collect())


def test_shard_buckets_stay_small_without_distinct_ids(spark):
    docs = spark.range(6000).selectExpr("if(id < 1000, id, null) AS doc_id", "if(id < 3000, concat('text ', id), 'same') AS text")
    results = []
    for rows in (docs, docs.repartition(5)):
        found = sharding.shuffled(rows, 7, bucket_bytes=20_000)
        results.append(sorted(map(str, found.collect())))
    assert results[0] == results[1] and len(results[0]) == 6000
    sizes = sharding.scattered(docs, 21, 0, 20_000).groupBy("bucket").count().collect()
    assert sum(r["count"] for r in sizes) == 6000 and max(r["count"] for r in sizes) < 3 * 6000 / 21


def test_bucket_lengths_pad_least():
    lengths, counts = [1, 2, 5, 9, 10, 30], [7, 1, 4, 2, 9, 1]
    cost = lambda ends: sum(n * min(e for e in ends if e >= x) for x, n in zip(lengths, counts))
    best = min(cost([*ends, 30]) for ends in combinations(lengths[:-1], 2))
    assert cost(packing.bucket_lengths(lengths, counts, 3)) == best


def test_bucket_lengths_equal_a_plain_search():
    draw = random.Random(2)
    for _ in range(60):
        lengths = sorted(draw.sample(range(3000), draw.randint(1, 9)))
        counts = [draw.choice((1, 2, 50, 4000)) for _ in lengths]
        cost = lambda ends: sum(n * min(e for e in ends if e >= x) for x, n in zip(lengths, counts))
        for buckets in range(1, 6):
            others = min(buckets, len(lengths)) - 1
            best = min(cost([*ends, lengths[-1]]) for ends in combinations(lengths[:-1], others))
            found = packing.bucket_lengths(lengths, counts, buckets)
            assert len(found) <= buckets and cost(found) == best


def test_long_texts_are_not_padded_needlessly(spark):
    docs = spark.createDataFrame([(i, "word " * size) for i, size in enumerate([1001, 1003, 1003, 2049])], "doc_id long, text string")
    assert all(row.bucket_length == row.n_tokens for row in packing.batches(docs).collect())


def test_batches_keep_to_the_budget(odd_docs):
    rows = packing.batches(odd_docs, buckets=5, token_budget=500).collect()
    assert len(rows) == odd_docs.count()
    places = {}
    for row in rows:
        assert row.n_tokens <= row.bucket_length
        places.setdefault(row.batch_id, []).append((row.place, row.bucket_length))
    for batch in places.values():
        assert sorted(place for place, _ in batch) == list(range(len(batch)))
        assert len(batch) == 1 or sum(length for _, length in batch) <= 500


def test_near_duplicates_equal_all_pairs(spark):
    draw, texts = random.Random(5), []
    for seed in range(12):
        base = words(120, seed)
        texts.append(base)
        for edits in (0, 1, 2, 3, 12, 40):
            copy = list(base)
            for at in draw.sample(range(120), edits):
                copy[at] = "changed"
            texts.append(copy)
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    shingles = [{tuple(text[i:i + 5]) for i in range(116)} for text in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if x == old else x for x in group]
    assert {r.doc_id: r.class_id for r in text_dedup.near_duplicate_classes(docs).collect()} == dict(enumerate(group))


def test_near_duplicates_are_linked_past_the_centre_of_their_family(spark):
    """Texts unlike the centre, each like a text that is like it, and with a close copy of its own."""
    draw, base = random.Random(6), words(200, 90)
    texts = [base]
    for branch in range(60):
        places, text = draw.sample(range(5, 195, 10), 7), list(base)
        for edit, place in enumerate(places):
            text[place] = f"new{branch}"
            if edit in (2, 5, 6):
                texts.append(list(text))
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    assert {r.class_id for r in text_dedup.near_duplicate_classes(docs).collect()} == {0}


def test_shingles_of_a_very_long_text_stay_different():
    """Also where their shorter form is equal, or one text would seem to match another by itself."""
    shingles, _, _, _ = text_dedup.labelled_shingles([" ".join(map(str, range(400_000))).encode()])
    own = np.frombuffer(text_dedup.packed(shingles), np.uint32)
    assert len(np.unique(own)) == len(own) and 0 < len(shingles) - len(own) < 100
    order = np.unique(shingles >> np.uint64(32), return_index=True)[1]
    assert (own == (shingles[np.sort(order)] >> np.uint64(32))).all()


def test_repeated_rows_are_kept_once(spark):
    text, other = " ".join(words(80, 1)), " ".join(words(80, 2))
    docs = spark.createDataFrame([(4, text), (4, text), (7, text), (9, other), (9, other), (None, other), (11, None)],
                                 "doc_id long, text string")
    found = sorted(((r.doc_id or 0), r.text) for r in text_dedup.without_near_duplicates(docs).collect())
    assert found == [(0, other), (4, text), (9, other), (11, None)]


def test_many_vectors_equal_all_pairs(spark):
    """Enough vectors for the upper trees, with a tight cluster that is cut into blocks."""
    random_ = np.random.RandomState(4)
    loose = np.repeat(random_.standard_normal((1800, 24)), 2, axis=0)
    loose += random_.uniform(0.02, 0.25, (len(loose), 1)) * random_.standard_normal(loose.shape)
    cluster = random_.standard_normal(24) + 0.02 * random_.standard_normal((2400, 24))
    points = np.concatenate((loose, cluster)).astype(np.float32).astype(float)
    table = spark.createDataFrame([(i, 1, row) for i, row in enumerate(points.tolist())],
                                  "vec_id long, label int, embedding array<float>")
    near = vector_dedup.unit(points) @ vector_dedup.unit(points).T >= vector_dedup.COSINE
    links = near.sum(axis=1) - 1
    found = {row.vec_id: row for row in vector_dedup.vector_components(table).collect()}
    assert len(found) == len(points)
    assert all(row.n_links <= links[i] for i, row in found.items())
    assert sum(row.n_links for row in found.values()) >= 0.99 * links.sum()
    assert sum(found[i].n_links for i in range(3600)) >= 0.97 * links[:3600].sum()
    assert {found[i].component_id for i in range(3600, 6000)} == {3600}


def test_leaves_of_vectors_keep_their_size(spark, monkeypatch):
    """Leaves so small that the trees need several rounds; only the tight cluster stays whole."""
    monkeypatch.setattr(vector_dedup, "LEAF_ROWS", 16)
    random_ = np.random.RandomState(5)
    loose = np.repeat(random_.standard_normal((400, 32)), 2, axis=0)
    loose += 0.03 * random_.standard_normal(loose.shape)
    cluster = random_.standard_normal(32) + 0.001 * random_.standard_normal((60, 32))
    table = spark.createDataFrame([(i, 1, 1, row) for i, row in enumerate(np.concatenate((loose, cluster)).tolist())],
                                  "vec_id long, label int, copies long, embedding array<float>")
    places = vector_dedup.leaf_places(table).select("vec_id", F.explode("places").alias("place"))
    leaves = places.groupBy("place.tree", "place.leaf", "place.blocks").agg(F.count("*").alias("rows"), F.max("vec_id").alias("last")).collect()
    assert max(leaf.leaf for leaf in leaves) >= 2 * 2**vector_dedup.LEVELS
    assert all(leaf.rows <= 16 or leaf.last >= 800 and leaf.blocks > 1 for leaf in leaves)
    found = {row.vec_id: row for row in vector_dedup.vector_components(table.drop("copies")).collect()}
    assert all(found[i].n_links <= 1 for i in range(800)) and all(found[i].n_links == 59 for i in range(800, 860))
    assert sum(found[i].component_id == i - i % 2 for i in range(800)) >= 0.97 * 800
    empty = vector_dedup.vector_components(table.drop("copies").limit(0))
    assert empty.count() == 0


def test_vectors_equal_all_pairs(spark):
    draw = np.random.RandomState(3)
    points = draw.standard_normal((300, 16))
    points = np.concatenate((points, points[:80] + 0.1 * draw.standard_normal((80, 16)), points[:9], 2 * points[:5]))
    points = points.astype(np.float32).astype(float)
    rows = [(i, point.tolist(), i % 2 if i % 50 else None) for i, point in enumerate(points)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [float("inf")] * 16, 1)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int")
    near = vector_dedup.unit(points) @ vector_dedup.unit(points).T >= 0.98
    links = {i: sum(near[i][j] and i != j and rows[i][2] is not None and rows[i][2] == rows[j][2] for j in range(len(rows)))
             for i in range(len(rows))}
    found = vector_dedup.vector_components(table).collect()
    assert {r.vec_id: r.n_links for r in found} == links | {row[0]: 0 for row in odd}
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_segments_equal_a_recursive_search():
    """Take the best segment, then search what lies left and right of it."""
    def search(scores, first):
        ends = [(sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        if not ends or max(ends)[0] <= 0:
            return []
        total, _, a, b = max(ends)
        return [*search(scores[:a], first), (first + a, first + b - 1, total), *search(scores[b:], first + b)]

    draw = random.Random(1)
    for _ in range(200):
        gains = {i: draw.choice([1.25, 2.5, 0.75, 3.125]) for i in range(14) if draw.random() < 0.4}
        scores = [gains.get(i, -1.0) for i in range(14)]
        found = toxicity.segments(list(gains), list(gains.values()), 1.0)
        assert sum(s for *_, s in found) == pytest.approx(sum(s for *_, s in search(scores, 0)))
        assert len(found) == len(search(scores, 0))


def test_words_of_every_script_are_told_apart():
    def hashes(text, stem=None):
        return hashing.word_hashes([text.encode()], stem)[0].tolist()

    assert hashes("你好，世界。") == [hashes(c)[0] for c in "你好世界"]
    assert hashes("«mot»—fin…") == hashes("mot fin")
    assert len(hashes("ที่นี่")) == 2  # two Thai consonants with their marks
    assert hashes("стена", 5) != hashes("стекло", 5)
    assert hashes("стенами", 5) == hashes("стена", 5)

    draw = random.Random(2)
    text = [chr(draw.randrange(0x4E00, 0x9000)) for _ in range(300)]
    shingles, offsets, _, _ = text_dedup.labelled_shingles(["".join(t).encode() for t in (text, [*text[:150], "x", *text[151:]])])
    assert text_dedup.similarity(shingles[:offsets[1]], shingles[offsets[1]:]) >= text_dedup.SIMILARITY
    model = toxicity.Model(np.array(hashes(text[200]), dtype=np.uint64), np.array([3.0]), np.zeros(0, dtype=np.uint64), np.zeros(0))
    assert list(toxicity.passages(["".join(text)], model)) == [(300, [(200, 200, 3.0)])]


def test_held_out_toxicity_and_language(spark, sf_medium):
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf_medium}/labels.parquet").collect()}
    rows = [r for r in toxicity.toxicity(spark, sf_medium).collect() if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in rows) >= 0.95 * len(rows)
    spoken = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_medium}/documents.parquet").collect()}
    rows = [r for r in language.languages(spark, sf_medium).collect() if r.held_out]
    assert sum(r.lang_pred == spoken[r.doc_id] for r in rows) >= 0.95 * len(rows)


def test_texts_in_an_untaught_language_are_rejected():
    """Made-up languages that have a third of their words in common."""
    draw, common = random.Random(4), words(40, 70)
    stock = {name: [*common, *words(80, 71 + at)] for at, name in enumerate(["a", "b", "c", "untaught"])}
    texts = {name: [" ".join(draw.choices(own, k=150)) for _ in range(60)] for name, own in stock.items()}
    model = language.fit([(text, name) for name in "abc" for text in texts[name][:40]])
    for name in "abc":
        found, _, accepted = language.predict(texts[name][40:], model)
        assert accepted.all() and set(found) == {name}
    assert not language.predict(texts["untaught"], model)[2].any()


def test_toxicity_does_not_depend_on_row_order(spark):
    """Words that begin alike but mean different things; the toxic one is made up."""
    draw = random.Random(9)
    stock = [*["contract", "control"] * 9, *words(60, 3)]
    plain = [" ".join(draw.choices(stock, k=draw.randint(1, 30))) for _ in range(300)]
    rows = [(i, text + " " + " ".join(f"contrax {word}" for word in text.split()[:6]) if i % 5 == 0 else text) for i, text in enumerate(plain)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 5 = 0 as int) AS toxic")
    models = [toxicity.fit(table, labels) for table in (docs.repartition(1, "text"), docs.repartition(5))]
    assert models[0].words.tolist() == models[1].words.tolist() and np.allclose(models[0].odds, models[1].odds, rtol=1e-12)
    assert np.allclose([models[0].slope, models[0].offset], [models[1].slope, models[1].offset], rtol=1e-9)
    _, found = next(toxicity.passages(["contract one contrax control"], models[0]))
    assert [(first, last) for first, last, _ in found] == [(2, 2)]


def test_mix_comes_near_its_targets_without_distinct_ids(spark):
    rows = [(None if i % 2 else 5, f"s{i % 3}", f"word {i} x") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = {r.source: r["count"] for r in mixing.mix(docs).groupBy("source").count().collect()}
    assert {source: round(count / 150) for source, count in taken.items()} == {"s0": 1, "s1": 2, "s2": 3}


def test_urls_are_judged_by_the_entries_of_their_day(spark):
    entries = spark.createDataFrame([
        ("l", "Bad.example", "block", "2020-01-10"), ("l", "bad.example", "remove", "2020-02-01"),
        ("l", "ok.bad.example", "allow", "2020-01-05"), ("l", "bad.example", "block", "2020-01-10"),
        ("l", "c.example/ads", "block", "2020-01-01"), (None, None, None, None),
    ], "list_name string, pattern string, action string, listed_on string")
    cases = [("http://www.bad.example/x", "2020-01-09", "unlisted"), ("http://www.bad.example/x", "2020-01-10", "block"),
             ("http://bad.example", "2020-02-01", "unlisted"), ("https://ok.bad.example/", "2020-01-20", "allow"),
             ("http://c.example/ads/1", "2020-01-20", "block"), ("http://c.example/", "2020-01-20", "unlisted"),
             (None, "2020-01-20", "unlisted"), ("::not a url", "2020-01-20", "unlisted"), ("http://bad.example", None, "unlisted")]
    captures = spark.createDataFrame([(i, url, day) for i, (url, day, _) in enumerate(cases)],
                                     "page_id long, url string, fetched_on string").withColumn("fetched_on", F.to_date("fetched_on"))
    found = {r.page_id: r.verdict for r in url_filter.judge_captures(captures, entries).collect()}
    assert found == {i: verdict for i, (_, _, verdict) in enumerate(cases)}


def test_urls_are_judged_as_by_hand(spark):
    """Against a search of all entries for each capture; the addresses are made up."""
    draw = random.Random(12)
    hosts = ["bad.example", "a_b.bad.example", "Good.example.", "x.y.good.example", "user:pw@bad.example:80", "[::1]", "bad.example.org"]
    paths = ["", "/", "/a b|c/d", "/ads/x?bad.example", "#bad.example", "/ADS"]
    days = [f"2020-01-{day:02}" for day in range(1, 12)]
    captures = [(draw.choice([None, 1, 2]), f"http://{draw.choice(hosts)}{draw.choice(paths)}", draw.choice(days)) for _ in range(300)]
    captures += [(None, None, days[0]), (1, "", None), (1, "nothing", days[3])]
    patterns = ["bad.example", "good.example", "y.good.example", "good.example/ads", "bad.example/a b|c", "a_b.bad.example", "[::1]"]
    entries = [(draw.choice("lm"), draw.choice(patterns), draw.choice(url_filter.ACTIONS), draw.choice(days)) for _ in range(60)]

    def verdict(url, day):
        rest = (url or "").lower().partition("://")[2].split("#")[0].split("?")[0]
        host, *parts = rest.split("/")
        host = host.rpartition("@")[2]
        host = (host if host.startswith("[") else host.partition(":")[0]).rstrip(".")
        parts, found = [part for part in parts if part], []
        for pattern in patterns if host and day else []:
            own = f"{host}/{'/'.join(parts)}/".startswith(f"{pattern}/") if "/" in pattern else f".{host}".endswith(f".{pattern}")
            for name in "lm":
                held = [(listed, url_filter.ACTIONS.index(action)) for one, two, action, listed in entries
                        if (one, two) == (name, pattern) and listed <= day]
                if own and held and max(held)[1]:
                    found.append((len(pattern), url_filter.ACTIONS[max(held)[1]]))
        return max(found)[1] if found else "unlisted"

    table = spark.createDataFrame(captures, "page_id long, url string, fetched_on string").withColumn("fetched_on", F.to_date("fetched_on"))
    listed = spark.createDataFrame(entries, "list_name string, pattern string, action string, listed_on string")
    found = [(r.page_id, r.url, r.fetched_on and str(r.fetched_on), r.verdict) for r in url_filter.judge_captures(table, listed).collect()]
    assert sorted(found, key=str) == sorted(((*row, verdict(*row[1:])) for row in captures), key=str)
    assert url_filter.judge_captures(table.limit(0), listed).count() == 0
    assert {r.verdict for r in url_filter.judge_captures(table, listed.limit(0)).collect()} == {"unlisted"}
