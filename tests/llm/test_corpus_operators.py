"""Corpus operators against plain versions, on small rows made up for the tests: odd texts, repeats, nulls."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stationflow.llm import (
    components, fingerprints, hash_sharding, line_quality, near_dedup, passage_dedup, piece_encoding, repeated_bytes,
    source_mixing, toxicity, url_rules,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, hash string, n int"


def made_up_rows():
    """Random prose with copies, edited copies, shared passages, odd characters and missing values."""
    rng = random.Random(5)
    words = ["ab", "Cé", "dog", "x|y", "río", "eel", "fin", "gnu", "hat", "ink", "jam", "keg"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    shared = prose(70)
    rows = [(k, prose(rng.randrange(1, 160)), f"s{k % 3}") for k in range(40)]
    rows += [(100 + k, f"{prose(9)}\n{shared}\t{prose(5)}", "s0") for k in range(6)]
    rows += [(200 + k, rows[k][1], "s1") for k in range(5)]
    rows += [(300 + k, rows[k][1] + f" tail{k}", None) for k in range(8)]
    rows += [(7, rows[7][1], "s1"), (8, "other text", "s1"), (400, None, "s2"), (401, "", None), (402, " \n\t ", "s2"),
             (None, shared, None), (403, "word " * 300, "s0"), (404, "é" * 700, "s0"), (405, "one", "s0"), (406, "a b\nA B\na b", "s9")]
    return [(i, t, s, "clash", 1) for i, t, s in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return WORD.findall(text or "")


def test_passages(docs, rows, nothing):
    first, expected = {}, Counter()
    for i, text, *_ in rows:
        w = words_of(text)
        for k in range(len(w) - 49 if i is not None else 0):
            key = tuple(w[k:k + 50])
            first[key] = min(first.get(key, i), i)
    for i, text, *_ in rows:
        w = words_of(text)
        gone = set()
        for k in range(len(w) - 49 if i is not None else 0):
            if first[tuple(w[k:k + 50])] < i:
                gone.update(range(k, k + 50))
        expected[(i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))] += 1
    assert Counter(map(tuple, passage_dedup.remove_repeated_passages(docs).collect())) == expected
    assert sum(k[2] for k in expected) > 300
    assert passage_dedup.remove_repeated_passages(nothing).count() == 0


def test_repeated_bytes(docs, rows, nothing):
    length, seen = 90, Counter()
    for _, text, *_ in rows:
        data = (text or "").encode()
        seen.update(data[k:k + length] for k in range(len(data) - length + 1))
    expected = Counter()
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = {x for k in range(len(data) - length + 1) if seen[data[k:k + length]] > 1 for x in range(k, k + length)}
        spans = sum(k - 1 not in gone for k in gone)
        expected[(i, len(data), len(gone), spans, bytes(b for k, b in enumerate(data) if k not in gone))] += 1
    found = repeated_bytes.remove_repeated_bytes(docs, length).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected
    assert repeated_bytes.remove_repeated_bytes(nothing).count() == 0


def test_cuts_leave_whole_characters(spark):
    shared = " ".join(f"word{k}" for k in range(60))
    texts = [(1, shared + "é first �", 0), (2, shared + "è second", 0), (3, "third", 5), (4, None, 0), (5, shared, 0)]
    found = repeated_bytes.replace_texts(spark.createDataFrame(texts, "doc_id long, text string, n_chars int"), 90).collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in found} == {1: (" first �", 8), 2: (" second", 7), 3: ("third", 5), 4: (None, None)}


def test_cut_texts_are_not_joined_to_their_rows_again(spark):
    """The other columns travel with the text: all joins bring what repeats (one of them stands in the plan twice), none brings the text back."""
    docs = spark.createDataFrame([(1, "a", "en", 1)], "doc_id long, text string, lang string, n_chars int")
    plan = repeated_bytes.replace_texts(docs, 90)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 3


def shingles(text):
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words_of(text)]
    return {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()


def test_near_duplicates(docs, rows, nothing):
    sets = [shingles(t) for _, t, *_ in rows]
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    groups = defaultdict(list)
    for k in range(len(rows)):
        groups[find(k)].append(rows[k][0])
    expected = Counter()
    for k, (i, *_) in enumerate(rows):
        least = min((x for x in groups[find(k)] if x is not None), default=None)
        expected[(i, len(sets[k]), least, i == least)] += 1
    found = near_dedup.near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept")
    assert Counter(map(tuple, found.collect())) == expected
    one_each = near_dedup.keep_one_each(docs)
    assert one_each.columns == docs.columns and one_each.where("doc_id = 200").count() == 0
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_a_text_is_linked_with_every_near_copy(spark, monkeypatch):
    """Each made-up copy has one word more and is near to the first text only."""
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(0, text)] + [(k, f"{text} more{k}") for k in range(1, 200)], "doc_id long, text string")
    monkeypatch.setattr(near_dedup, "BLOCK", 30)
    assert {r.component_id for r in near_dedup.near_duplicates(docs).collect()} == {0}


def test_texts_that_are_almost_near_copies_make_no_pairs(spark, monkeypatch):
    """Each made-up text has four words of its own, so any two share about two thirds of their runs."""
    draw, rows = random.Random(1), []
    for k in range(100):
        words = [f"w{n}" for n in range(200)]
        for n in draw.sample(range(4, 196, 6), 4):
            words[n] = f"own{k}"
        rows.append((k, " ".join(words)))
    rows.append((100, rows[0][1] + " end"))
    compared, linked = [], near_dedup._linked
    monkeypatch.setattr(near_dedup, "_linked", lambda pairs, *others: compared.append(pairs.count()) or linked(pairs, *others))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("not kept").collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(100, 0)]
    assert sum(compared) < len(rows)


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    """Pairs of made-up texts with similarities of 0.8 and more, below 0.85, and one pair below 0.8."""
    words = [f"w{k}" for k in range(400)]
    text = lambda first, n: " ".join(words[first:first + n])
    rows = [(1, text(0, 8)), (2, text(0, 9)), (3, text(20, 9)), (4, text(20, 10)), (5, text(100, 94)), (6, text(100, 112)),
            (7, text(300, 7)), (8, text(300, 8))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {1, 3, 5, 7, 8}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(map(tuple, components.connected_components(links).collect()))
    assert found == {k: 0 for k in range(51)} | {100: 100, 101: 100}


def test_fingerprints_follow_edits(docs, rows, nothing):
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    found = fingerprints.compare_edits(docs, buckets=7).collect()
    assert len(found) == len(rows)
    unique = {r[0]: k for k, r in enumerate(order) if r[0] not in (7, 8, 6, None)}
    for r in found:
        if r.doc_id in unique:
            text, following = order[unique[r.doc_id]][1] or "", order[unique[r.doc_id] + 1][1] or ""
            n = len(text) // 4
            assert r.edited_sha256 == hashlib.sha256((text[:len(text) - n] + following[:n]).encode()).hexdigest()
    assert len({r.fingerprint for r in found if r.doc_id in (3, 203)}) == 1
    assert fingerprints.compare_edits(nothing).count() == 0


def test_radius_search_finds_every_pair(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)]
    values = base + [b ^ sum(1 << k for k in rng.sample(range(64), d)) for b in base for d in (1, 2, 3, 4)]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = {tuple(r) for r in fingerprints.within_radius(table, table, 3).collect()}
    assert found == {(a, b) for a, x in zip(signed, values) for b, y in zip(signed, values) if (x ^ y).bit_count() <= 3}


def test_word_statistics(docs, rows, nothing):
    expected = Counter()
    for i, text, *_ in rows:
        text, w = text or "", words_of(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        covered = {x for k in range(len(w) - 4) if runs[tuple(w[k:k + 5])] > 1 for x in range(k, k + 5)}
        expected[(i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))] += 1
    judged = line_quality.judge_documents(docs)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert Counter(map(tuple, judged.select(*columns).collect())) == expected
    assert line_quality.judge_documents(nothing).count() == 0


def test_lines_that_a_host_repeats_deplete_documents(spark):
    menu = "home about contact press jobs terms privacy help login search"
    rows = [(k, f"{menu}\nown words number {k} " + "and more of them " * 3 * (k % 2) if k % 2 else menu, "h") for k in range(60)]
    kept = line_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), least_left=0.3, most_texts=5)
    assert {r.doc_id for r in kept.where("kept").collect()} <= {k for k in range(60) if k % 2}


def test_frequent_lines_go_whatever_the_size_of_the_host(spark):
    menu, rare = "home about contact press jobs", "six texts have this line"
    rows = [(k, f"{menu}\n{menu}\nwords of {k}" if k < 7 else f"{rare}\nwords of {k}" if k < 13 else f"words of {k}", "large") for k in range(400)]
    rows += [(1000 + k, f"{menu}\nwords of {k}", "small") for k in range(7)] + [(2000 + k, f"{menu}\nwords of 1", None) for k in range(9)]
    found = line_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    share = {r.doc_id: r.left_share for r in found}
    assert len(found) == len(rows)
    assert all(share[k] == pytest.approx(10 / 68) for k in range(7)) and all(share[k] == 1 for k in range(7, 400))
    assert all(share[1000 + k] == pytest.approx(10 / 39) for k in range(7)) and all(share[2000 + k] == 0 for k in range(9))


def test_frequent_lines_are_taken_out_and_copies_count_as_documents(spark):
    rows = [(k, f"Menu \n\nown words of {k}\nmenu\nlast", "h") for k in range(4)] + [(10 + k, "menu\nthe same text", "h") for k in range(3)]
    rows += [(20 + k, f"last\nwords of {k}", "h") for k in range(2)] + [(30, "menu\nthe same text", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = line_quality.judge_documents(docs, most_texts=6).select("doc_id", "gone_lines")
    left = docs.join(judged, "doc_id").select("doc_id", line_quality.without_lines().alias("left")).collect()
    menu_gone = {k: f"\nown words of {k}\nlast" for k in range(4)} | {10 + k: "the same text" for k in range(3)}
    assert {r["doc_id"]: r["left"] for r in left} == {i: text for i, text, _ in rows} | menu_gone


def test_mix_meets_targets(docs, rows, nothing):
    found = source_mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    taken, target = defaultdict(int), {}
    for r in found:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in found))
    for source, wanted in target.items():
        assert taken[source] == pytest.approx(wanted, abs=40), source
    assert sorted(map(str, found)) == sorted(map(str, source_mixing.mix_sources(docs).collect()))
    assert source_mixing.mix_sources(nothing).count() == 0


def test_base_rates_tilt_the_mix(spark):
    rows = [(k, "w " * 10, "only") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mixing.mix_sources(docs, share=1.2, base=F.when(F.col("doc_id") < 200, 1.6).otherwise(0.4))
    copies = {r.low: r.n for r in mix.groupBy((F.col("doc_id") < 200).alias("low")).agg(F.sum("copies").alias("n")).collect()}
    assert copies[True] + copies[False] == 480 and copies[True] > 2 * copies[False]


def test_shards_fit_and_share_no_prefix(docs, rows, nothing):
    found = hash_sharding.assign_shards(docs, 900).collect()
    sizes, members = defaultdict(int), Counter()
    for r in found:
        sizes[r.shard] += r.n_bytes
        members[r.shard] += 1
    assert len(found) == len(rows) and all(sizes[r.shard] == r.shard_bytes for r in found)
    assert all(size <= 900 or members[shard] == 1 for shard, size in sizes.items())
    assert hash_sharding.assign_shards(nothing).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/x/y/", "allow")], "host string, path string, verdict string")
    urls = {"http://A.com/xyz?q": ("a.com", "/xyz", "a.com/x", "block"), "https://b.a.com/x/y/z#t": ("b.a.com", "/x/y/z", "b.a.com/x/y/", "allow"),
            "http://ba.com/x": ("ba.com", "/x", "com/", "allow"), "http://a.org": ("a.org", "", None, "allow"), "mailto:x": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "://?://": ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in urls] * 2, "url string, verdict string")
    found = url_rules.judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(urls)
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in found)


def test_toxic_words_are_found_with_gaps(spark):
    """The insults and the prose are made up."""
    rng = random.Random(2)
    plain = ["river", "stone", "table", "green", "winter", "paper", "music", "garden", "cloud", "bread", "letter", "window"]
    bad = ["blorgnik", "quaztwit", "fumpdrel"]
    rows = []
    for k in range(600):
        words = [rng.choice(plain) + rng.choice(["", "s", "ing"]) for _ in range(20)]
        if k % 5 == 0:
            words[3] = rng.choice(bad)
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scorer = toxicity.train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.col("doc_id") % 4 != 2)
    held = toxicity.score_words(docs.where("doc_id % 4 = 2"), scorer).collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in held)
    odd = [(1, "green blorg-nik river"), (2, "b l o r g n i k"), (3, None), (4, ""), (5, "green river")]
    found = {r.doc_id: r.score for r in toxicity.score_words(spark.createDataFrame(odd, "doc_id long, text string"), scorer).collect()}
    assert min(found[1], found[2]) > found[5] > found[3] == found[4] == 0
    assert toxicity.train_toxicity(docs, docs.select("doc_id", "toxic").where("toxic = 0")) is None


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_pieces_round_trip_and_n_best(docs, rows, nothing):
    pieces = piece_encoding.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def every(word, at=0):
        if at == len(word):
            return [0.0]
        marked, out = word.replace(" ", piece_encoding.SPACE), []
        for end in range(at + 1, len(word) + 1):
            found = pieces.scores.get(marked[at:end])
            if found:
                out += [found[0] + rest for rest in every(word, end)]
        return out

    for word in (" hello", "  winter", " notation"):
        assert [s for s, _ in pieces.segment(word, 5)] == pytest.approx(sorted(every(word), reverse=True)[:5])
        assert pieces.first_choice(word)[0] == pytest.approx(pieces.segment(word, 1)[0][0])
    encoded = piece_encoding.encode_documents(docs, pieces)
    decoded = piece_encoding.decode_documents(encoded, pieces).collect()
    assert len(decoded) == len(rows) and all((r.text or "") == r.decoded and r.scores == sorted(r.scores, reverse=True) for r in decoded)
    assert piece_encoding.encode_documents(nothing, pieces).count() == 0


def test_all_of_the_best_segmentations_are_returned(spark):
    """Against all ways to cut whole short texts."""
    pieces = piece_encoding.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def every(text, at=0):
        if at == len(text):
            return [(0.0, ())]
        found = [(end, pieces.scores.get(text[at:end].replace(" ", piece_encoding.SPACE))) for end in range(at + 1, len(text) + 1)]
        return [(p[0] + score, p[1] + ids) for end, p in found if p for score, ids in every(text, end)]

    texts = ["a cat", "the inn", "no no no", "or so", "winter"]
    docs = spark.createDataFrame([(t,) for t in [*texts, None, "", "x"]], "text string")
    encoded = piece_encoding.decode_documents(piece_encoding.encode_documents(docs, pieces, 4), pieces)
    found = {r.text: r for r in encoded.withColumn("all", piece_encoding.segmentations()).collect()}
    for text in texts:
        r, ways = found[text], dict((ids, score) for score, ids in every(" " + text))
        cuts = [tuple(ids) for ids in r["all"]]
        assert cuts[0] == tuple(r.ids) and len(set(cuts)) == len(cuts) == 4 and r.others_decode
        assert r.scores == pytest.approx([ways[ids] for ids in cuts]) and r.scores == pytest.approx(sorted(ways.values(), reverse=True)[:4])
    assert found[None]["all"] == found[""]["all"] == [[]]
