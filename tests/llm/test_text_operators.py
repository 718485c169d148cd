"""Text operators against brute-force versions, on small rows made up for the
tests: NULLs, empty and long texts, copies, ties and empty tables."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake import session
from hirelake.llm import components, fingerprints, language_model, line_dedup, mixing, near_duplicates, packing
from hirelake.llm import quality_rules, token_counts, tokens, toxicity, url_filter, words

SCHEMA = "doc_id long, text string, source string, n_chars int, fingerprint string, size int, quality int, n_tokens int"


def _words(seed, n, size=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def _edited(text, seed, share):
    rng, found = random.Random(seed), text.split()
    for i in rng.sample(range(len(found)), int(len(found) * share)):
        found[i] = f"new{seed}x{i}"
    return " ".join(found)


BASE = " ".join(_words(1, 300))
PASSAGE = "\n".join([" ".join(_words(2, 30)), "short line", " ".join(_words(3, 30))])
TEXTS = [
    BASE,
    BASE,
    _edited(BASE, 1, 0.01),
    _edited(BASE, 2, 0.03),
    _edited(BASE, 3, 0.2),
    None,
    "",
    " \n\t ",
    "word",
    "Zwölf Boxkämpfer, jagen. Viktor",
    "opening line\n" + PASSAGE + "\nclosing line",
    PASSAGE,
    "x " * 30_000,
    "\n".join(["same line of text"] * 40),
    " ".join(_words(4, 5000, 10**6)),
    "long" * 50_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 25, t, [None, "b", "a", "é"][i % 4], len(t or ""), "f", 1, 1, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def strange(docs):
    """Repeated rows, and rows without an id."""
    return docs.union(docs).union(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_word_hashes_follow_words():
    data = "a bb\tccc\x0bé  a\n".encode()
    hashes, chars = words.word_hashes(data)
    assert chars.tolist() == [1, 2, 3, 1, 1] and hashes[0] == hashes[4] and len(set(hashes.tolist())) == 4
    long = b" ".join(b"w%d" % (i % 1000) for i in range(400_000))
    assert len(set(words.word_hashes(long)[0].tolist())) == 1000


def test_fingerprints_of_edited_texts(docs, empty, strange):
    rows = fingerprints.fingerprint_documents(docs).orderBy("doc_id").collect()
    texts = [t or "" for t in TEXTS]
    for i, r in enumerate(rows):
        quarter = len(texts[i]) // 4
        edited = texts[i][: len(texts[i]) - quarter] + texts[(i + 1) % len(texts)][:quarter]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert r["fingerprint"] == f"{fingerprints.fingerprint(texts[i]):016x}"
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] and rows[0]["near_next"] == 1.0
    assert rows[0]["near_edited"] > 0.5 or rows[0]["edited_fingerprint"] == rows[0]["fingerprint"]
    assert fingerprints.fingerprint_documents(empty).count() == 0
    assert fingerprints.fingerprint_documents(strange).count() == strange.count()


def test_no_fingerprint_within_the_radius_is_missed(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(30)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), k)) for p in prints for k in range(6)]
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    table = spark.createDataFrame(signed, "print long")
    found = {r["print"]: r["n_near"] for r in fingerprints.near_fingerprints(table, table).collect()}
    for (s,), p in zip(signed, prints, strict=True):
        assert found[s] == sum((p ^ q).bit_count() <= fingerprints.RADIUS for q in prints)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = components.connected_components(spark.createDataFrame([*edges, (None, 3)], "a long, b long")).collect()
    roots = {r["node"]: r["root"] for r in found}
    assert len(found) == len(roots) == 102
    assert {roots[i] for i in range(1, 61)} == {1} and {roots[i] for i in range(100, 140)} == {100} and roots[201] == 200


def test_near_duplicates_equal_all_pairs(docs, empty, strange, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 2)

    def shingles(text):
        found = (text or "").lower().encode().split()
        return {tuple(found[i : i + 3]) for i in range(max(len(found) - 2, min(len(found), 1)))}

    sets, root = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    rows = near_duplicates.near_duplicate_groups(docs, size=3, percent=85).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == [25 * r for r in root]
    assert [r["n_shingles"] for r in rows] == [len(s) for s in sets]
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert near_duplicates.near_duplicate_groups(strange).count() == strange.count()


def test_repeated_passages_go_and_the_first_stays(docs, empty, strange):
    rows = {r["doc_id"]: r for r in line_dedup.delete_repeated_passages(docs).collect()}
    assert rows[0]["text"] == BASE and rows[25]["text"] == "" and rows[125]["text"] is None
    assert rows[250]["text"] == TEXTS[10] and rows[275]["text"] == "" and rows[275]["n_removed"] == 3
    kept = rows[325]["text"].split("\n")
    assert 0 < len(kept) < 40 and set(kept) == {"same line of text"}
    assert line_dedup.delete_repeated_passages(empty).count() == 0
    assert line_dedup.delete_repeated_passages(strange).count() == strange.count()
    left = line_dedup.without_repeated_passages(docs.sparkSession, docs, "")
    assert left.columns == docs.columns and left.filter("doc_id IN (25, 275)").count() == 0


def test_repeated_passages_may_begin_and_end_within_lines(spark):
    passage, other = _words(20, 53, 10**6), _words(21, 49, 10**6)
    first = "one two " + " ".join(passage[:30]) + "\n" + " ".join(passage[30:]) + " three\n" + " ".join(other)
    second = "four " + " ".join(passage[:7]) + "\n\n" + " ".join(passage[7:]) + " five\nsix " + " ".join(other)
    table = spark.createDataFrame([(1, first), (2, second)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in line_dedup.delete_repeated_passages(table).collect()}
    assert rows[1]["text"] == first
    assert rows[2]["text"].split("\n") == ["four ", "five", "six " + " ".join(other)] and rows[2]["n_removed"] == 1


def test_no_repeated_passage_is_left_and_nothing_else_goes(spark):
    """Against all runs of words, on texts put together from shared pieces."""
    rng = random.Random(11)
    pieces = [_words(100 + i, rng.randint(20, 90), 10**6) for i in range(25)]
    texts = []
    for i in range(60):
        parts = [rng.choice(pieces) if rng.random() < 0.6 else _words(1000 + 10 * i + k, 30, 10**6) for k in range(rng.randint(1, 6))]
        found = [w for p in parts for w in p]
        texts.append("".join(w + rng.choice([" "] * 9 + ["\n"]) for w in found))
    period = " ".join(_words(30, 20, 10**6))
    texts += [texts[3], " ".join([period] * 8), "lead " + " ".join([period] * 3) + " end"]
    rows = line_dedup.delete_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    left = [r["text"].split() for r in sorted(rows, key=lambda r: r["doc_id"])]
    assert left[60] == [] and 35 <= len(left[61]) < 60 and left[62] == ["lead", "end"]

    def runs(words, n):
        return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]

    seen, earlier = set(), set()
    for text, kept in zip(texts, left, strict=True):
        words = text.split()
        assert not seen.intersection(runs(kept, 50)) and len(set(runs(kept, 50))) == len(runs(kept, 50))
        # Only words of runs that occurred before may go.
        own = runs(words, 35)
        may_go = {i + k for i, run in enumerate(own) if run in earlier or run in own[:i] for k in range(35)}
        must_stay = [w for i, w in enumerate(words) if i not in may_go]
        rest = iter(kept)
        assert all(w in rest for w in must_stay)
        earlier.update(own)
        seen.update(runs(words, 50))


def test_mix_meets_its_targets(spark, docs, strange, empty):
    sized = mixing._sized(docs).select("row", "doc_id", "source", "size")
    rows = mixing.draw_documents(sized).collect()
    assert all(0 <= r["n_words"] <= r["size"] and r["copy"] < 2 for r in rows)
    for source in (None, "a", "b", "é"):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["n_words"] for r in own) - own[0]["target"]) <= 1
        assert own[0]["target"] <= 2 * own[0]["source_size"]
    sizes = {r["doc_id"]: r["size"] for r in rows}
    assert abs(sum({r["source"]: r["target"] for r in rows}.values()) - 1.5 * sum(sizes.values())) < 1
    mix = mixing.mix_stage(spark, docs, "")
    assert mix.columns == docs.columns
    # Documents are taken whole.
    assert mix.agg(F.sum(words.word_count(F.col("text")))).first()[0] == sum(r["size"] for r in rows if r["n_words"])
    clashing = docs.select("*", *[F.lit(name).alias(name) for name in ("row", "copy", "shard", "n_words", "place", "document")])
    kept = mixing.mix_stage(spark, clashing, "")
    assert kept.columns == clashing.columns and kept.filter("row != 'row' OR copy != 'copy' OR document != 'document'").isEmpty()
    assert kept.select(*docs.columns).distinct().exceptAll(docs).isEmpty() and kept.count() == mix.count()
    assert mixing.mix_stage(spark, strange, "").count() > 0 and mixing.mix_stage(spark, empty, "").count() == 0


def test_token_counts_come_from_the_cache_the_second_time(docs, empty, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    path, cache = _tokenizer("byte_bpe_50k.json"), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    for _ in range(2):
        rows = token_counts.count_tokens(docs, path, cache).orderBy("doc_id").collect()
        assert [r["n_tokens"] for r in rows] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
        assert docs.sparkSession.read.parquet(cache).count() == len({t or "" for t in TEXTS})
    assert token_counts.count_tokens(empty, path, cache).count() == 0


def test_chunks_give_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    rng = random.Random(3)
    alphabet = " \n\t.,'a1éAZ_　́\x1cΣ²<|endoftext|>"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 25))) for _ in range(5000)]
    texts += ["a <|endoftext|> b", "<|ENDOFTEXT|>", "it's. we'll, 9, 8.", "x  y ", "a_."]
    byte, word = _tokenizer("byte_bpe_50k.json"), _tokenizer("word_bpe_49k.json")
    ids = [[e.ids for e in Tokenizer.from_file(p).encode_batch(texts, add_special_tokens=False)] for p in (byte, word)]
    assert tokens.byte_level_counts(texts, byte) == [len(x) for x in ids[0]]
    assert tokens.word_level_ids(texts, word) == [np.array(x, dtype="<u4").tobytes() for x in ids[1]]


def test_pieces_fill_sequences_without_gaps(docs, empty, strange):
    for table in (docs, strange):
        rows = packing.pack_documents(table, _tokenizer("word_bpe_49k.json"), room=256).collect()
        places = {}
        for r in rows:
            places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        for pieces in places.values():
            pieces.sort()
            assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:] + [(sum(n for _, n in pieces), 0)], strict=True))
            assert pieces[0][0] == 0 and sum(n for _, n in pieces) <= 256
        assert sum(r["length"] for r in rows) == sum(r["doc_tokens"] for r in rows if r["start"] == 0)
    assert packing.pack_documents(empty, _tokenizer("word_bpe_49k.json")).count() == 0


def test_histogram_packs_hold_every_piece():
    rng = random.Random(1)
    histogram = {n: rng.randrange(1, 10**9) for n in rng.sample(range(1, 2049), 700)}
    found = dict.fromkeys(histogram, 0)
    for count, pattern in packing.pack_histogram(histogram, 2048):
        assert sum(pattern) <= 2048
        for n in pattern:
            found[n] += count
    assert found == histogram


def test_repetition_measures(docs, empty):
    rows = quality_rules.judge_repetition(docs).orderBy("doc_id").select("quality.*").collect()
    for text, r in zip(TEXTS, rows, strict=True):
        found = (text or "").encode().split()
        grams = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        twice = {g for g in set(grams) if grams.count(g) > 1} if len(set(grams)) < 1000 else set()
        covered = {i + k for i, g in enumerate(grams) if g in twice for k in range(3)}
        if len(grams) < 1000:
            assert r["n_repeat_words"] == len(covered)
        assert r["n_words"] == len(found) and r["word_chars"] == sum(len(w.decode()) for w in found)
    assert [r["kept"] for r in rows[:8]] == [True] * 5 + [False] * 3
    assert rows[13]["n_dup_lines"] == 39 and not rows[13]["kept"] and not rows[12]["kept"]
    assert quality_rules.judge_repetition(empty).count() == 0


def test_toxic_language_is_told_from_clean(spark, empty):
    # Made-up insults stand for real ones.
    def text(i):
        insults = ["grobnik", "snarfel", "blortz", "quimdor"][: i % 4 + 1] if i % 5 == 0 else []
        return " ".join(_words(i, 80, 3000) + insults)

    docs = spark.createDataFrame([(i, text(i)) for i in range(1200)], "doc_id long, text string")
    labels = docs.filter("doc_id < 800").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_severity(docs, labels)
    assert (np.diff(model.thresholds) > 0).all()
    held_out = toxicity.grade_toxicity(docs.filter("doc_id >= 800"), model).collect()
    assert sum(r["toxic"] == (r["doc_id"] % 5 == 0) for r in held_out) >= 0.98 * len(held_out)
    mild, severe = ([r["severity"] for r in held_out if r["doc_id"] % 20 == k] for k in (0, 15))
    assert np.mean(mild) < np.mean(severe)
    assert toxicity.fit_severity(docs, labels.limit(0)) is None
    assert toxicity.grade_toxicity(docs.limit(2), None).filter("toxic IS NULL").count() == 2
    assert toxicity.grade_toxicity(empty, model).count() == 0


def test_counts_in_the_filter():
    rng = np.random.default_rng(1)
    keys, counts = rng.integers(0, 1 << 63, 50_000, dtype=np.uint64), rng.integers(1, 5000, 50_000)
    counts[:1000] = 1
    bits = language_model.filter_segment(keys, counts)
    low, high = language_model.level_counts(language_model.look_up(bits, keys))
    assert (high >= counts).all() and np.mean(low > counts) < 0.02 and (low >= counts / 1.5)[low <= counts].all()
    assert np.mean(language_model.look_up(bits, ~keys) > 0) < 0.02


def test_language_model_keeps_every_pair_at_any_size(spark, docs, monkeypatch):
    # Different pairs, each seen once, of frequent words.
    rng = random.Random(8)
    pairs = rng.sample([(a, b) for a in range(300) for b in range(300)], 60_000)
    seen, unseen = ([f"a{a} b{b}" for a, b in part] for part in (pairs[:30_000], pairs[30_000:]))
    training = spark.createDataFrame([(t,) for t in seen], "text string")
    asked = spark.createDataFrame([(i, t) for i, t in enumerate(seen[:2000] + unseen[:2000])], "doc_id long, text string")
    counts = language_model.count_words(training)
    results = []
    for held in (language_model.HELD_BYTES, 0):
        monkeypatch.setattr(language_model, "HELD_BYTES", held)
        model = language_model.fit_language_model(training, counts)
        assert (model.held is None) == (held == 0)
        scores = [r["score"] for r in language_model.score_texts(asked, model, counts).orderBy("doc_id").collect()]
        assert np.mean(scores[:2000]) > np.mean(scores[2000:]) + 0.1
        others = language_model.score_texts(docs, model, counts).orderBy("doc_id").collect()
        results.append(scores + [r["score"] for r in others])
    assert np.allclose(*results)


def test_texts_are_scored_by_segments_without_storing_numbers_for_each_word(spark, monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(f"{rng.randrange(1 << 16):04x}" for _ in range(300)) for _ in range(600)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stored = {}

    def written(df, name):
        stored[name] = session.written(df, name)
        return stored[name]

    monkeypatch.setattr(language_model, "written", written)
    monkeypatch.setattr(language_model, "HELD_BYTES", 0)
    counts = language_model.count_words(table)
    model = language_model.fit_language_model(table, counts)
    assert language_model.score_texts(table, model, counts).filter("score < 0").count() == len(texts)
    size = sum(os.path.getsize(unquote(urlparse(f).path)) for f in stored["scores"].inputFiles())
    assert size < 1.2 * sum(map(len, texts))


def test_language_model_beats_single_words_on_held_out_text(spark, docs, empty):
    def text(i):
        return " ".join(f"s{k} follows{k} it{k}" for k in random.Random(i).choices(range(50), k=40))

    table = spark.createDataFrame([(i, text(i)) for i in range(200)] + [(900, None)], "doc_id long, text string")
    training = table.filter("doc_id < 150").select("text")
    counts = language_model.count_words(training)
    model = language_model.fit_language_model(training, counts)
    rows = language_model.score_texts(table.filter("doc_id >= 150"), model, counts).collect()
    assert all(r["n_known"] == r["n_tokens"] and r["score"] <= 0 for r in rows)
    assert sum(r["score"] for r in rows) > 0.6 * sum(r["base_score"] for r in rows)
    assert language_model.score_texts(docs, model, counts).count() == len(TEXTS)
    nothing = language_model.count_words(empty)
    assert language_model.score_texts(empty, language_model.fit_language_model(empty, nothing), nothing).count() == 0


def test_chances_of_the_next_word_add_up_to_one_at_most(spark):
    # Words of very different frequency; half of them are drawn by the word before.
    rng = np.random.default_rng(4)
    drawn = np.minimum(rng.zipf(1.3, (3000, 40)), 10**7)
    drawn[:, 1::2] = np.where(rng.random((3000, 20)) < 0.5, drawn[:, ::2] * 7 % 10**6, drawn[:, 1::2])
    texts = [" ".join(map("w{}".format, row)) for row in drawn]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = language_model.count_words(table)
    model = language_model.fit_language_model(table, counts)
    exact = {**Counter(" ".join(texts).split()), "": len(texts)}
    vocabulary = sorted(exact, key=exact.get)
    n = np.array([exact[w] for w in vocabulary], dtype=float)
    words = np.concatenate([language_model._Tokens.of([w], {}).hashes[:1] for w in vocabulary])
    bits, starts = model.held.value
    sums = []
    for i in [*range(0, len(words), len(words) // 40), *range(len(words) - 20, len(words))]:
        both = np.stack([np.full_like(words, words[i]), words], axis=1).ravel()
        low, _ = language_model.level_counts(language_model.look_up(bits, language_model._pair_keys(both)[1::2], starts))
        sums.append(model.chances.after(np.full_like(n, n[i]), n, low).sum())
    assert max(sums) <= 1 and min(sums) > 0.3


def test_base_score_by_hand(spark, docs):
    training = docs.filter("doc_id % 2 = 0").select("text")
    counts = language_model.count_words(training)
    rows = language_model.score_texts(docs, language_model.fit_language_model(training, counts), counts).collect()

    def split(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), ""]

    seen = Counter(w for r in training.collect() for w in split(r["text"]))
    total = sum(seen.values())
    assert len(rows) == docs.count()
    for r, text in ((r, t["text"]) for r, t in zip(sorted(rows, key=str), sorted(docs.collect(), key=str), strict=True)):
        words = split(text)
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in seen for w in words), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)


def test_longest_rule_wins(spark, docs):
    cases = [
        ("http://A.Example.ORG/en/1?q", "a.example.org", "/en/1", "example.org/en/1"),
        ("https://example.org/en/2#x", "example.org", "/en/2", "org/"),
        ("http://shop.com/de/7", "shop.com", "/de/7", "com/de/"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
        ("http://example.org", "example.org", "", None),
        ("http://example.net?u=http://x.org/", "example.net", "", None),
        ("no scheme/path", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id long, url string, rule string")
    rows = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert [(r["url"], r["host"], r["path"], r["rule"]) for r in rows] == cases
    assert [r["verdict"] for r in rows[:4]] == ["block", "allow", "block", "allow"]
    assert all(r["verdict"] in ("allow", "block") for r in rows)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_classifier_learns_from_rules(spark):
    def url(i):
        return f"http://h{i % 97}.good.org/a/{i}" if i % 2 else f"http://h{i % 97}.bad.biz/x9/8{i}77?id={i}&ref=5"

    pages = spark.createDataFrame([(i, url(i)) for i in range(600)], "page_id long, url string")
    rules = [(f"h{k}.{h}/", v) for k in range(60) for h, v in (("good.org", "allow"), ("bad.biz", "block"))]
    rest = url_filter.judge_urls(pages, rules).filter("rule IS NULL").collect()
    assert len(rest) > 100 and all((r["verdict"] == "allow") == bool(r["page_id"] % 2) for r in rest)


def test_url_statistics_come_from_all_labelled_urls(spark, monkeypatch):
    """The hosts' suffixes alone tell good from bad, and most are not among the
    URLs that the trees are fitted on."""
    monkeypatch.setattr(url_filter, "SAMPLE_URLS", 300)
    rows = [(i, f"http://{'k' if j % 10 else 'n'}.s{i % 500}x/p") for i in range(500) for j in range(30)]
    rows += [(0, "http://k.s0x/p")] * 400
    pages = spark.createDataFrame(rows, "page_id long, url string")
    # Five hundred rules, stated as one expression.
    def found(host, path, given):
        number = F.regexp_extract(host, "s([0-9]+)x", 1).cast("int")
        fits = F.struct(F.concat(host, F.lit("/")).alias("rule"), F.when(number % 2 == 1, "allow").otherwise("block").alias("verdict"))
        return F.when(host.startswith("k."), fits)

    monkeypatch.setattr(url_filter, "longest_rule", found)
    judged = url_filter.judge_urls(pages)
    rest = judged.filter("rule IS NULL").select("page_id", "verdict").distinct().collect()
    assert len(rest) == 500 and all((r["verdict"] == "allow") == bool(r["page_id"] % 2) for r in rest)


def test_one_copy_stays_whatever_the_ids(spark, docs, strange, empty):
    text = " ".join(_words(77, 60))
    rows = [(4, text), (4, text), (None, text), (9, text + " more"), (None, None), (None, ""), (3, "other words"), (3, "quite different words")]
    given = spark.createDataFrame([(*r, "doc", "q") for r in rows], "doc_id long, text string, document string, number string")
    kept = near_duplicates.keep_one_of_each_group(spark, given, "")
    assert kept.columns == given.columns
    want = [(4, text), (None, None), (None, ""), (3, "other words"), (3, "quite different words")]
    assert Counter(map(tuple, kept.collect())) == Counter((*r, "doc", "q") for r in want)
    once = near_duplicates.keep_one_of_each_group(spark, docs, "").filter(words.word_count(F.col("text")) > 0)
    again = near_duplicates.keep_one_of_each_group(spark, strange, "").filter(words.word_count(F.col("text")) > 0)
    assert sorted(r["doc_id"] for r in once.collect()) == sorted(r["doc_id"] for r in again.collect())
    assert near_duplicates.keep_one_of_each_group(spark, empty, "").count() == 0
