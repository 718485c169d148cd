"""Token alignment, the token store and repeated runs against brute-force
versions, on small rows made up for the tests."""

import functools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import alignment, periodic_runs, token_store

SCHEMA = "doc_id long, text string, runs string, groups int, start int, content string"


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _prose(seed, n, size=300):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


TEXTS = [
    "The quick brown fox, the quick red fox.",
    "The quick brown fox, the quick red fox.",
    None,
    "",
    " \n\t ",
    "a  b <|endoftext|> </s> <0x41>",
    "a character ▁ that one tokenizer takes for a space",
    "Zwölf Boxkämpfer jagen\nViktor, 日本語 und mehr ",
    "la " * 5000,
    _prose(1, 3000),
    "long" * 20_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "r", 1, 2, "c") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def strange(docs):
    """Repeated rows, and rows without an id."""
    return docs.union(docs).union(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))


@functools.cache
def _libraries():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    return library, SentencePieceProcessor(model_file=_tokenizer("piece_bpe_32k.model"))


def _whole_text_alignment(text):
    """Links and groups of a text encoded as a whole, by its tokens' byte ranges."""
    library, model = _libraries()
    alphabet = alignment.byte_alphabet()
    if not text:
        return [], ""
    a = library.encode(" " + text, add_special_tokens=False).ids
    b = model.encode(text)
    tokens = [bytes(alphabet[c] for c in library.id_to_token(i)) for i in a], [alignment.piece_bytes(model.id_to_piece(i)) for i in b]
    if any(b"".join(side) != (" " + text).encode() for side in tokens):
        return [], ""
    a_ends, b_ends = (np.cumsum([len(t) for t in side]) for side in tokens)
    links = []
    for i, end in enumerate(a_ends):
        start = end - len(tokens[0][i])
        first = np.searchsorted(b_ends, start, "right")
        last = np.searchsorted(b_ends, end)
        links += [(a[i], b[j]) for j in range(first, last + 1)]
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        to_a, to_b = np.searchsorted(a_ends, end) + 1, np.searchsorted(b_ends, end) + 1
        groups.append(",".join(map(str, a[i:to_a])) + "|" + ",".join(map(str, b[j:to_b])))
        i, j = to_a, to_b
    return links, ";".join(groups)


@pytest.mark.parametrize("held", [alignment.HELD_PAIRS, 40, 0])
def test_alignment_equals_that_of_whole_texts(docs, strange, monkeypatch, held):
    monkeypatch.setattr(alignment, "HELD_PAIRS", held)
    paths = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    found, pairs = alignment.align_documents(docs, *paths)
    expected = [_whole_text_alignment(t) for t in TEXTS]
    counts = Counter(pair for links, _ in expected for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    for (links, groups), r in zip(expected, found.orderBy("doc_id").collect(), strict=True):
        assert r["groups"] == groups and r["n_links"] == len(links) == r["n_a"] + r["n_b"] - r["n_groups"]
        assert r["count_sum"] == sum(counts[p] for p in links)
        assert r["n_best"] == sum(counts[p] == most[p[0]] for p in links)
    assert {(r["a"], r["b"]): r["n_docs"] for r in pairs.collect()} == counts
    if held == 40:
        assert alignment.align_documents(strange, *paths)[0].count() == strange.count()
        assert alignment.align_documents(docs.limit(0), *paths)[0].count() == 0


def test_words_are_aligned_as_in_their_text(monkeypatch):
    monkeypatch.setattr(alignment, "MEMORY", 50)
    rng = random.Random(4)
    texts = ["".join(rng.choice(" \n\t.,'a1éAZ_　́\x1cΣ²<|endoftext|>") for _ in range(rng.randint(1, 30))) for _ in range(300)]
    aligner = alignment.Aligner(_tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    for text, found in zip(texts, aligner.align(texts), strict=True):
        links, groups = _whole_text_alignment(text)
        assert found[3] == groups and sorted(found[4].tolist()) == sorted(a << 32 | b for a, b in links)


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packed_ids_come_back(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, dtype=np.uint64).astype("<u4")
    packed = token_store.pack_bits(ids, width)
    assert len(packed) == (1001 * width + 7) // 8
    for start, stop in ((0, 1001), (0, 0), (13, 14), (500, 1001)):
        assert (token_store.unpack_bits(packed, width, start, stop) == ids[start:stop]).all()


def test_store_gives_back_all_ids_in_order(spark, docs, strange, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    path = _tokenizer("word_bpe_49k.json")
    ids = [[*e.ids, token_store.END_ID] for e in Tokenizer.from_file(path).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]
    token_store.write_tokens(docs.orderBy(F.desc("doc_id")), path, str(tmp_path / "store"))
    rows = token_store.read_documents(spark, str(tmp_path / "store")).orderBy("doc_id").collect()
    before = 0
    for r, own in zip(rows, ids, strict=True):
        assert (r["start"], r["n_tokens"]) == (before, len(own)) and np.frombuffer(r["ids"], dtype="<u4").tolist() == own
        before += len(own)
    whole = np.concatenate(ids)
    assert (token_store.read_ids(spark, str(tmp_path / "store"), 0, before) == whole).all()
    assert (token_store.read_ids(spark, str(tmp_path / "store"), 30, before - 7) == whole[30:-7]).all()
    token_store.write_tokens(strange, path, str(tmp_path / "strange"))
    rows = token_store.read_documents(spark, str(tmp_path / "strange")).orderBy("start").collect()
    assert len(rows) == strange.count() and [r["doc_id"] for r in rows[:3]] == [None] * 3
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(rows, rows[1:], strict=False))
    token_store.write_tokens(docs.limit(0), path, str(tmp_path / "empty"))
    assert token_store.read_documents(spark, str(tmp_path / "empty")).count() == 0


def _split(text):
    return [w.decode() for w in (text or "").encode().split()]


def _all_runs(words):
    """Every run of a text, by trying all periods at all places."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _repetitive(seed):
    rng, words = random.Random(seed), []
    while len(words) < rng.choice([40, 150, 400]):
        root = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 31]))]
        words += (root * 9)[: rng.randrange(len(root) * 9)] + [rng.choice("abcd") for _ in range(rng.randrange(4))]
    return " ".join(words)


@pytest.mark.parametrize("tile", [16, 64, periodic_runs.TILE_WORDS])
def test_runs_equal_those_of_all_periods(spark, monkeypatch, tile):
    texts = [*map(_repetitive, range(60)), "x " * 300, *TEXTS[:8]]
    table = spark.createDataFrame([(i, t, "r", 1, 2, "c") for i, t in enumerate(texts)], SCHEMA)
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile)
    if tile == 16:
        monkeypatch.setattr(periodic_runs, "LONG_BYTES", 50)
    # Workers get the functions, not this module's state, so tiles are cut here.
    found = {}
    for i, text in enumerate(texts):
        words = periodic_runs.word_hashes(periodic_runs.encoded(text))[0]
        parts = [
            (i, p, a + begin, a + end)
            for low, high, a, b in periodic_runs.tiles(len(words))
            for p, begin, end in periodic_runs.fragments(words[a:b], low, high)
        ]
        found[i] = parts
    stitched = periodic_runs.stitch(spark.createDataFrame([r for rows in found.values() for r in rows], "content long, period long, begin long, end long"))
    own = defaultdict(list)
    for r in stitched.collect():
        own[r["content"]].append((r["start"], r["length"], r["period"]))
    for i, text in enumerate(texts):
        assert sorted(own[i]) == _all_runs(_split(text))
    rows = periodic_runs.collapse_runs(table).orderBy("doc_id").collect()
    for text, r in zip(texts, rows, strict=True):
        words, runs = _split(text), _all_runs(_split(text))
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r["runs"]] == runs
        assert r["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r["strongest"] is None) == (not runs) and r["groups"] == 1


def test_odd_rows_have_no_runs(docs, strange):
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
    rows = periodic_runs.collapse_runs(strange).collect()
    assert len(rows) == strange.count()
    assert {r["text"] for r in rows if r["doc_id"] == 24} == {"la"} and {r["text"] for r in rows if r["doc_id"] == 6} == {""}
