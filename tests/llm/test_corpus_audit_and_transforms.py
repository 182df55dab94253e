"""Near duplicates by MinHash, fill-in-middle and vocabulary audit against brute force, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxpulse.llm import fill_middle, minhash, set_links, source_divergence
from rxpulse.llm.fill_middle import fill_in_middle, restored
from rxpulse.llm.minhash import minhash_duplicates
from rxpulse.llm.words import text_blocks

ODD_TEXTS = [
    None, "", " ", " \n\t ", "one", "ONE", "A  b \n\n c  ", "tab\t\tx \n", "a　b \n c", "<P> in a text", "x <S", "<M",
    "é ́x É", "\x1c a\x85b", "日本語 \U0001f44d", "ab" * 3000, "x " * 2500, "a" * 40 + " " * 300 + "b", "one  ", "two words",
]


def _near_copies(rng, bases, changes):
    """Random texts, each with some copies in which a share of words is replaced."""
    words = [f"w{i}" for i in range(500)]
    for _ in range(bases):
        base = rng.choices(words, k=rng.randint(3, 200))
        for _ in range(rng.choice([1, 2, 5, 9])):
            copy = list(base)
            for _ in range(int(len(copy) * rng.random() * changes)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            yield " ".join(copy)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    texts = [*_near_copies(rng, 60, 0.07), *ODD_TEXTS, *ODD_TEXTS[4:8]]
    rows = [(i, t, rng.choice(["en", "de", None, ""]), rng.choice("aaab") if i % 9 else None, "x", 7) for i, t in enumerate(texts)]
    # A repeated row, and columns named like results and helpers.
    schema = "doc_id bigint, text string, lang string, source string, form string, content int"
    return spark.createDataFrame([*rows, rows[3]], schema)


def _lower(text):
    return re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode())


def _groups(texts, size, percent=80):
    """Shingle count and smallest reachable id of each text."""
    sets = {}
    for i, text in texts:
        w = re.findall(rb"[^\x20\x09-\x0D]+", _lower(text))
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_minhash_groups_equal_brute_force(docs, monkeypatch):
    want = _groups([(r.doc_id, r.text) for r in docs.collect()], 4)
    for cell, most in ((4_000, 150_000), (3, 20)):  # the second pair deals every larger bucket and cluster out in parts
        monkeypatch.setattr(minhash, "CELL_ROWS", cell)
        monkeypatch.setattr(set_links, "CELL_ROWS", cell)
        monkeypatch.setattr(minhash, "BIN_ROWS", most)
        found = minhash_duplicates(docs).collect()
        assert len(found) == docs.count()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_minhash_without_rows_partners_or_ids(spark, docs):
    assert minhash_duplicates(docs.limit(0)).count() == 0
    apart = spark.createDataFrame([(1, "a b c d e f"), (2, "g h i j k l"), (3, None)], "doc_id int, text string")
    assert all(r.kept for r in minhash_duplicates(apart).collect())
    nameless = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f")], "doc_id int, text string")
    assert {(r.doc_id, r.component_id, r.kept) for r in minhash_duplicates(nameless).collect()} == {(None, None, True), (2, 2, True)}


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(4)
    for true in (0.3, 0.8):
        found = []
        for _ in range(200):
            values = rng.integers(0, 2**64, 1000, dtype=np.uint64)
            both, only = int(1000 * true), int(1000 * (1 - true) / 2)
            sets = [values[: both + only], np.concatenate([values[:both], values[both + only :]])]
            bits = minhash.packed_bits(minhash.minima(sets))
            found.append(minhash.similarity(bits[:1], bits[1:])[0])
        assert abs(np.mean(found) - true) < 0.01
        assert true < 0.8 or min(found) > minhash.least_estimate(80)


def _moved(i, text):
    """Units, form, length of prefix and middle, and output by the plain definition."""
    text = text or ""
    ends = [0, *(m.end() for m in re.finditer(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text))]
    digest = hashlib.sha256(f"42:{i}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    first, second = (ends[k] for k in sorted(x % len(ends) for x in h[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if not text or any(s in text for s in fill_middle.SENTINELS) or h[2] % 100 >= 50:
        return len(ends) - 1, "plain", None, None, text
    if h[3] % 100 < 80:
        return len(ends) - 1, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(ends) - 1, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_definition_and_is_undone(docs):
    found = fill_in_middle(docs).withColumn("back", restored("output", "form"))
    assert set(docs.columns) <= set(found.columns)
    rows = found.collect()
    assert len(rows) == docs.count()
    assert {r.form for r in rows} == {"plain", "spm", "psm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _moved(r.doc_id, r.text)
        assert r.back == (r.text or "")
        assert r.content == 7
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_fill_in_middle_of_a_text_above_the_block_size(spark):
    text = "Some words of a long text. " * 120_000 + "\n"
    docs = spark.createDataFrame([(i, text) for i in range(4)], "doc_id int, text string")
    for r in fill_in_middle(docs).collect():
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _moved(r.doc_id, text)


def test_overlapping_sentinels_are_refused(docs):
    with pytest.raises(ValueError, match="overlap"):
        fill_in_middle(docs, sentinels=("<a<", "<b>", "<c>"))


def test_chunks_follow_content():
    """A passage has the same chunks after other text, but for the first of them."""
    rng = random.Random(2)
    passage = " ".join(rng.choices(["alpha", "beta", "gamma", "delta", "x"], k=800))
    chunks = []
    for text in (passage, "Something else first. " + passage):
        (block,) = text_blocks(fill_middle.pa.array([text]))
        edges = fill_middle.chunk_edges(block)
        content = block.data.tobytes()
        chunks.append({content[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)})
    assert len(chunks[0]) > 10
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 1


def _audit(rows, min_docs, top):
    terms, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = re.findall(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))
        terms[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = []
    for lang in {k[0] for k in terms}:
        kept = [t for t, n in documents[lang].items() if n >= min_docs]
        sources = sorted(s for a, s in terms if a == lang)

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        def value(p, q):
            return (p - q) ** 2 // (p + q)

        own = {s: shares(terms[lang, s]) for s in sources}
        every = shares(sum((terms[lang, s] for s in sources), Counter()))
        for s in sources:
            far = sorted((-sum(value(own[s][t], own[o][t]) for t in kept), o) for o in sources if o != s)
            out += [(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(far, 1)]
            more = [t for t in kept if terms[lang, s][t] and own[s][t] > every[t]]
            best = sorted((-value(own[s][t], every[t]), t) for t in more)[:top]
            out += [(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(best, 1)]
    return sorted(out)


def test_source_divergence_equals_brute_force(docs, monkeypatch):
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 50)
    monkeypatch.setattr(source_divergence, "MOST_TERMS", 300)
    rows = [(r.lang, r.source, r.text) for r in docs.collect()]
    for min_docs, top in ((10, 10), (1, 3), (10_000, 10)):
        found = source_divergence.source_divergence(docs, min_docs=min_docs, top=top)
        assert sorted(map(tuple, found.collect())) == _audit(rows, min_docs, top)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_source_shares_of_huge_counts_are_exact(spark):
    """A count beyond 2**63 / 10**9 doesn't overflow."""
    row = spark.range(1).select(F.lit(5 * 10**12).alias("c"), F.lit(7 * 10**12).alias("t"), F.lit(10).alias("n_terms"))
    assert row.select(F.expr(source_divergence._share("c", "t"))).first()[0] == 1 + 10**9 * (5 * 10**12 + 2) // (7 * 10**12 + 20)
