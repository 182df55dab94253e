"""Corpus operators against brute force and the tokenizers' own libraries, on small texts made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
import zlib
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from tokenizers import Tokenizer

from rxpulse.llm import byte_bpe, knn_join, packing, token_counts
from rxpulse.llm.components import connected_components
from rxpulse.llm.compression_classifier import fit_compression_model, score_quality
from rxpulse.llm.knn_join import nearest_neighbours, quantised
from rxpulse.llm.ngram_join import drop_near_duplicates, near_duplicates
from rxpulse.llm.ppm import score_likelihood
from rxpulse.llm.quality_rules import LineModel, apply_quality_rules, fit_line_model
from rxpulse.llm.revisits import canonical_url, resolve_revisits
from rxpulse.llm.sharding import claim_slots, place_on_shards

ODD_TEXTS = [
    None, "", " ", "  ", "\n", "one", "A  b \n\n c  ", "tab\t\tx \n", "a  　b \n c", "don't WE'LL 12345",
    "é ́x", "<|endoftext|> <s>", "\x1c a\x85b", "日本語 \U0001f44d", "ab" * 3000 + "c" * 77, "x " * 2500,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts, near and exact copies of some, odd texts, a repeated row, and columns named like results."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 120))) for _ in range(60)]
    for text in texts[:12]:
        for _ in range(3):
            changed = text.split()
            changed[rng.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    texts += texts[:5] + ODD_TEXTS
    rows = [(i, t, "x", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id bigint, text string, score string, n_tokens int")


def _texts(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def _words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for i, text in _texts(docs):
        w = [x.lower() for x in _words(text)]
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {k: new if v == old else v for k, v in group.items()}
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), group[i]) for i in sets}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["one two", "one two three"])
def test_near_duplicates_of_a_lone_short_text(spark, text):
    alone = spark.createDataFrame([(7, text)], "doc_id bigint, text string").coalesce(1)
    assert [tuple(r) for r in near_duplicates(alone).collect()] == [(7, 1, 7)]
    # the second partition holds nothing but the short text
    apart = spark.createDataFrame([(8, "a b c d e f g"), (9, text)], "doc_id bigint, text string").repartitionByRange(2, "doc_id")
    assert sorted(map(tuple, near_duplicates(apart).collect())) == [(8, 3, 8), (9, 1, 9)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (100, 100)], "a bigint, b bigint")
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(99, 99), (100, 99)}


def test_quality_counts_equal_brute_force(docs):
    model = LineModel(np.zeros(10), np.zeros((2, 2)))
    for r in apply_quality_rules(docs, model).collect():
        text, words = r.text or "", [w.decode() for w in _words(r.text)]
        lines = [x for x in text.split("\n") if _words(x)]
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def _labelled():
    """Made-up prose (good) and symbol-ridden lines (bad)."""
    rng = random.Random(1)
    good = [" ".join(f"{rng.choice('abcdef')}{rng.choice('aeiou')}lorn" for _ in range(70)) + "." for _ in range(120)]
    bad = ["\n".join("*** | ".join(rng.choices("BUY NOW CHEAP HERE CLICK".split(), k=9)) + "%%%" for _ in range(8)) for _ in range(120)]
    return pd.DataFrame({"text": good + bad, "quality": [1] * 120 + [0] * 120})


def test_models_tell_junk_from_prose(spark):
    sample, held_out = _labelled()[::2], _labelled()[1::2]
    rows = spark.createDataFrame(held_out)
    judged = apply_quality_rules(rows, fit_line_model(sample.reset_index(drop=True))).where("not base_failed").collect()
    assert all(r.kept == (r.quality == 1) for r in judged)
    scored = score_quality(rows, fit_compression_model(sample, 0.5)).collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.95
    empty = score_quality(spark.createDataFrame([(None,), ("",)], "text string"), fit_compression_model(sample[:0], 0.8))
    assert [round(r.score, 6) for r in empty.collect()] == [0.8, 0.8]


def test_token_counts_equal_the_library(docs):
    pieces = sentencepiece.SentencePieceProcessor(model_file=token_counts.model_path())
    for r in token_counts.count_tokens(docs, limit=20).collect():
        text = r.text or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(pieces.encode(text)))
        assert len(pieces.encode(text.encode()[: r.bytes_in_limit].decode())) <= 20
    for r in docs.select("text", token_counts.prefix_counts("text").alias("prefixes")).collect():
        for end, tokens in r.prefixes[:50]:
            assert tokens == len(pieces.encode(r.text.encode()[:end].decode()))


def test_byte_bpe_equals_the_library(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    codec = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.round_trip(docs).collect():
        ids = codec.encode_ordinary(r.text or "")
        assert (r.n_tokens, r.ids, bytes(r.decoded)) == (len(ids), ",".join(map(str, ids)), (r.text or "").encode())
    digest = byte_bpe.round_trip(docs.where("text = ''"), digest=True).first()
    assert digest.ids_sha256 == digest.decoded_sha256 == hashlib.sha256(b"").hexdigest()


def test_packing_keeps_every_piece_without_gaps(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    tokenizer.encode_special_tokens = True
    want = []
    for i, text in _texts(docs):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want += [(i, p, s, len(ids[s : s + 64]), zlib.crc32(ids[s : s + 64].tobytes())) for p, s in enumerate(range(0, len(ids), 64))]
    packed = packing.pack(packing.cut_pieces(docs, 64), 64).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(packed.iloc[:, :5].itertuples(index=False, name=None)) == sorted(want)
    assert (packed.groupby("sequence_id").length.cumsum() - packed.length == packed.offset).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 64
    assert packed.sequence_id.nunique() <= 1.05 * sum(x[3] for x in want) / 64 + 1
    assert packing.pack(packing.cut_pieces(docs.limit(0), 64), 64).count() == 0


def test_base_score_and_probabilities(spark, docs):
    held = docs.where("doc_id % 3 = 0")
    training = docs.where("doc_id % 3 <> 0")
    count = pd.Series([w.lower() for _, t in _texts(training) for w in [*_words(t), b" end"]]).value_counts()
    scored = score_likelihood(docs, training).collect()
    texts = {}
    for i, t in _texts(docs):
        texts[i] = [w.lower() for w in [*_words(t), b" end"]]
    for r in scored:
        seen = np.array([count.get(w, 0) for w in texts[r.doc_id]])
        base = np.log10((seen + 0.5) / (count.sum() + 0.5 * (len(count) + 1))).sum()
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(seen), (seen > 0).sum(), count.sum())
        assert r.base_score == pytest.approx(base)
        assert -np.inf < r.score < 0
    assert held.count() and score_likelihood(docs, training.limit(0)).count() == docs.count()


def _byte_model_score(text, training):
    """The score from plain dictionaries."""

    def steps(text):
        before = b" "
        for word in [*(w.lower() + b" " for w in _words(text)), b"\xff"]:
            yield word, [((before + word[:i])[-6:], word[i]) for i in range(len(word))]
            before += word

    followers = {}
    for _, pairs in itertools.chain.from_iterable(map(steps, training)):
        for context, byte in pairs:
            for k in range(len(context) + 1):
                seen = followers.setdefault(context[len(context) - k :], {})
                seen[byte] = seen.get(byte, 0) + 1

    def byte_score(context, byte):
        score, out = 0, {}
        for k in range(len(context), -1, -1):
            seen = followers.get(context[len(context) - k :], {})
            left = {b: n for b, n in seen.items() if b not in out}
            if byte in left:
                return score + np.log10((left[byte] - 0.5) / sum(left.values()))
            if left:
                score += np.log10(0.5 * len(left) / sum(left.values()))
            out = seen or out
        return score - np.log10(max(256 - len(out), 1))

    total, earlier = 0, []
    for word, pairs in steps(text):
        score = sum(byte_score(*pair) for pair in pairs)
        if word != b"\xff":
            score = np.log10((300 * 10**score + earlier.count(word)) / (300 + len(earlier)))
            earlier.append(word)
        total += score
    return total


def test_scores_use_every_context_seen(spark):
    rng = random.Random(4)
    rare = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(50_000)]
    training = [" ".join(rare[i::40]) for i in range(40)] + ["the cat sat on the mat", "The dog sat"]
    texts = ["the cat sat", "sat the cat", "", None, " ".join(rare[:9]), "the \u65e5 Dog  dog\nzzqx", rare[7] + "s mat 1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    learnt = spark.createDataFrame([(t,) for t in training], "text string")
    found = {r.doc_id: r.score for r in score_likelihood(docs, learnt).collect()}
    assert found == pytest.approx({i: _byte_model_score(t, training) for i, t in enumerate(texts)})
    assert found[0] > found[1] + 1  # the same words in another order


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = [*np.round(rng.normal(size=(300, 8)), 1).tolist(), None, [], [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8]
    rows = spark.createDataFrame(list(enumerate(x)), "vec_id bigint, embedding array<float>")
    whole = np.floor(np.array(x[:300], dtype=np.float32).astype(float) * 64).astype(int)
    want = []
    for i in range(0, 300, 20):
        best = sorted((-int(whole[i] @ whole[j]), j) for j in range(300) if j != i)[:20]
        want += [(i, k + 1, j, -s) for k, (s, j) in enumerate(best)]
    assert sorted(map(tuple, nearest_neighbours(quantised(rows)).collect())) == sorted(want)
    assert nearest_neighbours(quantised(rows.limit(0))).count() == 0
    assert nearest_neighbours(quantised(rows.where("vec_id < 3"))).count() == 2


def test_neighbours_are_searched_in_bounded_groups(spark, monkeypatch):
    x = np.random.default_rng(3).normal(size=(600, 4)).tolist()
    rows = quantised(spark.createDataFrame(list(enumerate(x)), "vec_id bigint, embedding array<float>"))
    want = sorted(map(tuple, nearest_neighbours(rows, every=2).collect()))
    apply = PandasCogroupedOps.applyInArrow

    def limited(self, solve, schema):
        def checked(asked, held):
            assert len(asked) <= 60 and len(held) <= 60
            return solve(asked, held)

        return apply(self, checked, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", limited)
    monkeypatch.setattr(knn_join, "QUERY_ROWS", 30, raising=False)
    assert sorted(map(tuple, nearest_neighbours(rows, every=2).collect())) == want


def test_shards_are_even_and_stable(spark):
    shards = [f"s{i}" for i in range(7)]
    owner = claim_slots(shards, 1009)
    assert max(map(owner.count, range(7))) - min(map(owner.count, range(7))) <= 1
    fewer = claim_slots(shards[:6], 1009)
    moved = sum(a != b for a, b in zip(owner, fewer, strict=True) if a != 6)
    assert moved < 0.15 * 1009
    with pytest.raises(ValueError, match="prime"):
        claim_slots(shards, 1000)
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "id int, slot string")
    placed = place_on_shards(rows, "id", shards).collect()
    assert len(placed) == 3
    assert len({r.shard for r in placed if r.id == 1}) == 1


def test_revisits_take_the_latest_earlier_response(spark):
    start = datetime(2024, 1, 1)
    full = {"ETag": '"1"', "Content-Type": "text/html", "Date": "then"}
    rows = [
        (1, "http://www.Site.example/a/", start, 200, full),
        (2, "https://site.example:443/a#x", start + timedelta(hours=1), 304, {"etag": 'W/"1"', "date": "now", "Server": "s"}),
        (3, "https://site.example/a", start + timedelta(days=3), 304, {"ETag": '"2"'}),
        (4, "https://site.example/a", start, 304, {"ETag": '"1"'}),
        (5, "https://site.example/a?utm_source=feed", start + timedelta(days=9), 304, {"ETag": '"1"'}),
        (6, None, start, 304, None),
        (7, "https://site.example/a", None, 404, {}),
    ]
    captures = spark.createDataFrame(rows, "capture_id int, url string, captured_at timestamp, status int, headers map<string,string>")
    found = {r.capture_id: r for r in resolve_revisits(captures).collect()}
    states = {i: r.resolution for i, r in found.items()}
    assert states == {1: "full", 2: "resolved", 3: "changed", 4: "missing", 5: "resolved", 6: "missing", 7: "other"}
    assert found[2].source_id == found[5].source_id == 1
    assert found[2].merged_headers == {"etag": 'W/"1"', "date": "now", "content-type": "text/html"}
    url = spark.range(1).select(canonical_url(F.lit("HTTP://A.example:80/P?utm_x=1&q=2#f")).alias("u")).first().u
    assert url == "a.example/P?q=2"
