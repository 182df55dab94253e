"""Every stage of the corpus pipeline keeps what its operator keeps, and line labels are the best ones possible."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

import corpus_pipeline
from rxpulse.llm.compression_classifier import score_quality
from rxpulse.llm.ngram_join import near_duplicates
from rxpulse.llm.packing import cut_pieces
from rxpulse.llm.quality_rules import LINE_FEATURES, LineModel, apply_quality_rules, decode, measure
from rxpulse.llm.queries import compression_model, line_model, table
from rxpulse.llm.words import text_blocks


def _ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_stages_keep_what_their_operators_keep(spark, sf0001):
    docs = table(spark, sf0001, "documents")
    stages = dict(corpus_pipeline.STAGES)
    judged = apply_quality_rules(docs, line_model(spark, sf0001))
    ruled = stages["quality rules"](spark, docs, sf0001)
    assert _ids(ruled) == _ids(judged.where("kept")) and ruled.columns == docs.columns
    good = stages["quality classifier"](spark, ruled, sf0001)
    assert _ids(good) == _ids(score_quality(ruled, compression_model(spark, sf0001)).where("predicted = 1"))
    single = stages["near duplicates"](spark, good, sf0001)
    assert _ids(single) == _ids(near_duplicates(good).where("doc_id = component_id")) and single.columns == docs.columns
    packed = stages["packing"](spark, single, sf0001)
    assert packed.count() == cut_pieces(single, corpus_pipeline.SEQUENCE_TOKENS).count()
    whole = corpus_pipeline.run(spark, sf0001)
    assert whole.select("doc_id", "piece", "ids_crc32").exceptAll(packed.select("doc_id", "piece", "ids_crc32")).isEmpty()
    assert whole.count() == packed.count() > 0


def test_line_labels_are_the_best_of_all():
    rng = np.random.default_rng(6)
    texts = ["\n".join(f"Line {i} of {n}, {'!' * (i % 3)} 12" for i in range(n)) for n in (1, 2, 5, 7)]
    (block,) = text_blocks(pa.array(["", *texts, None]))
    _, lines = measure(block)
    for _ in range(20):
        model = LineModel(rng.normal(size=LINE_FEATURES), rng.normal(size=(2, 2)))
        found = decode(model, lines)
        for a, b in zip(lines.first_line[:-1], lines.first_line[1:], strict=True):
            content = lines.features[a:b] @ model.emission

            def score(labels, content=content):
                steps = sum(model.transition[x, y] for x, y in itertools.pairwise(labels))
                return float(content @ np.array(labels, dtype=float)) + steps if labels else 0.0

            best = max(score(labels) for labels in itertools.product((0, 1), repeat=int(b - a)))
            assert abs(score(tuple(found[a:b].astype(int))) - best) < 1e-9
