"""Quality rules: surface counts of a text, and the share of its lines that read as content.

A linear-chain conditional random field labels the lines of a text as content or
boilerplate: junk comes in runs of lines, so a line's label depends on its own
look and on its neighbours.  Viterbi decoding gives the most likely labelling;
the text is kept if enough of its words stand in content lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse.llm.segments import drop_memos
from rxpulse.llm.words import Texts, mix, span_hashes, text_blocks, windows

SYMBOLS = b"#*$%&|<>"
_DOC = np.uint64(0xC2B2AE3D27D4EB4F)


def _marks(characters: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(characters)] = True
    return out


_IS_SYMBOL = _marks(SYMBOLS)
_IS_UPPER = _marks(bytes(range(ord("A"), ord("Z") + 1)))
_IS_DIGIT = _marks(b"0123456789")
_IS_SHOUT = _marks(b"!")
_ENDS_SENTENCE = _marks(b'.?"')
LINE_FEATURES = 10


@dataclass(frozen=True)
class LineModel:
    """Weights of the field: ``emission`` scores content against boilerplate, ``transition`` neighbouring labels."""

    emission: np.ndarray
    transition: np.ndarray


def _sums(marked: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(marked) + 1, dtype=np.int64)
    np.cumsum(marked, out=total[1:])
    return total[ends] - total[starts]


def _later_copies(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which entries equal an earlier entry of the same owner."""
    _, first = np.unique(mix(hashes + owner.astype(np.uint64) * _DOC), return_index=True)
    out = np.ones(len(hashes), dtype=bool)
    out[first] = False
    return out


@dataclass
class Lines:
    """The lines with words of some texts: features, word counts and the first line of every text."""

    features: np.ndarray
    words: np.ndarray
    first_line: np.ndarray


def measure(texts: Texts) -> tuple[dict[str, np.ndarray], Lines]:
    """Surface counts of every text, and its lines as the field sees them."""
    data, docs = texts.data, np.arange(len(texts))
    starts, ends, first_word = texts.word_spans()
    hashes = span_hashes(data, starts, ends)
    n_words = np.diff(first_word)
    of_word = np.repeat(docs, n_words)

    triples, fits = windows(hashes, first_word, 3)
    triples = mix(triples + of_word.astype(np.uint64) * _DOC)
    ordered = np.sort(triples[fits])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated = np.zeros(len(triples), dtype=bool)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, triples), len(twice) - 1)
        repeated = fits & (twice[at] == triples)
    covered = repeated.copy()
    covered[1:] |= repeated[:-1]
    covered[2:] |= repeated[:-2]

    line_start, line_end, first_line = texts.line_spans()
    first_in_line, past_line = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    filled = past_line > first_in_line
    of_line = np.repeat(docs, np.diff(first_line))[filled]
    line_start, line_end = line_start[filled], line_end[filled]
    first_in_line, past_line = first_in_line[filled], past_line[filled]
    copies = _later_copies(span_hashes(data, line_start, line_end), of_line)

    visible = (data & 0xC0) != 0x80
    for blank in (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D):
        visible &= data != blank
    symbols = _IS_SYMBOL[data]
    begin, end = texts.offsets[:-1], texts.offsets[1:]
    counts = {
        "n_words": n_words,
        "word_chars": _sums(visible, begin, end),
        "n_symbols": _sums(symbols, begin, end),
        "n_dup_lines": np.bincount(of_line[copies], minlength=len(texts)),
        "n_repeat_words": np.bincount(of_word[covered], minlength=len(texts)),
    }

    echo = np.zeros(len(hashes), dtype=bool)
    echo[1:] = hashes[1:] == hashes[:-1]
    words = past_line - first_in_line
    size = np.maximum(_sums(visible, line_start, line_end), 1)
    last_byte = data[ends[past_line - 1] - 1] if len(words) else data[:0]
    features = np.column_stack(
        [
            np.ones(len(words)),
            np.minimum(_sums(symbols, line_start, line_end) / size, 0.3) * 10,
            np.minimum(_sums(_IS_UPPER[data], line_start, line_end) / size, 0.6) * 5,
            np.minimum(_sums(_IS_SHOUT[data], line_start, line_end) / size, 0.3) * 10,
            np.minimum(_sums(_IS_DIGIT[data], line_start, line_end) / size, 0.5) * 4,
            np.maximum(_sums(echo, first_in_line, past_line) - 1, 0) / words * 3,
            _sums(covered, first_in_line, past_line) / words,
            _ENDS_SENTENCE[last_byte],
            np.log1p(words) / 3,
            copies,
        ]
    ).reshape(len(words), LINE_FEATURES)
    return counts, Lines(features, words, np.searchsorted(of_line, np.arange(len(texts) + 1)))


def _steps(first_line: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For line number 0, 1, ... of the texts: the texts that have such a line, and its index."""
    length = np.diff(first_line)
    order = np.argsort(-length, kind="stable")
    having = len(length) - np.searchsorted(np.sort(length), np.arange(length.max(initial=0)), side="right")
    return [(order[:n], first_line[order[:n]] + t) for t, n in enumerate(having.tolist())]


def decode(model: LineModel, lines: Lines) -> np.ndarray:
    """Viterbi decoding: True for each content line, over all texts at once."""
    score = np.zeros((len(lines.words), 2))
    score[:, 1] = lines.features @ model.emission
    came_from = np.zeros((len(lines.words), 2), dtype=np.int8)
    steps = _steps(lines.first_line)
    for (texts, at), (_, before) in zip(steps[1:], steps, strict=False):
        paths = score[before[: len(texts)], :, None] + model.transition
        came_from[at] = paths.argmax(axis=1)
        score[at] += paths.max(axis=1)
    content = np.zeros(len(lines.words), dtype=bool)
    state = np.zeros(len(lines.first_line) - 1, dtype=np.int8)
    last = lines.first_line[1:] - 1
    for texts, at in reversed(steps):
        ends_here = last[texts] == at
        state[texts[ends_here]] = score[at[ends_here]].argmax(axis=1)
        content[at] = state[texts] == 1
        state[texts] = came_from[at, state[texts]]
    return content


def _marginals(model: LineModel, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: chance of content per line, and expected label pairs per line and its predecessor."""
    emit = np.zeros((len(lines.words), 2))
    emit[:, 1] = lines.features @ model.emission
    forward, backward = emit.copy(), np.zeros_like(emit)
    steps = _steps(lines.first_line)
    for (texts, at), (_, before) in zip(steps[1:], steps, strict=False):
        paths = forward[before[: len(texts)], :, None] + model.transition
        forward[at] += np.logaddexp(paths[:, 0], paths[:, 1])
    pairs = np.zeros((len(lines.words), 2, 2))
    for (texts, at), (_, before) in zip(reversed(steps[1:]), reversed(steps[:-1]), strict=False):
        before = before[: len(texts)]
        onward = model.transition + (emit[at] + backward[at])[:, None, :]
        backward[before] = np.logaddexp(onward[:, :, 0], onward[:, :, 1])
        joint = forward[before][:, :, None] + onward
        joint -= joint.max(axis=(1, 2), keepdims=True)
        joint = np.exp(joint)
        pairs[at] = joint / joint.sum(axis=(1, 2), keepdims=True)
    both = forward + backward
    return 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -50, 50))), pairs


def fit_line_model(sample: pd.DataFrame, steps: int = 60, rounds: int = 2, penalty: float = 1e-3) -> LineModel:
    """Train the field on texts with a ``quality`` label (1 good, 0 bad).

    Lines have no labels of their own: those of good texts count as content, those of bad texts
    first as boilerplate and then, round by round, as the field itself sees them, but for each
    bad text's most boilerplate-like line.  Training is regularised gradient ascent.
    """
    blocks = [(b, measure(b)[1]) for b in text_blocks(pa.array(sample["text"], pa.string()), max_bytes=1 << 40)]
    model = LineModel(np.zeros(LINE_FEATURES), np.zeros((2, 2)))
    if not blocks or not len(blocks[0][1].words):
        return model
    lines = blocks[0][1]
    of_line = np.repeat(np.arange(len(sample)), np.diff(lines.first_line))
    good = sample["quality"].to_numpy()[of_line] == 1
    content = good.copy()
    follows = np.ones(len(of_line), dtype=bool)
    follows[lines.first_line[:-1][np.diff(lines.first_line) > 0]] = False
    weight = 0.5 / np.where(good, max(good.sum(), 1), max((~good).sum(), 1))
    for _ in range(rounds):
        wanted = np.zeros((len(content), 2, 2))
        at = np.flatnonzero(follows)
        wanted[at, content[at - 1].astype(int), content[at].astype(int)] = 1
        moment, speed = np.zeros(LINE_FEATURES + 4), np.zeros(LINE_FEATURES + 4)
        for step in range(1, steps + 1):
            chance, pairs = _marginals(model, lines)
            slope = np.concatenate(
                [
                    lines.features.T @ ((content - chance) * weight) - penalty * model.emission,
                    ((wanted - pairs) * weight[:, None, None]).sum(axis=0).ravel() - penalty * model.transition.ravel(),
                ]
            )
            moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
            move = 0.2 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-9)
            model = LineModel(model.emission + move[:-4], model.transition + move[-4:].reshape(2, 2))
        chance, _ = _marginals(model, lines)
        worst = np.full(len(sample), np.inf)
        np.minimum.at(worst, of_line, chance)
        content = good | ((chance >= 0.5) & (chance > worst[of_line]))
    return model


RESULT = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, "
    "n_repeat_words: bigint, content_words: bigint>"
)


def apply_quality_rules(
    docs: DataFrame,
    model: LineModel,
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_percent: int = 50,
) -> DataFrame:
    """``docs`` with surface counts, ``content_words``, ``base_failed`` and ``kept``.

    A text fails the base rules with under ``min_words`` words or with more than ``max_repeat_percent``
    of its words in repeated three-word windows; it is kept if it passes them and at least
    ``min_content_percent`` of its words stand in lines that the field marks as content.
    NULL and empty texts have no words and fail.  Columns of ``docs`` with the names of results are replaced.
    """

    @F.arrow_udf(RESULT)
    def counted(column: pa.Array) -> pa.Array:
        drop_memos()
        parts = []
        for block in text_blocks(column):
            counts, lines = measure(block)
            content = decode(model, lines)
            owner = np.repeat(np.arange(len(block)), np.diff(lines.first_line))
            counts["content_words"] = np.bincount(owner, lines.words * content, len(block))
            parts.append(np.stack([v.astype(np.int64) for v in counts.values()]))
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words"]
        values = np.concatenate(parts, axis=1) if parts else np.zeros((len(names), 0), dtype=np.int64)
        return pa.StructArray.from_arrays([pa.array(v) for v in values], names)

    docs = docs.drop("_rules").withColumn("_rules", counted.asNondeterministic()(F.col(text).cast("string")))
    found = F.col("_rules")
    failed = (found["n_words"] < min_words) | (
        100 * found["n_repeat_words"] > max_repeat_percent * found["n_words"]
    )
    enough = 100 * found["content_words"] >= min_content_percent * found["n_words"]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words"]
    columns = {name: found[name] for name in names} | {"base_failed": failed, "kept": ~failed & enough}
    return docs.withColumns(columns).drop("_rules")
