"""How far the sources of a corpus differ in their vocabulary, language by language.

One translation table lower-cases A-Z and blanks every separator, so that a text becomes terms by one pass and
one split.  A counter for each document gives term and document frequencies; they are summed for each language
and source inside the task, and only these sums are shuffled.

Every source then has a smoothed share of each term, in parts of 10**9, and two sources differ by the
triangular discrimination of their shares.  All arithmetic is on whole numbers, so results don't depend on
how the rows are dealt out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxpulse.llm.storage import stored

SEPARATORS = [*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
"""Bytes that end a term: all of ASCII but its letters."""

TERM_TABLE = bytes(0x20 if b in SEPARATORS else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))

SLICE_BYTES = 4 << 20
"""A longer text is split into terms in slices of about this size; they still count as one document."""

MOST_TERMS = 400_000
"""A task hands on its sums once it holds this many terms."""


def document_terms(text: bytes) -> Counter[bytes]:
    """Frequency of every term of one text."""
    plain = text.translate(TERM_TABLE)
    found: Counter[bytes] = Counter()
    begin = 0
    while begin < len(plain):
        end = plain.find(b" ", begin + SLICE_BYTES)
        end = len(plain) if end < 0 else end
        found.update(plain[begin:end].split())
        begin = end
    return found


def _summed_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents by language, source and term; the empty term stands for the source itself."""
    occurrences: dict[tuple[bytes, bytes], Counter[bytes]] = defaultdict(Counter)
    documents: dict[tuple[bytes, bytes], Counter[bytes]] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for group, counts in occurrences.items():
            terms = [b"", *counts]
            seen = documents[group]
            columns = [
                *(pa.array([name], pa.binary()).cast(pa.string()).take(pa.array(np.zeros(len(terms), int))) for name in group),
                pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array([0, *counts.values()], pa.int64()),
                pa.array([seen[t] for t in terms], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        occurrences.clear()
        documents.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(c.cast(pa.binary()).to_pylist() for c in batch.columns), strict=True):
            found = document_terms(text)
            total, seen = occurrences[lang, source], documents[lang, source]
            held -= len(seen)
            seen.update(found.keys())
            held += len(seen)
            for term, n in found.items():
                total[term] += n
            if held > MOST_TERMS:
                yield from flush()
                held = 0
    yield from flush()


def _share(count: str, total: str) -> str:
    """SQL for the smoothed share of a term in parts of 10**9, exact for any counts."""
    return f"1 + (cast(1000000000 as decimal(10,0)) * cast({count} + 2 as decimal(20,0))) div cast({total} + 2 * n_terms as decimal(20,0))"


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergence of every two sources of a language, summed over the terms of the task.

    Rows hold the language and the shares of one term in all of its sources.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs, lists = batch.column(0), batch.column(1)
        size = np.asarray(lists.value_lengths())
        for lang in langs.unique().to_pylist():
            own = np.flatnonzero(np.asarray(langs.to_numpy(zero_copy_only=False)) == lang)
            shares = lists.take(pa.array(own)).flatten().to_numpy().reshape(len(own), size[own[0]])
            total = sums.setdefault(lang, np.zeros((shares.shape[1],) * 2, dtype=np.int64))
            for i in range(shares.shape[1] - 1):
                p, q = shares[:, i : i + 1], shares[:, i + 1 :]
                total[i, i + 1 :] += ((p - q) * (p - q) // (p + q)).sum(axis=0)
    for lang, total in sums.items():
        a, b = np.triu_indices(len(total), 1)
        columns = [pa.array([lang] * len(a), pa.string()), pa.array(a), pa.array(b), pa.array(total[a, b])]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "value"])


def source_divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 10, top: int = 10
) -> DataFrame:
    """For every source of a language its distance to each other source, and the terms that set it apart.

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased, that occur in at least ``min_docs``
    documents of the language.  Rows with ``part`` 'pair' have another source as ``item`` and the summed
    divergence as ``value``, the farthest source first; rows with ``part`` 'term' have the ``top`` terms that the
    source uses more than its language does.  Ties go by ``item``.

    NULL counts as an empty text or name.  Repeated rows count each; an empty table gives no rows; a source
    without terms, or a language without kept terms, still has its pairs.  Other columns are ignored.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = texts.mapInArrow(_summed_terms, "lang string, source string, term string, n bigint, docs bigint")
    # The sums of a task are small already, so both groupings share one shuffle.
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts")
    )
    terms = stored(by_term.where((F.col("docs") >= min_docs) | (F.col("term") == "")).drop("docs"))

    # One row for each language: its sources in order, with the occurrences of kept terms in each.
    sources = terms.select("lang", "term", F.explode("counts").alias("source", "n"))
    sources = sources.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = sources.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("lang_total")
    )
    sizes = terms.groupBy("lang").agg((F.count("*") - 1).alias("n_terms"))
    langs = stored(sources.join(sizes, "lang"))
    kept = terms.where("term <> ''").join(langs, "lang")

    shares = F.expr(f"transform(sources, s -> {_share('coalesce(counts[s.source], 0L)', 's.total')})")
    sums = kept.select("lang", shares.alias("shares")).mapInArrow(_pair_sums, "lang string, a bigint, b bigint, value bigint")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    every = langs.select("lang", F.posexplode("sources").alias("a", "first"), "sources")
    every = every.select("lang", "a", F.col("first.source").alias("source"), F.posexplode("sources").alias("b", "second"))
    least, most = F.least("a", "b").cast("bigint"), F.greatest("a", "b").cast("bigint")
    every = every.where("a <> b").select("lang", "source", F.col("second.source").alias("item"), least.alias("a"), most.alias("b"))
    pairs = every.join(sums, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")
    )

    used = kept.withColumn("q", F.expr(_share("aggregate(map_values(counts), 0L, (x, n) -> x + n)", "lang_total")))
    used = used.select("lang", "term", "q", "n_terms", "counts", F.explode("sources").alias("s"))
    used = used.withColumn("n", F.expr("counts[s.source]")).where("n > 0").withColumn("p", F.expr(_share("n", "s.total")))
    distinctive = used.where("p > q").select(
        "lang",
        F.col("s.source").alias("source"),
        F.lit("term").alias("part"),
        F.col("term").alias("item"),
        F.expr("((p - q) * (p - q)) div (p + q)").alias("value"),
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = distinctive.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionAll(ranked)
