"""Rule-based text quality, with verdicts on whole hosts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import written
from candela.llm.words import LINE, NON_SPACE, byte_class, mix, runs, slices, words

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags over (document, hash) pairs: seen more than once; seen before."""
    _, first, group, size = np.unique(
        mix(hashes + mix(doc.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True
    )
    before = np.ones(len(hashes), bool)
    before[first] = False
    return size[group] > 1, before


def text_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """``(doc_id, host)`` and five counts for every document; a null text counts as having no words.

    ``n_words``: runs without ASCII white space; ``word_chars``: the characters
    in them; ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines
    with a word that equal an earlier line; ``n_repeat_words``: words inside
    three-word runs that the text holds at least twice.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol = byte_class(*((b, b) for b in SYMBOLS))
        begins = ~byte_class((0x80, 0xBF)) & NON_SPACE
        for batch in batches:
            rows = [np.zeros((0, len(MEASURES)), np.int64)]
            for text in slices(batch.column(2)):
                docs_here = len(text)
                per_doc = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[text.ends])
                w, lines = words(text, NON_SPACE), words(text, LINE)
                black = np.concatenate([[0], np.cumsum(NON_SPACE[text.data])])
                full = black[lines.end] > black[lines.start]
                _, before = _repeated(lines.hash[full], lines.doc[full])
                found, at = runs(w, 3)
                often, _ = _repeated(found, w.doc[at])
                again = np.zeros(len(w.hash), bool)
                for k in range(3):
                    again[at[often] + k] = True
                rows.append(np.stack([
                    np.diff(w.first), per_doc(begins[text.data]), per_doc(symbol[text.data]),
                    np.bincount(lines.doc[full][before], minlength=docs_here),
                    np.bincount(w.doc[again], minlength=docs_here),
                ], axis=1))
            counts = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(counts[:, k]) for k in range(len(MEASURES)))],
                ["doc_id", "host", *MEASURES],
            )

    picked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"),
                         F.col("text").cast("string").alias("text"))
    return picked.mapInArrow(measure, "doc_id long, host string, " + ", ".join(f"{m} long" for m in MEASURES))


def host_rates(measured: DataFrame) -> DataFrame:
    """``(host, failure_rate)``: each host's share of failed documents, shrunk towards all hosts' rate.

    The prior is a beta distribution fitted to the hosts' own rates by their
    mean and variance, so a host with few documents stays near the mean. Rows
    without a host are left out.
    """
    hosts = measured.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")
    )
    total = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"), F.var_pop(F.col("failed") / F.col("n")).alias("spread")
    ).first()
    mean = total["mean"] or 0.0
    weight = max(1.0, mean * (1 - mean) / max(total["spread"] or 0.0, 1e-6) - 1)
    return hosts.select("host", ((F.col("failed") + mean * weight) / (F.col("n") + weight)).alias("failure_rate"))


def quality_verdicts(
    docs: DataFrame, host: str = "source", min_words: int = 50, max_repeat_percent: int = 50, max_host_rate: float = 0.7
) -> DataFrame:
    """The measures of :func:`text_measures` with ``base_failed``, ``host_failure_rate`` and ``kept``.

    A document fails the base rules with under ``min_words`` words or with over
    ``max_repeat_percent`` percent of them repeated. It is kept if it passes
    and its host's shrunk failure rate is at most ``max_host_rate``: where most
    of a host's pages are junk, the rest is not trusted either. A document
    without a host is judged by its own text alone.
    """
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    measured = written(text_measures(docs, host).withColumn("base_failed", failed), "measures")
    rates = host_rates(measured).withColumnRenamed("failure_rate", "host_failure_rate")
    trusted = F.coalesce(F.col("host_failure_rate") <= max_host_rate, F.lit(True))
    return measured.join(rates, "host", "left").withColumn("kept", ~F.col("base_failed") & trusted)
