"""Document quality rules and host-level filtering based on document failure rates."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    var_pop,
)

from panelcast.llm.arrays import flatten_bytes, slice_by_size, split_words
from panelcast.llm.tables import doc_id, materialize, sanitized_text

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_PORTION_BYTES = 1 << 18


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds: a minimum word count and maximum signal counts per 100 words.

    The first two are the base rules; failing either drops the document. Failing any of the four counts
    against its host, which is rejected if its smoothed failure rate exceeds ``max_host_failure_rate``.
    """

    min_words: int = 50
    max_repeat_words: int = 50
    max_symbols: int = 10
    max_dup_lines: int = 5
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return a predicate for documents that are too short or too repetitive."""
        return (col("n_words") < self.min_words) | _exceeds_rate(
            "n_repeat_words", self.max_repeat_words
        )

    def any_failed(self) -> Column:
        """Return a predicate for documents that fail any rule."""
        return (
            self.base_failed()
            | _exceeds_rate("n_symbols", self.max_symbols)
            | _exceeds_rate("n_dup_lines", self.max_dup_lines)
        )


def judge_by_host(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document with ``doc_id``, the ``SIGNALS``, failure flags and host rejection status.

    ``kept`` is true if the document passes the base rules and its host is not rejected. A document
    with a null host skips the host check, and its ``host_failure_rate`` is null.
    """
    host = col(host) if isinstance(host, str) else host
    signals = docs.select(
        doc_id(), host.alias("host"), text_signals(sanitized_text()).alias("signals")
    )
    failure_flags = {
        "base_failed": rules.base_failed(),
        "any_failed": rules.any_failed(),
    }
    signals = materialize(
        signals.select("doc_id", "host", "signals.*").withColumns(failure_flags),
        "quality-signals",
    )
    host_rates = materialize(
        estimate_host_failure_rates(signals).select("host", "host_failure_rate"),
        "host-rates",
    )

    host_rejected = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    return signals.join(host_rates, "host", "left").select(
        "doc_id",
        *SIGNALS,
        "base_failed",
        (~col("base_failed") & ~host_rejected).alias("kept"),
        "any_failed",
        "host",
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
    )


def estimate_host_failure_rates(outcomes: DataFrame) -> DataFrame:
    """Estimate the ``any_failed`` rate per ``host``, with shrinkage towards a beta prior fitted to all hosts.

    The prior is fitted by the method of moments: its mean is the mean host rate, and its strength is
    derived from the overdispersion of the rates. The strength is clamped to between 2 and 1,000 documents,
    so a single document cannot determine a host's result, while a large host's own data dominates.
    """
    counts = outcomes.where(col("host").isNotNull()).groupBy("host")
    counts = counts.agg(
        count("*").alias("n_docs"), count_if("any_failed").alias("n_failed")
    )
    rate = col("n_failed") / col("n_docs")
    moments = counts.agg(avg(rate), var_pop(rate), avg(1 / col("n_docs"))).first()
    mean, variance, mean_inverse_n = (value or 0.0 for value in moments)

    # If every host has a single document, sampling noise is indistinguishable from between-host variance.
    is_identifiable = 0 < mean < 1 and mean_inverse_n < 1
    correlation = (
        (variance / (mean * (1 - mean)) - mean_inverse_n) / (1 - mean_inverse_n)
        if is_identifiable
        else 0.0
    )
    strength = 1 / min(max(correlation, 1 / 1001), 1 / 3) - 1
    return counts.withColumn(
        "host_failure_rate",
        (col("n_failed") + strength * mean) / (col("n_docs") + strength),
    )


def text_signals(text: Column) -> Column:
    """Compute a struct of ``SIGNALS`` for a non-null text column, splitting words on ASCII whitespace.

    - ``word_chars``: code points in words;
    - ``n_symbols``: characters among ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    """

    @arrow_udf(", ".join(f"{name} long" for name in SIGNALS))
    def signals_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_signals(texts[chunk])
                for chunk in slice_by_size(pc.binary_length(texts), _PORTION_BYTES)
            ]
        )

    return signals_udf(text)


def _exceeds_rate(signal: str, per_hundred_words: int) -> Column:
    return 100 * col(signal) > per_hundred_words * col("n_words")


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    rows, codes, vocabulary = split_words(texts)

    def count_per_text(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    data, offsets = flatten_bytes(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(_SYMBOLS))[data])
    values = [
        count_per_text(rows),
        count_per_text(rows, pc.utf8_length(vocabulary).to_numpy()[codes]),
        np.diff(np.searchsorted(symbol_positions, offsets)),
        count_per_text(_find_duplicate_lines(texts)),
        count_per_text(rows[_repeated_trigram_mask(rows, codes, len(vocabulary))]),
    ]
    return pa.StructArray.from_arrays(values, SIGNALS)


def _find_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Return the index into ``texts`` for each non-blank line that duplicates an earlier line of the same text."""
    split_texts = pc.split_pattern(texts, "\n")
    rows = pc.list_parent_indices(split_texts).to_numpy()
    lines = split_texts.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    return rows[pd.Index(rows * len(has_word) + codes).duplicated() & has_word[codes]]


def _repeated_trigram_mask(
    rows: np.ndarray, codes: np.ndarray, vocab_size: int
) -> np.ndarray:
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    trigram_ids = rows[starts] * vocab_size + codes[starts]
    for offset in (1, 2):
        trigram_ids = pd.factorize(trigram_ids * vocab_size + codes[starts + offset])[0]
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(rows), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
