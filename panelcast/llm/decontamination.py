"""Detect benchmark contamination in documents, tolerating word substitutions.

A spaced seed is a hash of the words at a mask's 1 positions; words at its 0 positions are ignored.
Documents and benchmark items are joined on their seeds, and each candidate match is verified by
comparing the surrounding words. Masks are validated to guarantee that no overlap is missed. An item
shorter than every mask has a single seed, the hash of all its words. Only built-in Spark functions
are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    repeat,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from panelcast.llm.bloom import flag_bloom_matches
from panelcast.llm.tables import (
    join_sparse_results,
    doc_key,
    materialize,
    sanitized_text,
)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Texts overlap if at most ``substitutions`` of ``window`` consecutive words differ.

    Positions beyond either end of a text count as mismatches. An item shorter than the required
    number of matching words must match in full, with no minimum length.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1011000111")

    def __post_init__(self) -> None:
        if not self.masks or any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError("Masks are made of 0 and 1, and begin and end with 1.")
        mask_placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(mismatches) for positions in mask_placements
            ):
                raise ValueError(
                    f"The masks miss overlaps that differ at words {mismatches}."
                )

    @property
    def shortest_mask(self) -> int:
        """The length of the shortest mask, in words."""
        return min(map(len, self.masks))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``contaminated``, the overlapping ``item_ids``, ``n_windows`` and ``most_equal_words``.

    ``n_windows`` counts the distinct start positions of overlapping windows in the document. An item
    with a null ``item_id`` still flags the document, but is omitted from ``item_ids``.
    ``most_equal_words`` is the number of matching words in the best window. Callers can use it to
    retain documents that only match items short enough to occur by chance.
    """
    overlaps_by_doc = find_overlaps(docs, benchmark, rule).groupBy("doc_key")
    overlaps_by_doc = overlaps_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        size(collect_set("doc_word")).cast("long").alias("n_windows"),
        F.max("n_equal").alias("most_equal_words"),
    )
    result_columns = {
        "contaminated": col("n_windows").isNotNull(),
        "item_ids": coalesce("item_ids", array()),
        **{name: zeroifnull(name) for name in ("n_windows", "most_equal_words")},
    }
    return join_sparse_results(
        docs, materialize(overlaps_by_doc, "overlaps")
    ).withColumns(result_columns)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping window of a document and a benchmark item (``item_id``, ``text``).

    ``doc_word`` and ``item_word`` are the window's zero-based start offsets, and ``n_equal`` counts its
    matching words. Text is tokenized into lowercase runs of letters, marks and digits, so matching
    ignores case and punctuation.
    """
    windows = materialize(_build_benchmark_windows(benchmark, rule), "benchmark-seeds")
    candidates = _find_candidate_seeds(docs, windows, rule).join(windows, "seed")
    doc_window = F.slice("context", rule.window - col("shift"), rule.window)
    n_equal = size(
        F.filter(
            zip_with(doc_window, "words", lambda x, y: x == y),
            lambda is_match: is_match,
        )
    )
    overlaps = candidates.select(
        "doc_key",
        "doc_id",
        (col("position") - col("shift")).alias("doc_word"),
        "item_id",
        "item_word",
        n_equal.alias("n_equal"),
        least(size("words"), lit(rule.window - rule.substitutions)).alias("required"),
    )
    return (
        overlaps.filter(col("n_equal") >= col("required")).drop("required").distinct()
    )


def _word_hashes() -> Column:
    words = regexp_extract_all(lower(sanitized_text()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return transform(words, lambda word: xxhash64(word)).alias("words")


def _extract_seeds(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Return a row with ``position`` and ``seed`` for each mask at every offset where it fits in ``words``."""
    position = col("position")
    n_words = size("words")
    seeds = [
        when(
            position + len(mask) <= n_words,
            xxhash64(lit(mask), *_select_masked_words(position, mask)),
        )
        for mask in masks
    ]
    exploded = texts.withColumn("position", explode(sequence(lit(0), n_words)))
    return exploded.withColumn("seed", explode(array(*seeds))).filter(
        col("seed").isNotNull()
    )


def _select_masked_words(position: Column, mask: str) -> list[Column]:
    return [get("words", position + offset) for offset in _mask_offsets(mask)]


def _build_benchmark_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per item, sliding window and seed; ``shift`` is the seed's offset in the window."""
    items = (
        benchmark.select("item_id", _word_hashes()).distinct().filter(size("words") > 0)
    )
    starts = sequence(lit(0), greatest(size("words") - rule.window, lit(0)))
    windows = items.withColumn("item_word", explode(starts))
    windows = windows.withColumn(
        "words", F.slice("words", col("item_word") + 1, rule.window)
    )
    # Hashing an array is equivalent to hashing its elements in order, so this equals the seed of an all-ones mask.
    exact_seed_columns = {
        "position": lit(0),
        "seed": xxhash64(repeat(lit("1"), size("words")), "words"),
    }
    short_items = windows.filter(size("words") < rule.shortest_mask).withColumns(
        exact_seed_columns
    )
    return (
        _extract_seeds(windows, rule.masks)
        .unionByName(short_items)
        .withColumnRenamed("position", "shift")
    )


def _find_candidate_seeds(
    docs: DataFrame, windows: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return document seeds that pass a Bloom filter of the benchmark seeds, with their context words.

    The filter is applied during the scan to avoid shuffling the texts and most of the seeds.
    """
    short_lengths = (
        windows.select(size("words").alias("length"))
        .filter(col("length") < rule.shortest_mask)
        .distinct()
    )
    masks = [*rule.masks, *sorted("1" * row.length for row in short_lengths.collect())]
    seeds = _extract_seeds(
        docs.select(doc_key().alias("doc_key"), "doc_id", _word_hashes()), masks
    )
    context_words = [
        get("words", col("position") + offset)
        for offset in range(1 - rule.window, rule.window)
    ]
    candidates = flag_bloom_matches(seeds, windows, "seed").filter("likely")
    return candidates.select(
        "doc_key", "doc_id", "position", "seed", array(*context_words).alias("context")
    )
