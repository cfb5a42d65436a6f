"""Detect credentials and distinguish likely live secrets from examples by corpus frequency.

A tutorial key appears in the repositories of many unrelated owners, while a real key has a single
owner. Candidates are therefore hashed and counted by distinct repository and owner across the corpus.
Only hashes and positions are shuffled or stored, never the plaintext values.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.tables import (
    join_sparse_results,
    doc_key,
    materialize,
    sanitized_text,
)


class Detector(NamedTuple):
    """A regex, valid in both Python and RE2, whose last capture group is the candidate secret."""

    kind: str
    pattern: str
    min_length: int = 1


# Matches from these detectors are always reported.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Detector("access", r"(AKIA[A-Z0-9]{12,})"),
    Detector("hex", r"([0-9a-f]{32,})"),
)
# Matches from these detectors are reported only if classified as live: known token prefixes, private
# key blocks, passwords in URLs, authorization headers, and long random-looking strings.
EXTENDED_DETECTORS = (
    Detector(
        "vendor",
        r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,})",
    ),
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/][A-Za-z0-9+/=\s]{40,}[A-Za-z0-9+/=])",
    ),
    Detector("url", r"://[^\s:/@]+:([^\s/@]{8,})@"),
    Detector("bearer", r"Bearer +([A-Za-z0-9+/_.=-]{20,})"),
    Detector("random", r"([A-Za-z0-9+_]{32,}={0,2})"),
)
BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)

_PLACEHOLDER = re.compile(
    r"example|changeme|placeholder|redacted|dummy|your[_-]|x{5}|12345678", re.IGNORECASE
)
_MIN_BITS_PER_CHARACTER = 2.5
_CANDIDATE_SCHEMA = pa.schema(
    [
        ("doc_key", pa.binary()),
        ("owner", pa.string()),
        ("repository", pa.string()),
        ("start", pa.int32()),
        ("detector", pa.int32()),
        ("end", pa.int32()),
        ("match_start", pa.int32()),
        ("kind", pa.string()),
        ("secret_sha256", pa.string()),
        ("plausible", pa.bool_()),
    ]
)


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 5,
    example_repositories: int = 10,
) -> DataFrame:
    """Add ``secrets``, a possibly empty array of findings sorted by ``start`` and ``detector``.

    Each finding has ``kind``, the value's ``start`` and ``end`` (code points, end exclusive),
    ``match_start`` (the start of the full match, which may include a variable name), ``secret_sha256``,
    ``n_owners``, ``n_repositories`` and a ``verdict``:

    - ``example`` if it occurs across at least ``example_owners`` owners and ``example_repositories`` repositories;
    - otherwise ``placeholder`` if it has low entropy or matches a placeholder pattern;
    - otherwise ``live``.

    Null owners count as a single owner, and each owner's null repositories count as a single
    repository. Duplicate rows do not affect either count.
    """
    ownership_cols = [
        col(owner).cast("string").alias("owner"),
        col(repository).cast("string").alias("repository"),
    ]
    texts = docs.select(
        doc_key().alias("doc_key"), *ownership_cols, sanitized_text().alias("text")
    )
    candidates = materialize(
        texts.mapInArrow(_find_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)),
        "secret-candidates",
    )
    ownership_counts = materialize(
        count_owners_and_repositories(candidates), "secret-ownership"
    )

    is_example = (col("n_owners") >= example_owners) & (
        col("n_repositories") >= example_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(col("plausible"), "live")
        .otherwise("placeholder")
    )
    classified = candidates.join(ownership_counts, "secret_sha256").withColumn(
        "verdict", verdict
    )
    reported = classified.where(
        col("kind").isin(*BASE_KINDS) | (col("verdict") == "live")
    )
    finding = struct(
        "start",
        "detector",
        "end",
        "kind",
        "verdict",
        "secret_sha256",
        "n_owners",
        "n_repositories",
        "match_start",
    )
    findings = reported.groupBy("doc_key").agg(
        sort_array(collect_set(finding)).alias("secrets")
    )
    return join_sparse_results(docs, materialize(findings, "secrets")).withColumn(
        "secrets", coalesce("secrets", array())
    )


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per secret, aggregating in stages to avoid hot keys."""
    per_owner = candidates.select("secret_sha256", "owner", "repository").distinct()
    per_owner = per_owner.groupBy("secret_sha256", "owner").count()
    return per_owner.groupBy("secret_sha256").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def redacted_text(marker: str = "<SECRET>") -> Column:
    """Return the text with each span of live secrets replaced by ``marker``. Requires ``scan_secrets`` output."""
    live_secrets = F.filter("secrets", lambda secret: secret.verdict == "live")
    # With starts and ends sorted independently, unredacted text lies wherever a start exceeds the previous end.
    starts = concat(live_secrets.start, array(length("text")))
    ends = concat(array(lit(0)), sort_array(live_secrets.end))
    gaps = zip_with(
        ends,
        starts,
        lambda end, start: when(start >= end, substring("text", end + 1, start - end)),
    )
    return when(size(live_secrets) > 0, array_join(gaps, marker)).otherwise(col("text"))


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for detector_index, detector in enumerate(BASE_DETECTORS + EXTENDED_DETECTORS):
            # Prefilter with RE2 so that Python extracts positions only from the few matching texts.
            matching_rows = batch.filter(
                pc.match_substring_regex(batch["text"], detector.pattern)
            )
            candidates = [
                {**row, **candidate, "detector": detector_index}
                for row in matching_rows.to_pylist()
                for candidate in _run_detector(row["text"], detector)
            ]
            yield pa.RecordBatch.from_pylist(candidates, _CANDIDATE_SCHEMA)


def _run_detector(text: str, detector: Detector) -> Iterator[dict]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        value, (start, end) = match[match.lastindex], match.span(match.lastindex)
        if len(value) >= detector.min_length and (
            detector.kind != "random" or _looks_random(value)
        ):
            yield {
                "kind": detector.kind,
                "start": start,
                "end": end,
                "match_start": match.start(),
                "secret_sha256": hashlib.sha256(value.encode()).hexdigest(),
                "plausible": _entropy(value) >= _MIN_BITS_PER_CHARACTER
                and not _PLACEHOLDER.search(value),
            }


def _looks_random(value: str) -> bool:
    """Check for frequent switches between lowercase, uppercase and digits, which words and identifiers lack."""
    run_counts = [
        len(re.findall(pattern, value)) for pattern in ("[a-z]+", "[A-Z]+", "[0-9]+")
    ]
    return min(run_counts) > 0 and sum(run_counts) >= 0.45 * len(value)


def _entropy(value: str) -> float:
    return -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
