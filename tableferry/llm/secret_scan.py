"""Detects credentials and distinguishes leaks from examples by how widely they occur.

An example key from documentation appears in the repositories of many owners, while a leaked key
belongs to one or a few. Each candidate is therefore hashed, and distinct repositories and owners are
counted per hash across the corpus. Only hashes and offsets leave the task that read the text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tableferry.frames import broadcast_if_small, column
from tableferry.llm.tasks import document_id, map_texts, settle, document_text
from tableferry.storage import generate_unique_id

EXAMPLE, LIVE, WEAK = "example", "live", "weak"

MIN_BITS_PER_CHARACTER = 3.0

# Common placeholders for real credentials.
_PLACEHOLDER = re.compile(
    "example|sample|dummy|placeholder|changeme|your[_-]|xxxx", re.IGNORECASE
)


@dataclass(frozen=True)
class Detector:
    """A regex, valid in both Python and RE2, whose ``group`` captures a candidate secret.

    Matches are leftmost and non-overlapping. Candidates that are too short or fail any pattern in
    ``must_hold`` are dropped. Candidates from a ``certain`` detector are always reported. Others
    are reported only if classified as live and not already fully covered by earlier detectors.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    certain: bool = False
    must_hold: Sequence[str] = ()

    def matches(self, text: str) -> Iterator[re.Match[str]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[self.group]
            if len(value) >= self.min_length and all(
                re.search(x, value) for x in self.must_hold
            ):
                yield match


DETECTORS = (
    Detector(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        certain=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}", certain=True),
    Detector("hex", r"[0-9a-f]{32,}", certain=True),
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/=\s]{40,}?)\s*-----END",
        group=1,
    ),
    # Token prefixes used by well-known services.
    Detector(
        "vendor",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|AIza)[\w-]{20,}",
    ),
    Detector("web_token", r"\beyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,}"),
    Detector("url_password", r"://[^\s/:@]+:([^\s/@]{8,})@", group=1),
    Detector(
        "random", r"[A-Za-z0-9+_]{24,}={0,2}", must_hold=("[a-z]", "[A-Z]", r"\d\D+\d")
    ),
)

_CANDIDATE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "owner": pa.string(),
        "repository": pa.string(),
        "start": pa.int64(),
        "detector": pa.int32(),
        "end": pa.int64(),
        "byte_start": pa.int32(),
        "byte_end": pa.int32(),
        "match_start": pa.int64(),
        "kind": pa.string(),
        "certain": pa.bool_(),
        "secret_hash": pa.string(),
        "looks_random": pa.bool_(),
    }
)


def find_secrets(
    documents: DataFrame,
    *,
    owner: str,
    repository: str,
    example_owners: int = 5,
    example_repositories: int = 10,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Scan each full ``text`` and return one row per secret, with a ``verdict``.

    A secret is an ``example`` if it occurs across at least ``example_owners`` owners and
    ``example_repositories`` repositories. Otherwise it is ``live`` if it has high entropy and is
    not a placeholder, or else ``weak``. ``start`` and ``end`` are code point offsets, and
    ``byte_start`` and ``byte_end`` are UTF-8 byte offsets, with exclusive ends. They span only the
    secret, while ``match_start`` is the code point offset of the detector's full match, such as the
    keyword of an assignment. ``owner`` and ``repository`` are column names; repository names are
    scoped to their owner.

    A null owner or repository counts as a distinct value. Null and empty texts have no findings.
    Findings are keyed by a nullable ``doc_id`` and a ``text_hash``, so duplicate rows are reported
    and counted once. Other columns are ignored, and empty input gives empty output.
    """
    texts = documents.select(
        document_id(),
        document_text(),
        column(owner).cast("string").alias("owner"),
        column(repository).cast("string").alias("repository"),
    ).withColumn("text_hash", F.xxhash64("text"))
    schema = from_arrow_schema(_CANDIDATE_SCHEMA)
    candidates = settle(
        map_texts(texts, lambda batch: _find_candidates(batch, detectors), schema)
    )
    ownership_counts = (
        candidates.groupBy("secret_hash", "owner")
        .agg(F.count_distinct(F.struct("repository")).alias("repositories"))
        .groupBy("secret_hash")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    is_example = (F.col("owners") >= example_owners) & (
        F.col("repositories") >= example_repositories
    )
    verdict = (
        F.when(is_example, EXAMPLE).when(F.col("looks_random"), LIVE).otherwise(WEAK)
    )
    return settle(
        candidates.drop("owner", "repository")
        .distinct()
        .join(ownership_counts, "secret_hash")
        .withColumn("verdict", verdict)
        .where(F.col("certain") | (F.col("verdict") == LIVE))
        .drop("looks_random")
    )


def attach_findings(
    documents: DataFrame, findings: DataFrame, output_col: str = "findings"
) -> DataFrame:
    """Add or overwrite ``output_col`` with each row's findings, sorted by start and detector."""
    left_key, right_key, findings_col = (f"_{generate_unique_id()}" for _ in range(3))
    detail_cols = "byte_start", "byte_end", "kind", "certain", "verdict", "match_start"
    finding = F.struct("start", "detector", "end", *detail_cols)
    grouped = findings.groupBy(F.struct("doc_id", "text_hash").alias(right_key))
    grouped = grouped.agg(F.sort_array(F.collect_list(finding)).alias(findings_col))
    text_hash = F.xxhash64(document_text()).alias("text_hash")
    return (
        documents.withColumn(left_key, F.struct(document_id(), text_hash))
        .join(
            broadcast_if_small(grouped, findings.count()),
            F.col(left_key) == F.col(right_key),
            "left",
        )
        .withColumn(output_col, F.coalesce(findings_col, F.array()))
        .drop(left_key, right_key, findings_col)
    )


def mask_secrets(
    documents: DataFrame, findings: DataFrame, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace all findings except examples with ``mask``. Overlapping findings share one mask.

    All rows and columns are preserved. Texts with nothing to mask, including nulls, are unchanged.
    """
    findings_col = f"_{generate_unique_id()}"
    annotated = attach_findings(
        documents, findings.where(F.col("verdict") != EXAMPLE), findings_col
    )
    masked_text = F.array_join(_extract_unmasked_segments(F.col(findings_col)), mask)
    text = F.when(F.size(findings_col) > 0, masked_text).otherwise(F.col("text"))
    return annotated.withColumn("text", text).drop(findings_col)


def _extract_unmasked_segments(findings: Column) -> Column:
    """Return the text segments before, between and after findings, with null where two overlap.

    With starts and ends sorted independently, no finding covers the gap between an end and the next
    start. Slicing by byte offset, unlike by code point, does not scan from the start of the text,
    so the cost stays linear regardless of the number of findings.
    """

    def extract_segments(text_bytes: Column) -> Column:
        def slice_gap(prev_end: Column, next_start: Column) -> Column:
            return F.when(
                next_start >= prev_end,
                F.substring(text_bytes, prev_end + 1, next_start - prev_end).cast(
                    "string"
                ),
            )

        ends = F.array_prepend(F.sort_array(findings.byte_end), 0)
        return F.zip_with(
            ends, F.array_append(findings.byte_start, F.length(text_bytes)), slice_gap
        )

    # Bind the bytes to a lambda argument so they are copied once rather than once per finding.
    return F.transform(F.array(document_text().cast("binary")), extract_segments)[0]


def _is_likely_secret(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= MIN_BITS_PER_CHARACTER and not _PLACEHOLDER.search(value)


def _byte_offsets(text: str) -> np.ndarray:
    """Return the UTF-8 byte offset of each code point, followed by the total byte length."""
    text_bytes = np.frombuffer(text.encode(), np.uint8)
    return np.append(np.flatnonzero(text_bytes & 0xC0 != 0x80), len(text_bytes))


def _find_candidates(
    batch: pa.RecordBatch, detectors: Sequence[Detector]
) -> pa.RecordBatch:
    """Prefilter texts with RE2 for speed, then locate candidate secrets in those that match."""
    match_mask = np.array(
        [
            pc.match_substring_regex(batch["text"], detector.pattern)
            for detector in detectors
        ]
    )
    row_indices = np.flatnonzero(match_mask.any(axis=0))
    candidates = []
    for row_index, row in zip(row_indices, batch.take(row_indices).to_pylist()):
        text = row.pop("text")
        covered = np.zeros(len(text), bool)
        byte_offsets = _byte_offsets(text)
        for detector_index in np.flatnonzero(match_mask[:, row_index]):
            detector = detectors[detector_index]
            for match in detector.matches(text):
                start, end = match.span(detector.group)
                if detector.certain or not covered[start:end].all():
                    covered[start:end] = True
                    candidate = {
                        "start": start,
                        "detector": detector_index,
                        "end": end,
                        "byte_start": byte_offsets[start],
                        "byte_end": byte_offsets[end],
                        "match_start": match.start(),
                        "kind": detector.kind,
                        "certain": detector.certain,
                        "secret_hash": hashlib.sha256(
                            text[start:end].encode()
                        ).hexdigest(),
                        "looks_random": _is_likely_secret(text[start:end]),
                    }
                    candidates.append(row | candidate)
    return pa.RecordBatch.from_pylist(candidates, _CANDIDATE_SCHEMA)
