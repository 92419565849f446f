"""Detect and redact credentials whose parts may span several lines.

Secret assignments, access key ids and long hexadecimal strings are strong matches and are always reported. User names,
hosts, short passwords and random-looking strings are weak matches, reported only when an interval join within a
paragraph or configuration section finds a complementary part. Scopes never span documents, so the join runs inside
the task that reads the text and needs no shuffle.

Texts are scanned without truncation. A null or empty text has no findings. Rows are processed independently,
regardless of id or duplicates. Empty input produces empty output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollkeep.llm.credential_parts import (
    PREFILTER_PATTERN,
    Finding,
    find_credentials,
    redact_findings,
)
from tollkeep.llm.frames import temp_column_name, sanitized_text
from tollkeep.llm.tasks import make_arrow_udf

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "credential": pa.int32(),
        "match_start": pa.int64(),
    }
)


def scan_secrets(docs: DataFrame, max_gap: int = 200) -> DataFrame:
    """Add or replace ``findings``, an array of structs with ``kind``, ``start``, ``end`` and ``credential``.

    Offsets are in code points, and the end is exclusive. Findings are sorted by start, then by kind. Parts are linked
    across a whole configuration section, from its header to the next header or blank line. In a paragraph they are
    linked if at most ``max_gap`` characters apart, excluding other parts. Linked parts share a ``credential`` id.
    Each finding also has a ``match_start``, which includes the value's prefix, such as the name in an assignment.
    """

    def scan(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        for row_index, _, row_findings in _scan_texts(texts, max_gap):
            findings[row_index] = row_findings
        return pa.array(findings, pa.list_(_FINDING_TYPE))

    return_type = "array<struct<kind: string, start: long, end: long, credential: int, match_start: long>>"
    return docs.withColumn(
        "findings",
        make_arrow_udf(docs.sparkSession, scan, return_type)(sanitized_text()),
    )


def redact_secrets(
    docs: DataFrame,
    max_gap: int = 200,
    mask: str = "[REDACTED]",
    length: str | None = None,
) -> DataFrame:
    """Replace all findings in ``text`` with ``mask``, and update the character count column ``length``, if given.

    Rows without findings, including those with a null text, are unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for row_index, text, findings in _scan_texts(texts, max_gap):
            redacted_texts[row_index] = redact_findings(text, findings, mask)
        return pa.array(redacted_texts, pa.string())

    temp_col = temp_column_name()
    redacted_df = docs.withColumn(
        temp_col, make_arrow_udf(docs.sparkSession, redact, "string")(sanitized_text())
    )
    if length:
        redacted_df = redacted_df.withColumn(
            length,
            F.coalesce(F.length(temp_col).cast(docs.schema[length].dataType), length),
        )
    return redacted_df.withColumn("text", F.coalesce(temp_col, "text")).drop(temp_col)


def _scan_texts(
    texts: pa.Array, max_gap: int
) -> Iterator[tuple[int, str, list[Finding]]]:
    """Yield ``(row_index, text, findings)`` for each text with findings. A linear-time prefilter skips most texts."""
    for row_index in np.flatnonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).tolist():
        text = texts[row_index].as_py()
        if findings := find_credentials(text, max_gap):
            yield row_index, text, findings
