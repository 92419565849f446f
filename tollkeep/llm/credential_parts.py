"""Detect credential parts in a single text and link those that belong to the same credential."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
KINDS = ("assign", "access", "hex", IDENTIFIER, SECRET, ENDPOINT)

_COMPLEMENTARY_ROLES = {
    IDENTIFIER: (SECRET,),
    SECRET: (IDENTIFIER, ENDPOINT),
    ENDPOINT: (SECRET,),
}
_SECTION_HEADER = r"\[[^\]\n]+\][ \t\r]*\n"
# A scope ends at a blank line or before a configuration section header.
_SCOPE_END = re.compile(rf"\n[ \t\r]*(?=\n|{_SECTION_HEADER})")
_SECTION_START = re.compile(rf"[ \t\r]*{_SECTION_HEADER}")
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_SERVICE_SCHEMES = r"amqps?|ftp|ldaps?|mongodb|mongodb\+srv|mysql|postgres|postgresql|rediss?|sftp|smtp|sqlserver|ssh"
_SECRET_NAMES = r"(?:\b|_)pass|password|passwd|pwd|secret|token|_key"
_MIN_ENTROPY_BITS = 3.5


class CredentialPart(NamedTuple):
    """A text span ``[start, end)``, in code points, and its candidate role in a credential."""

    kind: str
    role: str
    start: int
    end: int
    match_start: int


class Finding(NamedTuple):
    """A reported credential part. Linked parts share a ``credential`` ID, which is ``None`` for unlinked parts.

    ``start`` is the offset of the value. ``match_start`` includes any matched prefix, such as an assignment's key.
    """

    kind: str
    start: int
    end: int
    credential: int | None
    match_start: int


class Detector(NamedTuple):
    """A regex detector. Its last group, or the whole match if it has no groups, is a part if it passes ``accepts``."""

    kind: str
    role: str
    pattern: str
    accepts: Callable[[str], bool] = bool

    def find(self, text: str) -> Iterator[CredentialPart]:
        """Yield a part for each leftmost non-overlapping match that passes ``accepts``."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if self.accepts(match[match.re.groups]):
                yield CredentialPart(
                    self.kind, self.role, *match.span(match.re.groups), match.start()
                )


def _has_high_entropy(value: str) -> bool:
    if not all(
        re.search(char_class, value) for char_class in ("[0-9]", "[A-Z]", "[a-z]")
    ):
        return False
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= _MIN_ENTROPY_BITS


STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 8,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", SECRET, r"[0-9a-f]{32,}"),
)
WEAK_SECRET_DETECTORS = (
    Detector(SECRET, SECRET, r"://[^\s:/@]*:([^\s/@]+)@"),
    Detector(
        SECRET,
        SECRET,
        rf"""(?i:{_SECRET_NAMES}){_ASSIGNMENT_PATTERN}([^\s"',;&]{{4,}})""",
    ),
    Detector(SECRET, SECRET, r"[A-Za-z0-9+/_-]{24,}={0,2}", _has_high_entropy),
)
WEAK_CONTEXT_DETECTORS = (
    Detector(IDENTIFIER, IDENTIFIER, r"://([^\s:/@]+):[^\s/@]+@"),
    Detector(IDENTIFIER, IDENTIFIER, r"\bASIA[A-Z0-9]{12,}"),
    Detector(
        IDENTIFIER,
        IDENTIFIER,
        rf"(?i:user|user_?name|login|uid|(?:account|app|client|key|user)_?id){_ASSIGNMENT_PATTERN}([\w.@+-]{{2,}})",
    ),
    Detector(ENDPOINT, ENDPOINT, r"://[^\s/@]+@([\w.-]+(?::[0-9]+)?)"),
    Detector(
        ENDPOINT,
        ENDPOINT,
        rf"(?i:{_SERVICE_SCHEMES})://(?![^\s/@]+@)([\w.-]+(?::[0-9]+)?)",
    ),
    Detector(
        ENDPOINT,
        ENDPOINT,
        r"(?i:https?://((?:api|auth|login|oauth|s3)[.-][\w.-]+(?::[0-9]+)?))",
    ),
    Detector(
        ENDPOINT,
        ENDPOINT,
        rf"(?i:host|hostname|server|endpoint){_ASSIGNMENT_PATTERN}(?:\w+://)?([\w.-]+(?::[0-9]+)?)",
    ),
    Detector(ENDPOINT, ENDPOINT, r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}:[0-9]{2,5}\b"),
)

# Text that does not match this pattern has no findings.
PREFILTER_PATTERN = "|".join(
    detector.pattern for detector in STRONG_DETECTORS + WEAK_SECRET_DETECTORS
)


def find_credentials(text: str, max_distance: int) -> list[Finding]:
    """Return all strong matches and any linked weak matches, sorted by start offset and then :data:`KINDS` order.

    Two parts are linked if one is a secret, the other is an identifier or an endpoint, and they share a scope.
    Unless that scope is a configuration section, they must be at most ``max_distance`` characters apart, excluding
    characters in other parts.
    """
    strong_parts = [
        part for detector in STRONG_DETECTORS for part in detector.find(text)
    ]
    parts = _extend_parts(strong_parts, WEAK_SECRET_DETECTORS, text)
    if any(part.role == SECRET for part in parts):
        parts = _extend_parts(parts, WEAK_CONTEXT_DETECTORS, text)
    if not parts:
        return []

    scope_bounds = [0, *(match.end() for match in _SCOPE_END.finditer(text)), len(text)]
    section_starts = {
        start for start in scope_bounds if _SECTION_START.match(text, start)
    }
    starts = {
        role: sorted(part.start for part in parts if part.role == role)
        for role in _COMPLEMENTARY_ROLES
    }
    ends = {
        role: sorted(part.end for part in parts if part.role == role)
        for role in _COMPLEMENTARY_ROLES
    }

    parts.sort(key=lambda part: (part.start, KINDS.index(part.kind)))
    findings, credential_id, linked_until = [], -1, -1
    for part, window in zip(parts, _proximity_windows(parts, len(text), max_distance)):
        scope_idx = bisect_right(scope_bounds, part.start)
        low, high = (
            (0, len(text)) if scope_bounds[scope_idx - 1] in section_starts else window
        )
        low, high = max(low, scope_bounds[scope_idx - 1] + 1), min(
            high, scope_bounds[scope_idx] - 1
        )
        if any(
            _any_between(ends[role], low, part.start)
            or _any_between(starts[role], part.end, high)
            for role in _COMPLEMENTARY_ROLES[part.role]
        ):
            credential_id += part.start > linked_until
            linked_until = max(linked_until, high)
            findings.append(
                Finding(
                    part.kind, part.start, part.end, credential_id, part.match_start
                )
            )
        elif part.kind not in _COMPLEMENTARY_ROLES:
            findings.append(
                Finding(part.kind, part.start, part.end, None, part.match_start)
            )
    return findings


def redact_findings(text: str, findings: Iterable[Finding], mask: str) -> str:
    """Replace each group of overlapping findings with ``mask``. Findings must be sorted by start offset."""
    segments, position = [], 0
    for finding in findings:
        if finding.start >= position:
            segments += [text[position : finding.start], mask]
        position = max(position, finding.end)
    return "".join([*segments, text[position:]])


def _extend_parts(
    parts: Sequence[CredentialPart], detectors: Iterable[Detector], text: str
) -> list[CredentialPart]:
    """Return ``parts`` plus any matches from ``detectors`` that do not overlap a previously found part."""
    covered = bytearray(len(text))
    result = list(parts)
    for part in parts:
        covered[part.start : part.end] = b"\1" * (part.end - part.start)
    for part in (part for detector in detectors for part in detector.find(text)):
        if covered.find(1, part.start, part.end) < 0:
            covered[part.start : part.end] = b"\1" * (part.end - part.start)
            result.append(part)
    return result


def _proximity_windows(
    parts: Sequence[CredentialPart], length: int, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Return the first and last offset within ``max_distance`` of each part, not counting characters in any part."""
    uncovered = np.ones(length + 1, bool)
    for part in parts:
        uncovered[part.start + 1 : part.end + 1] = False
    distances = np.cumsum(uncovered)
    centers = distances[[part.start for part in parts]]
    starts = np.searchsorted(distances, centers - max_distance)
    ends = np.searchsorted(distances, centers + max_distance, side="right")
    return zip(starts.tolist(), (ends - 1).tolist())


def _any_between(positions: Sequence[int], low: int, high: int) -> bool:
    return bisect_left(positions, low) < bisect_right(positions, high)
