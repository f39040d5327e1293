"""Regex rules whose matches always count as secrets, and extraction of candidate secrets for the classifier."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from refinery.llm.char_cnn import Finding

RULE_KINDS = ("assign", "access", "hex")
CONTEXT_CHARACTERS = 24
# Every rule match and every candidate contains this pattern, so texts without it can be skipped.
PREFILTER_PATTERN = r"[0-9+/_=:]|[a-z][A-Z]|AKIA|[a-f]{24}"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_][A-Za-z0-9+/_.-]{6,}[A-Za-z0-9+/_]={0,2}")
_PREFILTER = re.compile(PREFILTER_PATTERN)


class Span(NamedTuple):
    """A text span in code point offsets (``end`` exclusive), with the probability that it is a secret."""

    kind: str
    start: int
    end: int
    probability: float = 1.0


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each rule, sorted by start offset, then in ``RULE_KINDS`` order.

    ``assign`` matches a password, secret, token or API key assignment with a value of at least six characters, from
    the name to the end of the value. ``access`` matches an AWS access key ID of at least 20 characters, and ``hex``
    a lowercase hex string of at least 24.
    """
    assignments = (
        match
        for match in _ASSIGN.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH
    )
    matches_by_kind = zip(
        RULE_KINDS,
        (assignments, _ACCESS.finditer(text), _HEX.finditer(text)),
        strict=True,
    )
    spans = (
        Span(kind, *match.span())
        for kind, matches in matches_by_kind
        for match in matches
    )
    return sorted(spans, key=lambda span: span.start)


def find_candidates(
    text: str, rule_spans: list[Span]
) -> Iterator[tuple[int, int, Finding, int]]:
    """Yield ``(start, end, finding, num_covered)`` for each token of at least eight characters that isn't a plain word.

    ``num_covered`` is the number of the token's characters that fall within ``rule_spans``.
    """
    coverage_mask = bytearray(len(text))
    for span in rule_spans:
        coverage_mask[span.start : span.end] = b"\x01" * (span.end - span.start)
    for match in _TOKEN.finditer(text):
        if _PREFILTER.search(match[0]):
            start, end = match.span()
            finding = (
                text[max(start - CONTEXT_CHARACTERS, 0) : start],
                match[0],
                text[end : end + CONTEXT_CHARACTERS],
            )
            yield start, end, finding, coverage_mask.count(1, start, end)
