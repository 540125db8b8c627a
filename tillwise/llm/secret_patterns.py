"""Regex patterns for rule-based secret detection and for selecting candidates for the CNN."""

from __future__ import annotations

import re
from collections.abc import Iterator

from tillwise.llm.char_cnn import AFTER_CHARS, BEFORE_CHARS, Candidate

# Maps each kind to its pattern, whose last group captures the secret, and a minimum secret length.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Values that follow a credential keyword or appear in the password field of a URL.
_KEYWORD_PATTERNS = (
    r"""(?i:pass|pwd|secret|token|key|auth|credential)\w{0,12}["']? *(?:=>|:=|[:=]) *["']?"""
    r"""([!#-&(-+\--:<-~]{6,})""",
    r"(?i:bearer|password is|passphrase is) +([!#-&(-+\--:<-~]{6,})",
    r"://[^\s:/@]+:([^\s/@]{4,})@",
)
# A long token is a candidate in any context, unless it is a plain word under 20 characters.
_TOKEN_PATTERN = r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9+/_-]={0,2}"
_NON_WORD_PATTERN = r"[0-9]|[a-z][A-Z]|[A-Za-z+/_.=-]{20}"

# Texts that do not match this pattern have no rule matches or candidates and can be skipped.
PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in RULES.values()), *_KEYWORD_PATTERNS, _NON_WORD_PATTERN]
)


def find_rule_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    """Yield ``(kind, match)`` for each rule's leftmost, non-overlapping matches.

    Secrets shorter than the rule's minimum length are skipped.
    """
    for kind, (pattern, min_length) in RULES.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield kind, match


def find_rule_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for the secret in each match from ``find_rule_matches``."""
    return ((kind, *match.span(1)) for kind, match in find_rule_matches(text))


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the sorted ``(start, end)`` offsets of all candidate secrets."""
    spans = {
        match.span(1)
        for pattern in _KEYWORD_PATTERNS
        for match in re.finditer(pattern, text, re.ASCII)
    }
    tokens = re.finditer(_TOKEN_PATTERN, text)
    return sorted(
        spans
        | {token.span() for token in tokens if re.search(_NON_WORD_PATTERN, token[0])}
    )


def is_detectable(finding: Candidate) -> bool:
    """Return whether a candidate or rule span fully covers the finding's value in its context."""
    text = "".join(finding)
    offset = len(finding.before)
    spans = [*find_candidate_spans(text), *(span[1:] for span in find_rule_spans(text))]
    return any(
        start <= offset and offset + len(finding.value) <= end for start, end in spans
    )


def extract_candidate(text: str, start: int, end: int) -> Candidate:
    """Extract a span of text together with the CNN's context window on either side."""
    before = text[max(start - BEFORE_CHARS, 0) : start]
    return Candidate(before, text[start:end], text[end : end + AFTER_CHARS])
