"""Detect credentials in text, estimate their strength, and redact them.

Three base patterns are always reported: an assignment to a well-known key (``assign``), a cloud
access key (``access``) and a long hex string (``hex``). Any other value found in a credential
context is segmented by ``guess_cost`` to distinguish real passwords, which are reported as ``weak``
or ``strong``, from placeholders and dictionary words, which are ignored.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame

from spokehouse.llm.guess_cost import (
    COMMON_PASSWORDS,
    PLACEHOLDER_WORDS,
    GuessEstimate,
    GuessModel,
)
from spokehouse.llm.tasks import map_values, broadcast_model, sanitize_text

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "weak", "strong")
REDACTION = "<SECRET>"

# Maps each base kind to (regex, minimum secret length). The last group captures the secret.
_BASE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

_KEY_PATTERN = (
    r"(?:pass(?:word|wd|wort|phrase|code)|(?<![a-z])(?:pass|pwd|pw|auth)|secret|token|credentials?"
    r"|(?:api|access|private|secret|auth)[_ -]?key|mot de passe|contraseña)"
)
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;:)]))"""
# Credential contexts: after a key, a command-line flag or "is", in a URL, or in an auth header.
_CONTEXT_PATTERNS = (
    rf"""{_KEY_PATTERN}["']?[ \t]*(?:=>|:=|[:=](?!=))[ \t]*{_VALUE_PATTERN}""",
    rf"--(?:[a-z]{{1,20}}-)?{_KEY_PATTERN} +(?!-){_VALUE_PATTERN}",
    rf"(?:pass(?:word|wort|phrase|code)|mot de passe|contraseña) (?:is|was|ist|est|es):? {_VALUE_PATTERN}",
    r"://[^\s/:@]*:([^\s/@]+)@",
    r"""authorization["']?: *["']?(?:bearer|basic|token) +([a-z0-9+/_.=~-]+)""",
)
# Any text with a detectable secret matches this. Arrow runs it much faster than the full patterns.
_PREFILTER_PATTERN = (
    r"(?i:pass|pw|secret|token|credential|key|auth|contraseña)|://|AKIA|[0-9a-f]{32}"
)

# Variables, template placeholders and function calls, which only reference a secret.
_NON_LITERAL_PATTERN = re.compile(
    r"\$[{(].*|\$[A-Z_]+|\{.*|%\(.*|%\w+%|<.*>|<\w*|\[.*\]|[A-Za-z_][\w.]*[(\[].*"
)
_SPAN_SCHEMA = (
    "struct<kind: string, start: long, end: long, log_guesses: double, shape: string, "
    "match_start: long>"
)


class Span(NamedTuple):
    """A detected secret's kind, offsets, log10 of the estimated guess count, and segment kinds.

    For base kinds, ``match_start`` is the offset of the full match, e.g. an assignment's key.
    """

    kind: str
    start: int
    end: int
    log_guesses: float | None = None
    shape: str | None = None
    match_start: int | None = None


class SecretScanner:
    """Detect secrets using regex patterns and guess-cost thresholds.

    Args:
        words: Dictionary words for the corpus's languages, in descending order of frequency.
        min_cost: Minimum log10 guess count for a value to be considered a secret.
        strong_cost: Minimum log10 guess count for a password to be ``strong`` rather than ``weak``.
    """

    def __init__(
        self,
        words: Iterable[str] = (),
        min_cost: float = 2.5,
        strong_cost: float = 10.0,
    ) -> None:
        self._model = GuessModel(words)
        self._least_cost = min_cost
        self._strong_cost = strong_cost
        self._contexts = [
            re.compile(pattern, re.IGNORECASE) for pattern in _CONTEXT_PATTERNS
        ]

    def scan(self, text: str) -> list[Span]:
        """Return all secrets sorted by start offset. On ties, base kinds come first, in order."""
        base_spans = [
            self._base_span(kind, match) for kind, match in _find_base_matches(text)
        ]
        base_ranges = {(span.start, span.end) for span in base_spans}
        candidate_ranges = {
            match.span(match.lastindex)
            for pattern in self._contexts
            for match in pattern.finditer(text)
        }
        context_spans = filter(
            None,
            (
                self._judge(text, *span)
                for span in sorted(candidate_ranges - base_ranges)
            ),
        )
        return sorted([*base_spans, *context_spans], key=lambda span: span.start)

    def _base_span(self, kind: str, match: re.Match) -> Span:
        span = Span(kind, *match.span(match.lastindex))
        if kind == "assign":
            span = _make_span(
                kind, span.start, span.end, self._model.guess(match[match.lastindex])
            )
        return span._replace(match_start=match.start())

    def _judge(self, text: str, start: int, end: int) -> Span | None:
        value = text[start:end]
        if len(value) < 4 or _NON_LITERAL_PATTERN.fullmatch(value):
            return None
        estimate = self._model.guess(value)
        if value.lower() not in COMMON_PASSWORDS:
            if estimate.cost < self._least_cost or _is_plain_language(value, estimate):
                return None
        return _make_span(
            "strong" if estimate.cost >= self._strong_cost else "weak",
            start,
            end,
            estimate,
        )


def scan_secrets(
    docs: DataFrame,
    scanner: SecretScanner | None = None,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, detected ``secrets`` and ``redacted`` text for each input row.

    ``secrets`` is an array of ``Span`` records with end-exclusive code point offsets. Spans of
    different kinds may overlap. An assignment begins at ``match_start`` and its value at ``start``.
    In ``redacted``, overlapping spans are merged into a single ``<SECRET>``. The column is null
    when no secrets are found, to avoid copying clean text.

    Text is never truncated, and null text is treated as empty. Duplicate rows and nulls in ``keep``
    columns are preserved. An output column replaces any ``keep`` column with the same name.
    """
    broadcast_scanner = broadcast_model(docs.sparkSession, scanner or SecretScanner())

    def scan_batch(texts: pa.Array) -> list:
        secrets = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row_idx in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ):
            text = texts[row_idx].as_py()
            if spans := broadcast_scanner.value.scan(text):
                secrets[row_idx], redacted[row_idx] = spans, _redact(text, spans)
        return [secrets, redacted]

    result_ddl = f"secrets array<{_SPAN_SCHEMA}>, redacted string"
    return map_values(
        docs, sanitize_text(text_col), keep, result_ddl, lambda: scan_batch
    )


def _find_base_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in _BASE_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.lastindex]) >= min_length:
                yield kind, match


def _make_span(kind: str, start: int, end: int, estimate: GuessEstimate) -> Span:
    shape = "+".join(dict.fromkeys(segment.kind for segment in estimate.segments))
    return Span(kind, start, end, estimate.cost, shape)


def _is_plain_language(value: str, estimate: GuessEstimate) -> bool:
    """Return whether a value is one dictionary word or a placeholder like ``your_key_here``."""
    parts = [(s.kind, value[s.start : s.end].lower()) for s in estimate.segments]
    parts = [(kind, part) for kind, part in parts if part.strip("_-. ")]
    is_one_word = len(parts) == 1 and parts[0][0] == "word" and parts[0][1].isalpha()
    return is_one_word or all(part in PLACEHOLDER_WORDS for _, part in parts)


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], REDACTION]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
