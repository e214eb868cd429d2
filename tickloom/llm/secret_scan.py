"""Detect credentials in text by pattern matching and by estimating the strength of values in credential contexts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tickloom.llm.arrays import apply_in_chunks
from tickloom.llm.guess_cost import BRUTE_FORCE, find_min_cost_segmentation
from tickloom.llm.steps import sanitize_text

PATTERN_KINDS = ("assign", "access", "hex")
"""Pattern-based findings: a credential assignment, a cloud access key id, and a long hexadecimal string."""
STRENGTH_KINDS = ("weak", "strong")
"""A candidate secret is weak if it takes fewer than ``10 ** STRONG_COST_THRESHOLD`` guesses, and strong otherwise."""
STRONG_COST_THRESHOLD = 10.0

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_HEXADECIMAL = re.compile("[0-9a-f]{24,}")
_MIN_VALUE_LENGTH = 6

# Contexts where credentials appear: after a keyword, on a command line, in a header and in a URL.
_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "passphrase",
    "passcode",
    "pwd",
    "secret",
    "token",
    "credential",
    "apikey",
    "api_key",
)
_CONTEXT = re.compile(
    rf"""
    (?: (?:{"|".join(_SECRET_KEYWORDS)}) (?:[_-]?key)? ["']? (?: [\x20\t]*+ (?:=>|:=|[:=]) [\x20\t]*+ | (?P<prose>\x20is:?\x20) )
      | --password\x20
      | authorization:\x20bearer\x20 )
    (?: "(?P<double>[^"\n]+)" | '(?P<single>[^'\n]+)' | ["']? (?P<bare>[^\s"',;]*[^\s"',;.:)]) )
    | ://[^\s/:@]*: (?P<url>[^\s/@]+) @
    """,
    re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_PREFILTER_KEYWORDS = (*_SECRET_KEYWORDS, "bearer ", "://")
# Templates, variable references, function calls and masked values appear in credential contexts but aren't secrets.
_PLACEHOLDER = re.compile(
    r"<[^>]*>|\$[{(].*|\{\{.*|\$[A-Z_]+|%\w+%|[\w.]+[(\[].*|[x*#._-]+|X+"
)

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "guess_cost": pa.float64(),
    }
)


class Finding(NamedTuple):
    """A span in code points, end exclusive. ``guess_cost`` is log10 of the guess count for a weak or strong value."""

    kind: str
    start: int
    end: int
    guess_cost: float | None = None


def find_secrets(text: Column | str = "text") -> Column:
    """Return all findings in the full text, sorted by ``start`` and then by kind. Different kinds may overlap.

    A null or empty text has no findings. Rows are scanned independently, so duplicates, extra columns and
    empty input need no special handling.
    """

    @arrow_udf(
        "array<struct<kind: string, start: long, end: long, guess_cost: double>>"
    )
    def scan(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(
            lambda chunk: pa.array(
                list(map(scan_text, chunk.to_pylist())), pa.list_(_FINDING_TYPE)
            ),
            texts,
        )

    return scan.asNondeterministic()(sanitize_text(text))


def scan_text(text: str) -> list[Finding]:
    """Scan a single string for secrets. See :func:`find_secrets`."""
    findings = [
        Finding("access", *match.span()) for match in _ACCESS_KEY.finditer(text)
    ]
    findings += [Finding("hex", *match.span()) for match in _HEXADECIMAL.finditer(text)]
    lowercase_text = text.lower()
    if any(keyword in lowercase_text for keyword in _PREFILTER_KEYWORDS):
        assignments = _ASSIGNMENT.finditer(text)
        findings += [
            Finding("assign", *match.span())
            for match in assignments
            if len(match[2]) >= _MIN_VALUE_LENGTH
        ]
        findings += _score_candidate_secrets(text)
    return sorted(
        findings,
        key=lambda finding: (
            finding.start,
            (PATTERN_KINDS + STRENGTH_KINDS).index(finding.kind),
        ),
    )


def _score_candidate_secrets(text: str) -> Iterator[Finding]:
    for match in _CONTEXT.finditer(text):
        value = match[match.lastgroup]
        if len(value) < _MIN_VALUE_LENGTH or _PLACEHOLDER.fullmatch(value):
            continue
        cost, segments = find_min_cost_segmentation(value)
        # In prose ("The password is required"), report an unquoted word only if password patterns fully cover it.
        is_unrecognized_word = value.isalpha() and any(
            segment.pattern == BRUTE_FORCE for segment in segments
        )
        if not (match["prose"] and match["bare"] and is_unrecognized_word):
            yield Finding(
                "weak" if cost < STRONG_COST_THRESHOLD else "strong",
                *match.span(match.lastgroup),
                cost,
            )
