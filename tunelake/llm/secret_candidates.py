"""Find candidate secrets in text: regex rule matches, values after credential keywords, and non-word tokens."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARS = 32

# Maps each rule to (pattern, minimum secret length). The pattern's last group captures the secret.
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
# Kind assigned to candidates that match no rule. Only a model can classify these as secrets.
LEARNED_KIND = "learned"
SECRET_KINDS = [*RULES, LEARNED_KIND]

_TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9+/_-](?:={1,2}(?![A-Za-z0-9\"']))?"
_NON_WORD_HINT = r"[0-9]|[a-z][A-Z]"
_KEYWORD = (
    r"""(?i:(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth(?:orization)?|credentials?)["']?[ \t]*(?::=|=>|[:=])"""
    r"""|bearer[ \t]|authorization["']?:[ \t]*["']?(?:basic|token)[ \t])[ \t]*"""
)
_QUOTED_VALUE = re.compile(r"""(["'`])((?:\\.|\1\1|(?!\1)[^\\\n])*+)\1""")
_BARE_VALUE = re.compile(r"\S*", re.ASCII)
# Stripped from the end of unquoted values, where these characters belong to the surrounding text.
_TRAILING_PUNCTUATION = ".,;\"'"
# Matches every text that contains a candidate. Arrow filters out the rest much faster than ``re`` could.
_PREFILTER_PATTERN = rf"{_NON_WORD_HINT}|AKIA|[a-f]{{16}}|{_KEYWORD}"


class Candidate(NamedTuple):
    """A possible secret spanning code points ``start`` to ``end`` of the text at index ``row``, with its context.

    ``match_start`` is the start of the full match: the keyword position for kind ``assign``, otherwise ``start``.
    """

    row: int
    kind: str
    start: int
    end: int
    match_start: int
    before: str
    value: str
    after: str


def find_candidates(texts: pa.Array) -> Iterator[Candidate]:
    """Yield all candidates in ``texts``, ordered by row, start offset and position in ``SECRET_KINDS``.

    Each rule yields its leftmost non-overlapping matches, excluding those below its minimum length. The full value
    after a credential keyword is also a candidate, regardless of length or characters. It extends to the closing
    quote, or to the next whitespace if unquoted. Tokens of 12 or more characters are candidates if they contain a
    digit or a lowercase letter followed by an uppercase one. Values and tokens contained in a rule match are skipped.
    """
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        for start, kind_index, end, match_start in _find_candidate_spans(text):
            before = text[max(start - CONTEXT_CHARS, 0) : start]
            after = text[end : end + CONTEXT_CHARS]
            yield Candidate(
                row,
                SECRET_KINDS[kind_index],
                start,
                end,
                match_start,
                before,
                text[start:end],
                after,
            )


def ends_with_keyword(text: str) -> bool:
    """Return whether ``text`` ends with a credential keyword."""
    return re.search(rf"""{_KEYWORD}["'`]?\Z""", text, re.ASCII) is not None


def _find_keyword_value_spans(text: str) -> Iterator[tuple[int, int]]:
    bare_value_end = 0
    for keyword in re.finditer(_KEYWORD, text, re.ASCII):
        if quoted_match := _QUOTED_VALUE.match(text, keyword.end()):
            yield quoted_match.span(2)
        elif keyword.end() >= bare_value_end:
            start, bare_value_end = _BARE_VALUE.match(text, keyword.end()).span()
            yield start, start + len(
                text[start:bare_value_end].rstrip(_TRAILING_PUNCTUATION)
            )


def _find_candidate_spans(text: str) -> list[tuple[int, int, int, int]]:
    rule_spans = sorted(
        (match.start(match.lastindex), kind_index, match.end(), match.start())
        for kind_index, (pattern, min_length) in enumerate(RULES.values())
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    )
    running_max_end = [0, *accumulate((end for _, _, end, _ in rule_spans), max)]
    token_spans = (
        token.span()
        for token in re.finditer(_TOKEN, text)
        if re.search(_NON_WORD_HINT, token[0])
    )
    learned_spans = [
        (start, len(RULES), end, start)
        for start, end in {*token_spans, *_find_keyword_value_spans(text)}
        if max(start, running_max_end[bisect_left(rule_spans, (start + 1,))]) < end
    ]
    return sorted(rule_spans + learned_spans)
