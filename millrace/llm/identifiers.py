"""Detect PII with a verifiable format, and other candidate identifiers, in a single text."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
CANDIDATE_KIND = "identifier"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_REVERSED_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

# A token consists of alphanumeric runs, optionally joined by single punctuation marks. It is a candidate if it is long
# enough and contains a digit, an @, or names joined by a dot or underscore. Shorter tokens that contain digits are
# merged when separated by single spaces.
_TOKEN = re.compile(r"[+@]?\w++(?:[-./@:]\w++)*+")
_IDENTIFIER_HINT = re.compile(r"[0-9@]|[^\W_]{2}[._][^\W_]|[^\W_][._][^\W_]{2}")
_DIGIT = re.compile(r"[0-9]")
_MIN_CANDIDATE_CHARS = 6

_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS = 64


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_validated_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by start then ``PII_KINDS``."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def find_candidate_spans(
    text: str, validated_spans: list[Span], known: re.Pattern | None = None
) -> Iterator[Span]:
    """Yield ``known`` matches, then identifier-like strings. Results never overlap each other or a validated span."""
    covered = bytearray(len(text))
    for span in validated_spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    for start, end in map(re.Match.span, known.finditer(text) if known else ()):
        if covered.find(1, start, end) < 0:
            covered[start:end] = b"\1" * (end - start)
            yield Span(CANDIDATE_KIND, start, end)

    merged_spans = []
    for match in _TOKEN.finditer(text):
        if (
            match[0].isalpha()
            or not _IDENTIFIER_HINT.search(match[0])
            or covered.find(1, *match.span()) >= 0
        ):
            continue
        start, end = match.span()
        if end - start >= _MIN_CANDIDATE_CHARS:
            yield Span(CANDIDATE_KIND, start, end)
        elif _DIGIT.search(match[0]):
            is_adjacent = (
                merged_spans
                and merged_spans[-1].end == start - 1
                and text[start - 1] == " "
            )
            merged_spans.append(
                Span(
                    CANDIDATE_KIND,
                    merged_spans.pop().start if is_adjacent else start,
                    end,
                )
            )
    yield from (
        span for span in merged_spans if span.end - span.start >= _MIN_CANDIDATE_CHARS
    )


def compile_values_pattern(values: Iterable[str]) -> re.Pattern | None:
    """Compile a regex matching the non-blank values as whole words, longest first. Return None if there are none."""
    alternation = "|".join(
        map(re.escape, sorted(filter(str.strip, values), key=len, reverse=True))
    )
    return re.compile(rf"(?<!\w)(?:{alternation})(?!\w)") if alternation else None


def context_patterns(text: str, span: Span) -> list[str]:
    """Return the lowercased words around a span as patterns such as ``call me _`` or ``at _ today``."""
    left = _CONTEXT_WORD.findall(
        text[max(0, span.start - _CONTEXT_CHARS) : span.start].lower()
    )
    right = _CONTEXT_WORD.findall(text[span.end : span.end + _CONTEXT_CHARS].lower())
    return [
        " ".join([*left[len(left) - n_left :], "_", *right[:n_right]])
        for n_left, n_right in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_left <= len(left) and n_right <= len(right)
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outward from each @. Trying every start would be quadratic on long runs of letters."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        local_part_length = _REVERSED_LOCAL_PART.match(
            text[search_start : domain.start()][::-1]
        ).end()
        if local_part_length:
            yield Span("email", domain.start() - local_part_length, domain.end())
        search_start = domain.end() if local_part_length else domain.start()


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(_NOT_DIGIT.sub("", found))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= len(_NOT_DIGIT.sub("", found)) <= 15
