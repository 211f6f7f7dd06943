"""Identifier detection within a single text: known PII formats and other potential PII."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

PII_TYPES = ("email", "ip", "card", "phone")

# Emails are matched from the @, and IP addresses only from the start of a number. This gives the
# same leftmost matches as the naive patterns without their quadratic time on long runs.
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT_OR_AT_RE = re.compile(r"[0-9@]")
_NON_DIGIT_RE = re.compile(r"[^0-9]+")
_CANDIDATE_RE = re.compile(
    r"""(?<![\w.%+@:/-])
        (?: \+?\(?[0-9](?:[ ().-]{0,2}[0-9])++[\w.%+@:/-]*+   # a number, perhaps in groups
          | (?=[\w.%+:/-]*?[0-9@])[\w.%+@:/-]++               # a word with a digit or an @
        )""",
    re.VERBOSE,
)
_MIN_CANDIDATE_LENGTH = 7

_CONTEXT_CHARS = 48
_CONTEXT_WORD_RE = re.compile(r"[^\W\d_]+|[:=#]")


def _extract_digits(value: str) -> str:
    return _NON_DIGIT_RE.sub("", value)


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    if not 16 <= len(digits) <= 19:
        return False
    luhn_products = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(product // 10 + product % 10 for product in luhn_products) % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP_RE, _is_ip),
    ("card", _CARD_RE, _is_card),
    ("phone", _PHONE_RE, _is_phone),
)


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    cursor = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            cursor = domain.end()
        else:
            cursor = domain.start()


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) of each kind's valid leftmost non-overlapping matches, in order."""
    spans = [("email", *span) for span in _find_email_spans(text)]
    for kind, pattern, is_valid in _NUMERIC_DETECTORS:
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _classify_shape(value: str) -> str:
    """Classify a value's coarse shape, so an email's context is not evidence for a number."""
    if "@" in value:
        return "address"
    if any(map(str.isalpha, value)):
        return "code"
    if value.count(".") >= 3:
        return "dotted"
    return "number" if len(_extract_digits(value)) <= 15 else "long number"


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the lexical context patterns around a span, such as `call me <number>`."""
    before = _CONTEXT_WORD_RE.findall(
        text[max(start - _CONTEXT_CHARS, 0) : start].lower()
    )
    after = _CONTEXT_WORD_RE.findall(text[end : end + _CONTEXT_CHARS].lower())
    placeholder = f"<{_classify_shape(text[start:end])}>"
    contexts = (
        (before[-1:], []),
        (before[-2:], []),
        (before[-1:], after[:1]),
        ([], after[:2]),
    )
    return sorted(
        {
            " ".join([*left, placeholder, *right])
            for left, right in contexts
            if left or right
        }
    )


def mentions(text: str) -> list[tuple]:
    """Return (kind, start, end, value, patterns) for each base span and candidate.

    A candidate is a number, or a word with a digit or an @, that overlaps no base span. Its kind
    is None.
    """
    if not _DIGIT_OR_AT_RE.search(text):
        return []
    spans = base_spans(text)
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\x01" * (end - start)
    for match in _CANDIDATE_RE.finditer(text):
        start, end = match.start(), match.start() + len(match[0].rstrip(".%+:/-"))
        if end - start >= _MIN_CANDIDATE_LENGTH and not any(covered[start:end]):
            spans.append((None, start, end))
    return [
        (kind, start, end, text[start:end], _extract_context_patterns(text, start, end))
        for kind, start, end in spans
    ]
