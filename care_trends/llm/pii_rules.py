"""Regex rules for PII detection, whose matches are the seeds for bootstrapping."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A half-open range of code points. ``kind`` is None for an unconfirmed candidate."""

    kind: str | None
    start: int
    end: int


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_valid_ipv4(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The regex and validator for each PII kind. All run in linear time: the email regex consumes words
# without a domain, which its validator rejects, and an IP match never starts inside a number.
BASE_RULES: dict[str, tuple[re.Pattern, Callable[[re.Match], object]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
        lambda match: match[1],
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"), _is_valid_ipv4),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}

SECRET = "secret"
_SECRET_NAME = "(?:password|passwd|secret|token|api[_-]?key)"
_SECRET_VALUE = re.compile(
    _SECRET_NAME + r"""["']? ?[=:] ?["']?([\w+/=.-]{12,}+)""",
    re.IGNORECASE | re.ASCII,
)

# Any text with a seed or candidate matches this, so the rules can skip texts that do not.
PREFILTER_PATTERN = f"(?i)[0-9@]|{_SECRET_NAME}"

_CANDIDATE = re.compile(r"(?<![\w.%+@/-])[\w.%+/-]*?[0-9@][\w.%+@/-]*+")
_SPACED_NUMBER = re.compile(r"(?<![\w.%+@/-])[0-9]++(?: [0-9]++(?!\w))++")
_MIN_CANDIDATE_LENGTH = 6


def find_seed_spans(text: str) -> Iterator[Span]:
    """Yield each base rule's leftmost matches that pass validation, then assigned secret values."""
    for kind, (pattern, is_valid) in BASE_RULES.items():
        if kind != "email" or "@" in text:
            yield from (
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m)
            )
    yield from (Span(SECRET, *match.span(1)) for match in _SECRET_VALUE.finditer(text))


def mentions(text: str) -> list[Span]:
    """Return the seed spans, followed by the candidate spans that do not overlap a seed.

    Candidates are words containing a digit or ``@``, and space-separated digit groups, of at least
    ``_MIN_CANDIDATE_LENGTH`` characters.
    """
    spans = list(find_seed_spans(text))
    seed_mask = bytearray(len(text))
    for _, start, end in spans:
        seed_mask[start:end] = b"\1" * (end - start)
    for match in (*_CANDIDATE.finditer(text), *_SPACED_NUMBER.finditer(text)):
        start = match.start()
        end = match.start() + len(match[0].rstrip("./-"))
        if end - start >= _MIN_CANDIDATE_LENGTH and 1 not in seed_mask[start:end]:
            spans.append(Span(None, start, end))
    return spans
