"""PII detectors, each with anchor strings that trigger it and a parser that finds the match boundaries.

A parser takes a text, an anchor's ``start`` and ``end``, and ``floor``, the offset up to which its
detector has already consumed the text. It returns the span around the anchor, or None if nothing matches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from string import ascii_letters, digits
from typing import NamedTuple


class ParseResult(NamedTuple):
    """A span that matches a detector's format. If it fails validation, the entire span is skipped."""

    start: int
    end: int
    is_valid: bool = True


Parser = Callable[[str, int, int, int], ParseResult | None]


class Detector(NamedTuple):
    kind: str
    anchors: Iterable[str]
    parse: Parser


_LOCAL_PART_CHARACTERS = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[A-Za-z0-9-]+)++"
)
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_CREDENTIALS = re.compile(r"[^\s/?#@]++(?=@\w)")
_KEYWORD_SUFFIX = r"(?i: (?:number|no\.?|id))?[ :#=]{1,4}"
_IBAN = re.compile(
    _KEYWORD_SUFFIX + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
)
_IDENTIFIER = re.compile(_KEYWORD_SUFFIX + r"([A-Z]{0,3}[0-9](?:-?[0-9]){5,19})\b")
_STREET_START = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]*|[0-9]+(?:st|nd|rd|th))){1,4}\Z"
)
_MAX_STREET_CHARACTERS = 80

# Keywords that precede an identifier, and street name suffixes.
_IDENTIFIER_KEYWORDS = (
    "account",
    "acct",
    "customer",
    "passport",
    "routing",
    "social security",
    "ssn",
)
_STREET_SUFFIXES = (
    "Avenue",
    "Ave",
    "Boulevard",
    "Blvd",
    "Drive",
    "Lane",
    "Road",
    "Rd",
    "Street",
)


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    local_start = _find_run_start(text, start, floor, _LOCAL_PART_CHARACTERS)
    domain = _DOMAIN.match(text, end)
    return (
        ParseResult(local_start, domain.end())
        if domain and local_start < start
        else None
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    local_end = start - text.endswith(" ", floor, start)
    local_start = _find_run_start(text, local_end, floor, _LOCAL_PART_CHARACTERS)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        ParseResult(local_start, domain.end())
        if domain and local_start < local_end
        else None
    )


def _parse_ip(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    match = _IP.match(text, _find_run_start(text, start, floor, digits))
    return match and ParseResult(
        *match.span(), all(map(_is_octet, match[0].split(".")))
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    match = _CARD.match(text, start)
    number = match[0].replace(" ", "").replace("-", "")
    return ParseResult(*match.span(), 14 <= len(number) <= 19 and _passes_luhn(number))


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    match = _PHONE.match(text, start)
    return match and ParseResult(
        *match.span(), 10 <= sum(map(str.isdigit, match[0])) <= 15
    )


def _parse_url_credentials(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    match = _URL_CREDENTIALS.match(text, end)
    return match and ParseResult(*match.span())


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    if not (match := _IBAN.match(text, end)):
        return None
    iban = match[1].replace(" ", "")
    numeric_iban = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return ParseResult(*match.span(1), int(numeric_iban) % 97 == 1)


def _parse_identifier(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    match = _IDENTIFIER.match(text, end)
    return match and ParseResult(
        *match.span(1), not text[max(start - 1, 0) : start].isalnum()
    )


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    if text[end : end + 1].isalnum():
        return None
    match = _STREET_START.search(
        text, max(floor, start - _MAX_STREET_CHARACTERS), start
    )
    return match and ParseResult(match.start(), end)


def _find_run_start(
    text: str, end: int, floor: int, allowed_chars: frozenset[str] | str
) -> int:
    start = end
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _is_octet(number: str) -> bool:
    significant_digits = number.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _passes_luhn(number: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(number))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _case_variants(*keywords: str) -> set[str]:
    return {
        variant
        for word in keywords
        for variant in (word, word.capitalize(), word.title(), word.upper())
    }


DETECTORS = (
    Detector("email", ["@"], _parse_email),
    Detector("ip", [f"{a}.{b}" for a in digits for b in digits], _parse_ip),
    Detector(
        "card",
        [a + sep + b for a in digits for sep in ("", " ", "-") for b in digits],
        _parse_card,
    ),
    Detector("phone", [f"+{digit}" for digit in digits], _parse_phone),
    Detector("mailbox", _case_variants("[at]", "(at)"), _parse_obfuscated_email),
    Detector("login", ["://"], _parse_url_credentials),
    Detector("iban", _case_variants("iban"), _parse_iban),
    Detector("account", _case_variants(*_IDENTIFIER_KEYWORDS), _parse_identifier),
    Detector(
        "address", [f" {suffix}" for suffix in _STREET_SUFFIXES], _parse_street_address
    ),
)
