"""Detect PII using only regex patterns and checksums. Every search runs in linear time."""

import re
import string
from collections.abc import Iterator

from tillstream.tasks import register_pickle_by_value

PATTERN_PII_TYPES = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS_RE = re.compile("[^0-9]+")


def extract_digits(text: str) -> str:
    return _NON_DIGITS_RE.sub("", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning outwards from each @, as trying every local-part start is quadratic on long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    return all(
        len(octet := part.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for part in match.split(".")
    )


def _is_card(match: str) -> bool:
    return 16 <= len(digits := extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 8 <= len(extract_digits(match)) <= 15


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (type, start, end) per match, ordered by type and start. Matches that fail validation are not retried."""
    spans = [("email", start, end) for start, end in _find_email_spans(text)]
    for pii_type, pattern, is_valid in (
        ("ip", _IP_RE, _is_ip),
        ("card", _CARD_RE, _is_card),
        ("phone", _PHONE_RE, _is_phone),
    ):
        spans += [
            (pii_type, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


register_pickle_by_value(__name__)
