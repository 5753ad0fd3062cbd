"""Rule-based PII detection with regular expressions and validators.

Matches of each type are leftmost and non-overlapping. A match that fails validation is discarded
without trying a shorter one. All four searches run in linear time on any input.
"""

import re
import string
from collections.abc import Iterator

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile("[0-9]")


def find_regex_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the type, start and end of each email address, IPv4 address, card and phone number."""
    if "@" in text:
        yield from _find_email_spans(text)
    if any(digit in text for digit in string.digits):
        for pii_type, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            yield from (
                (pii_type, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def is_card(number: str) -> bool:
    """Return whether ``number`` has 14 to 19 digits and passes the Luhn check."""
    digits = list(map(int, reversed(_DIGIT_PATTERN.findall(number))))
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in address.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_phone(number: str) -> bool:
    return 10 <= len(_DIGIT_PATTERN.findall(number)) <= 15


def _find_email_spans(text: str) -> Iterator[tuple[str, int, int]]:
    # Matching the local part first would be quadratic on long words, so scan backwards from the @.
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()
