"""Regex-based detection of structured PII: email addresses, IP addresses, card numbers and phone numbers."""

import re

PATTERN_KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

# The suffix is optional, so a leading run without one is scanned once instead of being retried at every character.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile("[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return (kind, start, end) for each kind's valid leftmost, non-overlapping matches, in `PATTERN_KINDS` order.

    IP address octets must be at most 255, card numbers must have 16 to 19 digits and pass the Luhn check, and
    phone numbers must have 8 to 15 digits. A match that fails validation is discarded entirely.
    """
    spans = []
    if "@" in text:
        spans += [
            ("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        ]
    if _DIGIT_PATTERN.search(text):
        spans += [
            ("ip", *match.span())
            for match in _IP_PATTERN.finditer(text)
            if match[1] and _is_ip(match[0])
        ]
        spans += [
            ("card", *match.span())
            for match in _CARD_PATTERN.finditer(text)
            if _is_card(_DIGIT_PATTERN.findall(match[0]))
        ]
        spans += [
            ("phone", *match.span())
            for match in _PHONE_PATTERN.finditer(text)
            if _is_phone(_DIGIT_PATTERN.findall(match[0]))
        ]
    return spans


def _is_ip(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(digits: list[str]) -> bool:
    if not 16 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_phone(digits: list[str]) -> bool:
    return 8 <= len(digits) <= 15
