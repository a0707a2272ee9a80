"""Detect personally identifiable information (PII) in a single text."""

import re
from collections.abc import Iterator

import regex

from voltfare.llm.people import CAPITALIZED, Mention, find_names

# Entity types whose spaces and dashes are only formatting and are stripped during normalization.
FORMATTED_KINDS = ("phone", "card", "ssn", "iban")
# Identify phone numbers by this many trailing digits, so they match with or without a country code.
PHONE_DIGITS = 10
# Access key prefixes used by well-known services.
KEY_PREFIX = r"AKIA|gh[pos]_|sk-|xox[bp]-"
# Street types: separate suffixes in English, compound suffixes in German, and prefixes in French.
STREET_SUFFIXES = "Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd|Court|Place|Square|Terrace|Way"
STREET_COMPOUND_SUFFIXES = "straße|strasse|gasse|platz|allee"
STREET_PREFIXES = "(?:rue|avenue|boulevard|chemin)(?: de la| des?| du)?"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTETS = r"[0-9a-f]{1,4}(?::[0-9a-f]{1,4})"
_PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}",
    "iban": r"\b(?-i:[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?))\b",
    "secret": r"\b(?:(?=[a-f]*\d)[0-9a-f]{32,}|(?-i:AKIA[A-Z\d]{16})|(?:gh[pos]_|sk-|xox[bp]-)[\w-]{20,})\b",
    "ipv4": rf"(?<!\w)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "ipv6": rf"(?<![\w:])(?=[a-f:]*\d)(?:{_HEXTETS}{{7}}|{_HEXTETS}{{1,5}}::{_HEXTETS}{{0,4}})(?![\w:])",
    "card": r"(?<![\w+])(?<!\d\.)(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "ssn": r"\b\d{3}-\d\d-\d{4}(?!\d)",
    "phone": r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}(?!\d)"
    r"|(?<!\d )\d{3} \d{3} \d{4}(?! ?\d)|\+\d(?:[ .()-]{0,2}\d){7,14}(?!\.?\d))",
}
_STRUCTURED = re.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS.items()),
    re.IGNORECASE,
)
_ASSIGNED_SECRET = re.compile(
    r"""(?:api[_-]?key|secret|token|passw(?:or)?d)\w{0,16}["']? ?[=:] ?"""
    r"""(?:["']([^\s"']{8,})["']|(?P<bare>[\w+/=-]{8,}))""",
    re.IGNORECASE,
)
_HAS_STRUCTURE = re.compile(r"[\d@=:_]")
_ADDRESS = regex.compile(
    rf"\b\d{{1,5}}[A-Za-z]? (?:{CAPITALIZED} ){{1,3}}(?:{STREET_SUFFIXES})\b"
    rf"|\b\d{{1,5}},? {STREET_PREFIXES}(?: {CAPITALIZED}){{1,3}}"
    rf"|\b\p{{Lu}}\p{{Ll}}{{2,30}}(?:{STREET_COMPOUND_SUFFIXES}) \d{{1,4}}[a-z]?\b"
)
_TIMESTAMP = re.compile(
    r"(?:19|20)\d\d(?:0[1-9]|1[0-2])[0-3]\d[0-2]\d[0-5]\d[0-5]\d(?:\d{3})?"
)


def find_mentions(text: str) -> list[Mention]:
    """Return PII mentions in text order, resolving overlaps by earliest start and then longest match."""
    mentions, last_end = [], 0
    for mention in sorted(
        [*_find_identifiers(text), *find_names(text)], key=lambda m: (m.start, -m.end)
    ):
        if mention.start >= last_end:
            mentions.append(mention)
            last_end = mention.end
    return mentions


def _find_identifiers(text: str) -> Iterator[Mention]:
    if not _HAS_STRUCTURE.search(text):
        return
    for match in _ASSIGNED_SECRET.finditer(text):
        if any(
            map(str.isdecimal if match["bare"] else str.isalnum, match[match.lastindex])
        ):
            yield Mention(
                *match.span(match.lastindex), "secret", match[match.lastindex]
            )
    for match in _STRUCTURED.finditer(text):
        kind = match.lastgroup
        if kind == "card" and _TIMESTAMP.fullmatch(match[0]):
            continue
        value = match[0] if kind == "secret" else match[0].lower()
        if kind in FORMATTED_KINDS:
            value = "".join(
                str(int(char)) if char.isdecimal() else char
                for char in value
                if char.isalnum()
            )
        yield Mention(
            *match.span(), kind, value[-PHONE_DIGITS:] if kind == "phone" else value
        )
    for match in _ADDRESS.finditer(text):
        yield Mention(*match.span(), "address", match[0].lower())
