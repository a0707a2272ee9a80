"""Generate format-preserving surrogate values and render them to match the original mention."""

import hmac
import re
import string
import unicodedata
from random import Random

from voltfare.llm.entities import (
    KEY_PREFIX,
    FORMATTED_KINDS,
    STREET_SUFFIXES,
    STREET_PREFIXES,
    STREET_COMPOUND_SUFFIXES,
)
from voltfare.llm.names import (
    FEMALE,
    GIVEN_NAME,
    GIVEN_NAMES,
    MALE,
    NAME_KINDS,
    SCRIPTS,
    ScriptLexicon,
    inflect_name,
    script_name,
)

# Number of attempts that sample a name from the lexicon; later attempts generate a synthetic one.
LISTED_ATTEMPTS = 2
# After this many collisions a format is considered exhausted, and the surrogate grows by a character or syllable.
ATTEMPTS_PER_LENGTH = 8
_VOWELS = "aeiou"
_CONSONANTS = "bcdfghjklmnpqrstvwxyz"
# Parts of a value that identify its format and contain no PII.
_PRESERVED_PATTERNS = {
    "secret": re.compile(rf"^({KEY_PREFIX})(?=.*[^\W_])"),
    "address": re.compile(
        rf"( (?:{STREET_SUFFIXES.lower()})$|(?:{STREET_COMPOUND_SUFFIXES}) | {STREET_PREFIXES} )"
    ),
}


def propose(key: bytes, kind: str, value: str, gender: int, attempt: int) -> str:
    """Generate a surrogate of the same kind, gender, script and format.

    Without the key, the surrogate reveals nothing else about the value.
    """
    rng = _keyed_rng(key, kind, value, attempt)
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    if kind in NAME_KINDS and (lexicon := SCRIPTS.get(script_name(value[0]))):
        return _generate_name(lexicon, kind, value, gender, attempt, rng)
    if kind == "email":
        local_part, _, host = value.partition("@")
        domain, _, tld = host.rpartition(".")
        return f"{_scramble(local_part + '0' * extra_length, rng)}@{_scramble(domain, _keyed_rng(key, 'domain', host, 0))}.{tld}"
    if kind == "ipv4":
        lengths = [len(octet) for octet in value.split(".")]
        bounds = [
            (1, 254) if extra_length else (10 ** (length - 1), min(10**length - 1, 254))
            for length in lengths
        ]
        return ".".join(str(rng.randint(*bound)) for bound in bounds)
    if kind == "card":
        payload = value[0] + _scramble(value[1:-1] + "0" * extra_length, rng)
        return payload + luhn_digit(payload)
    if kind == "iban":
        account = _scramble(value[4:] + "0" * extra_length, rng)
        numeric_iban = "".join(str(int(char, 36)) for char in f"{account}{value[:2]}00")
        return f"{value[:2]}{98 - int(numeric_iban) % 97:02d}{account}"
    if kind in ("phone", "ssn"):
        return ("0" if value[0] == "0" else rng.choice("2345678")) + _scramble(
            value[1:] + "0" * extra_length, rng
        )
    if kind in _PRESERVED_PATTERNS:
        parts = _PRESERVED_PATTERNS[kind].split(value)
        parts[0 if kind == "address" else -1] += "0" * extra_length
        return "".join(
            part if index % 2 else _scramble(part, rng)
            for index, part in enumerate(parts)
        )
    return _scramble(value + value[-1] * extra_length, rng)


def match_original_format(original: str, kind: str, value: str, surrogate: str) -> str:
    """Format the surrogate to match the layout, numeral system, declension and case of a mention of ``value``."""
    if kind == "secret":
        return surrogate
    if kind in FORMATTED_KINDS:
        chars = list(original)
        indices = [index for index, char in enumerate(chars) if char.isalnum()][
            -len(value) :
        ]
        for index, char in zip(indices, surrogate):
            old = chars[index]
            chars[index] = (
                chr(ord(old) - int(old) + int(char))
                if old.isdecimal()
                else char.upper()
            )
        return "".join(chars) + surrogate[len(indices) :]
    if kind in NAME_KINDS:
        inflections = zip(inflect_name(value, kind), inflect_name(surrogate, kind))
        surrogate = next(
            (new for old, new in inflections if old == original.lower()), surrogate
        )
    if original.isupper():
        return surrogate.upper()
    if kind in NAME_KINDS:
        return surrogate.title()
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(original.ljust(len(surrogate)), surrogate)
    )


def luhn_digit(digits: str) -> str:
    """Compute the Luhn check digit for a card number."""
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _keyed_rng(key: bytes, kind: str, value: str, attempt: int) -> Random:
    return Random(hmac.digest(key, f"{kind}\0{attempt}\0{value}".encode(), "sha256"))


def _generate_name(
    lexicon: ScriptLexicon,
    kind: str,
    value: str,
    gender: int,
    attempt: int,
    rng: Random,
) -> str:
    if kind == GIVEN_NAME:
        inferred_gender = (
            FEMALE if value.endswith(tuple(lexicon.female_endings.split())) else MALE
        )
        is_female = (gender or GIVEN_NAMES.get(value, inferred_gender)) == FEMALE
        candidates = (lexicon.female if is_female else lexicon.male).split()
        endings = (
            lexicon.female_endings if is_female else lexicon.male_endings
        ).split()
    else:
        candidates, endings = lexicon.family.split(), lexicon.family_endings.split()
        if value.endswith(
            tuple(female_endings := lexicon.female_family_endings.split())
        ):
            candidates, endings = [
                name.removesuffix(endings[0]) + female_endings[0] for name in candidates
            ], female_endings
    if attempt < LISTED_ATTEMPTS:
        return rng.choice(candidates)
    return "".join(
        rng.choices(lexicon.syllables.split(), k=attempt // LISTED_ATTEMPTS)
    ) + rng.choice(endings)


def _scramble(value: str, rng: Random) -> str:
    """Randomize each digit and letter, preserving its character class, case and script. Hex values stay hex."""
    is_hex = len(value) >= 8 and set(value) <= set(string.hexdigits + ":")

    def randomize_char(char: str) -> str:
        if not char.isalnum():
            return char
        if not char.isascii():
            nearby_chars = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
            return rng.choice(
                [
                    new
                    for new in nearby_chars
                    if _character_class(new) == _character_class(char)
                ]
            )
        alphabet = (
            "abcdef" if is_hex else _VOWELS if char.lower() in _VOWELS else _CONSONANTS
        )
        new = rng.choice(string.digits if char.isdigit() else alphabet)
        return new.upper() if char.isupper() else new

    return "".join(map(randomize_char, value))


def _character_class(char: str) -> tuple[str, str]:
    return script_name(char), unicodedata.category(char)
