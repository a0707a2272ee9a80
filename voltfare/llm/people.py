"""Detect person names in a single text.

A title or a known given name confirms that a run of capitalized words is a name. Any other short run without an
institution or product keyword is only a candidate. Its words are reported with ``doubts``, which are resolved using
corpus-wide statistics: names rarely appear in lowercase, while common words often do.
"""

import re
from collections.abc import Collection, Iterator
from typing import NamedTuple

import regex

from voltfare.llm.names import (
    FAMILY_NAME,
    FAMILY_NAMES,
    FUNCTION_WORDS,
    GIVEN_NAME,
    GIVEN_NAMES,
    SCRIPTS,
    NON_PERSON_WORDS,
    TITLES,
    UNKNOWN,
    base_forms,
    inflect_name,
)

MAX_NAME_WORDS = 4
CAPITALIZED = r"\p{Lu}(?:['’]\p{Lu})?\p{L}{1,30}+(?:-\p{Lu}\p{L}{1,30}+)?\b"

_WORD = regex.compile(rf"\b{CAPITALIZED}")
_ABBREVIATED_TITLE = r"(?<=\b(?i:\L<titles>))\."
# The separator between two words of a name may contain initials or a particle.
_GAP = (
    rf"(?:{_ABBREVIATED_TITLE})? (?:(?:\p{{Lu}}\. ){{1,3}}|(?:van|van der|bin|ibn) )?"
)
_CAPITALIZED_RUN = regex.compile(
    rf"\b(?P<word>{CAPITALIZED})(?:{_GAP}(?P<word>{CAPITALIZED}))++", titles=TITLES
)
_INVERTED_NAME = regex.compile(
    rf"\b(?P<family>{CAPITALIZED})(?=, (?P<given>{CAPITALIZED})(?! \p{{Lu}}\p{{L}}))"
)
_NAME_AFTER_CUE = regex.compile(
    rf"\b(?:Dear|[Nn]ame is|[Nn]ame:|[Rr]egards,|Sincerely,)\s(?P<name>{CAPITALIZED})"
)
_HAS_CUE = re.compile(r"Dear\s|ame(?: is|:)\s|egards,|Sincerely,")
_HAS_PAIR = regex.compile(
    r" \p{Lu}(?<=\p{Lu}\p{L}{0,30}[.,]?(?: van| van der| bin| ibn)? .)"
)
_HAN_PERSON = regex.compile(
    r"(?P<family>\L<families>)(?P<given>\p{Han}{1,2})??(?=(?P<title>先生|女士|小姐))",
    families=SCRIPTS["CJK"].family.split(),
)
_HAN_TITLE = re.compile("先生|女士|小姐")


class Mention(NamedTuple):
    """An entity mention, with its code-point offsets and the normalized ``value`` shared by all its surface forms.

    The mention is valid only if none of its ``doubts`` is a common word. If ``doubts`` is None, it is not evidence on
    its own, and is valid if another mention of the same value in the text is.
    """

    start: int
    end: int
    kind: str
    value: str
    gender: int = UNKNOWN
    doubts: tuple[str, ...] | None = ()


class _NameCandidate(NamedTuple):
    """The spans of a person's given names followed by the family name, and the gender implied by any title."""

    spans: list[tuple[int, int]]
    titled: int | None = None


def find_names(text: str) -> Iterator[Mention]:
    """Yield every occurrence, in any case or declension, of a word identified as part of a name in the text."""
    candidates = list(_find_name_candidates(text))
    candidate_words = {
        text[start:end].lower()
        for candidate in candidates
        for start, end in candidate.spans
    }
    mentions_by_start = {
        mention.start: mention
        for candidate in candidates
        for mention in _extract_name_parts(text, candidate, candidate_words)
    }
    mentions_by_form = {
        form: mention
        for mention in mentions_by_start.values()
        for form in inflect_name(mention.value, mention.kind)
    }
    mentions_by_form |= {
        mention.value: mention for mention in mentions_by_start.values()
    }
    for word in _WORD.finditer(text) if mentions_by_start else ():
        if word.start() in mentions_by_start:
            yield mentions_by_start[word.start()]
        elif known_mention := mentions_by_form.get(word[0].lower()):
            yield known_mention._replace(
                start=word.start(), end=word.end(), doubts=None
            )
    yield from _find_han_names(text)


def _find_name_candidates(text: str) -> Iterator[_NameCandidate]:
    """Yield name candidates, with the strongest type of evidence last."""
    for cue in _NAME_AFTER_CUE.finditer(text) if _HAS_CUE.search(text) else ():
        if _may_be_name([cue["name"]]):
            yield _NameCandidate([cue.span("name")])
    if not _HAS_PAIR.search(text):
        return
    for pair in _INVERTED_NAME.finditer(text):
        in_lexicon = (
            pair["given"].lower() in GIVEN_NAMES
            or pair["family"].lower() in FAMILY_NAMES
        )
        if (
            in_lexicon
            and pair["family"].lower() not in GIVEN_NAMES
            and _may_be_name(pair.group("given", "family"))
        ):
            yield _NameCandidate([pair.span("given"), pair.span("family")])
    for run in _CAPITALIZED_RUN.finditer(text):
        for title, spans in _split_run(text, run.spans("word")):
            words = [text[start:end] for start, end in spans]
            if title and words and (words[0].isupper() or not title.isupper()):
                yield _NameCandidate(spans[:MAX_NAME_WORDS], TITLES[title.lower()])
            elif len(words) > 1 and _may_be_name(words):
                yield _NameCandidate(spans)
            else:
                given_name_indices = (
                    index
                    for index in range(len(words) - 1)
                    if words[index].lower() in GIVEN_NAMES
                )
                yield from (
                    _NameCandidate(spans[i : i + 2])
                    for i in given_name_indices
                    if _may_be_name(words[i : i + 2])
                )


def _split_run(
    text: str, run: list[tuple[int, int]]
) -> Iterator[tuple[str | None, list[tuple[int, int]]]]:
    """Split a run on titles and function words, yielding each segment with its preceding title."""
    title, spans = None, []
    for start, end in run:
        word = text[start:end]
        if word.lower() in TITLES or (
            word.lower() in FUNCTION_WORDS and (spans or not title)
        ):
            yield title, spans
            title = word if word.lower() in TITLES else None
            spans = []
        else:
            spans.append((start, end))
    yield title, spans


def _may_be_name(words: Collection[str]) -> bool:
    lowercased = {word.lower() for word in words}
    is_unknown_all_caps = any(
        word.isupper() for word in words
    ) and lowercased.isdisjoint(GIVEN_NAMES)
    is_well_formed = len(lowercased) == len(words) <= MAX_NAME_WORDS
    return (
        is_well_formed
        and not is_unknown_all_caps
        and lowercased.isdisjoint(NON_PERSON_WORDS)
        and lowercased.isdisjoint(FUNCTION_WORDS)
    )


def _extract_name_parts(
    text: str, candidate: _NameCandidate, candidate_words: set[str]
) -> Iterator[Mention]:
    """Yield a candidate's given and family names, normalized to their base forms."""
    words = [text[start:end].lower() for start, end in candidate.spans]
    kinds = [GIVEN_NAME] * (len(words) - 1) + [FAMILY_NAME]
    if len(words) == 1 and (words[0] in GIVEN_NAMES or candidate.titled is None):
        kinds = [GIVEN_NAME]
    values = [
        _base_form(word, kind, candidate_words) for word, kind in zip(words, kinds)
    ]
    is_unknown = [
        value not in GIVEN_NAMES and value not in FAMILY_NAMES for value in values
    ]
    gender = candidate.titled or next(
        (GIVEN_NAMES[value] for value in values if value in GIVEN_NAMES), UNKNOWN
    )
    is_given_first = candidate.spans[0] <= candidate.spans[-1]
    for index, span in enumerate(candidate.spans):
        neighbor_index = index - 1 if index == len(words) - 1 else index + 1
        follows_given_name = (
            is_given_first and index > 0 and values[index - 1] in GIVEN_NAMES
        )
        is_confirmed = (
            candidate.titled is not None
            or follows_given_name
            or (is_given_first and values[index] in GIVEN_NAMES)
        )
        ambiguous_words = (
            ()
            if is_confirmed
            else tuple(
                {values[i]: None for i in (index, neighbor_index) if is_unknown[i]}
            )
        )
        yield Mention(*span, kinds[index], values[index], gender, ambiguous_words)


def _base_form(word: str, kind: str, candidate_words: set[str]) -> str:
    """Resolve a word to its base form using the lexicon, the other candidates in the text and its ending."""
    if word in GIVEN_NAMES or word in FAMILY_NAMES:
        return word
    family_endings = (
        tuple(SCRIPTS["CYRILLIC"].family_endings.split()) if kind == FAMILY_NAME else ()
    )
    for base in base_forms(word, kind):
        if (
            base in candidate_words
            or base in GIVEN_NAMES
            or base in FAMILY_NAMES
            or base.endswith(family_endings)
        ):
            return base
    return word


def _find_han_names(text: str) -> Iterator[Mention]:
    """Yield Han names that are followed by a title, then every occurrence of those full names.

    Detection relies on titles because Han text has no capitalization or spaces.
    """
    gender_by_full_name = {}
    for person in _HAN_PERSON.finditer(text) if _HAN_TITLE.search(text) else ():
        yield Mention(*person.span("family"), FAMILY_NAME, person["family"])
        if person["given"]:
            gender_by_full_name[person[0]] = TITLES[person["title"]]
    for match in (
        re.finditer("|".join(sorted(gender_by_full_name, reverse=True)), text)
        if gender_by_full_name
        else ()
    ):
        yield Mention(match.start(), match.start() + 1, FAMILY_NAME, match[0][0])
        yield Mention(
            match.start() + 1,
            match.end(),
            GIVEN_NAME,
            match[0][1:],
            gender_by_full_name[match[0]],
        )
