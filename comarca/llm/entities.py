"""Detect PII in text and normalize each mention to a canonical value."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

from comarca.llm.names import GENDER_BY_NAME, GENDER_BY_TITLE, UNKNOWN, stem_surname

_NAME_PREFIXES = [*GENDER_BY_TITLE, *map(str.title, GENDER_BY_NAME)]

# Every text that contains a mention matches this pattern. Intended for a linear-time regex engine.
PII_PREFILTER_PATTERN = rf"[0-9@]|(?:^|\PL)(?:{'|'.join(_NAME_PREFIXES)})(?:\PL|$)"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# Each group captures only the identifying part, so a phone's country code is left unchanged.
_NUMBER_PATTERN = re.compile(
    rf"""(?=[\d(+A-Za-f])(?<![A-Za-z0-9])(?:
        (?P<iban>[A-Z]{{2}}\d\d(?:[ ]?[A-Z0-9]{{4}}){{3,7}}(?:[ ]?\d{{1,3}})?)
      | (?<!\d\.)(?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.\d)
      | (?P<ipv6>[0-9A-Fa-f]{{1,4}}(?:::?[0-9A-Fa-f]{{1,4}}){{2,7}})
      | \+(?:[17]|\d{{2,3}}(?=[ .(-])|\d\d)[ .-]?\(?
        (?P<international>\d(?:\)?[ .-]?\d){{6,11}})
      | (?<!\d\.)(?P<card>\d{{14,19}}
          | \d{{4}}(?P<gap>[ -])(?:\d{{4}}(?P=gap)\d{{4}}(?P=gap)\d{{4}}|\d{{6}}(?P=gap)\d{{5}}))
      | (?P<ssn>\d{{3}}-\d\d-\d{{4}})
      | (?P<dni>\d{{8}}-?[A-Z])
      | (?P<phone>\d{{3}}(?:\)[ ]?|[ .-])\d{{3}}[.-]\d{{4}})
    )(?![A-Za-z0-9])""",
    re.ASCII | re.VERBOSE,
)
_EMAIL_PATTERN = re.compile(
    r"(?<![\w.%+-])[.%+-]*+(\w[\w.%+-]*+@(?:[\w-]++\.)+[^\W\d_]{2,})"
)
# Search for numbers only in spans containing digits, padded by `_REACH` characters on each side.
_AROUND_DIGITS = re.compile(r"[0-9](?:[^0-9]{0,80}+[0-9])*+")
_REACH = 40

_CAPITALISED_WORD = (
    r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}]*+(?:-\p{Lu}[\p{L}\p{M}]++)*+"
)
_LOWERCASE_TITLES = "|".join(filter(str.islower, GENDER_BY_TITLE))
_NAME_WORD_PATTERN = regex.compile(
    rf"(?<![\p{{L}}\p{{N}}])(?:{_CAPITALISED_WORD}|{_LOWERCASE_TITLES})"
)
_NAME_CONTINUATION_PATTERN = regex.compile(
    rf"(?: \p{{Lu}}\.)*+(?:(?: (?:de la|de|del|van der|van|von))? ({_CAPITALISED_WORD})){{1,3}}"
)

# Street type keywords, keyed by the address format they appear in.
_STREET_TYPES_BY_LAYOUT = {
    "{number} {name} {word}": "Avenue Boulevard Drive Lane Road Street",
    "{word} {particle}{name},? {number}": "Avenida Calle Paseo Plaza avenida calle paseo plaza",
    "{number},? {word} {particle}{name}": "Rue avenue boulevard impasse quai rue",
    "{compound}{word} {number}": "allee gasse platz strasse straße weg",
}
_STREET_PARTS = {
    "number": r"(?P<number>[1-9][0-9]{0,4})[A-Za-z]?",
    "name": rf"(?P<name>{_CAPITALISED_WORD}(?: {_CAPITALISED_WORD}){{0,2}})",
    "compound": r"(?P<name>\p{Lu}\p{Ll}{2,30}?)",
    "particle": "(?:(?:de las?|de los|del|des|de|du) )?",
}
_STREET_PATTERNS = {
    regex.compile(
        rf"(?<!\w){layout.format(word=r'\L<words>', **_STREET_PARTS)}(?!\w)",
        words=words.split(),
    ): words.split()
    for layout, words in _STREET_TYPES_BY_LAYOUT.items()
}
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


class Mention(NamedTuple):
    """A PII entity of type `kind`, spanning the code points from `start` to `end` (exclusive).

    `value` is the canonical form, independent of formatting. `gender` applies only to given names.
    """

    start: int
    end: int
    kind: str
    value: str
    gender: str = UNKNOWN


def find_mentions(text: str) -> list[Mention]:
    """Return the mentions in text order, resolving overlaps by earliest start, then longest span.

    Kinds are email, phone, ipv4, ipv6, card, iban, ssn, dni, street, house, given_name and surname.
    """
    addresses, masked_text = _extract_street_addresses(text)
    candidates = [
        *_find_emails(text),
        *_find_numbers(text),
        *addresses,
        *_find_names(masked_text),
    ]
    mentions: list[Mention] = []
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def iban_checksum(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def dni_check_letter(digits: str) -> str:
    """Return the check letter for a Spanish national identity number (DNI)."""
    return _DNI_LETTERS[int(digits) % len(_DNI_LETTERS)]


def _find_emails(text: str) -> Iterator[Mention]:
    for match in _EMAIL_PATTERN.finditer(text) if "@" in text else ():
        yield Mention(*match.span(1), "email", match[1].lower())


def _find_numbers(text: str) -> Iterator[Mention]:
    for digit_span in _AROUND_DIGITS.finditer(text):
        for match in _NUMBER_PATTERN.finditer(
            text, digit_span.start() - _REACH, digit_span.end() + _REACH
        ):
            group = match.lastgroup
            kind = "phone" if group == "international" else group
            if value := _normalize_number(kind, match[group]):
                yield Mention(*match.span(group), kind, value)


def _normalize_number(kind: str, raw_value: str) -> str | None:
    """Return the number in canonical form, or None if it fails validation for `kind`."""
    if kind == "ipv4":
        return ".".join(str(int(octet)) for octet in raw_value.split("."))
    if kind == "ipv6":
        try:
            return ipaddress.IPv6Address(raw_value).exploded
        except ValueError:
            return None
    value = "".join(filter(str.isalnum, raw_value))
    if kind == "iban" and iban_checksum(value) != 1:
        return None
    if kind == "dni" and dni_check_letter(value[:-1]) != value[-1]:
        return None
    return value


def _extract_street_addresses(text: str) -> tuple[list[Mention], str]:
    """Return the street and house mentions of each address, and the text with addresses masked.

    A house's value combines the street name and house number. Streets without a number are ignored
    because they do not identify anyone.
    """
    mentions = []

    def record_and_mask(match: regex.Match) -> str:
        street = match["name"].lower()
        mentions.append(Mention(*match.span("name"), "street", street))
        mentions.append(
            Mention(*match.span("number"), "house", f"{street} {match['number']}")
        )
        return " " * len(match[0])

    for pattern, keywords in _STREET_PATTERNS.items():
        if any(word in text for word in keywords):
            text = pattern.sub(record_and_mask, text)
    return mentions, text


def _find_names(text: str) -> Iterator[Mention]:
    """Yield every occurrence of a person name.

    A word is a name if it is a known given name, or follows one or a title anywhere in the text.
    """
    words = list(_NAME_WORD_PATTERN.finditer(text))
    labels_by_word: dict[str, tuple[str, str]] = {}
    for word in words:
        name_gender = GENDER_BY_NAME.get(word[0].lower())
        title_gender = GENDER_BY_TITLE.get(word[0])
        if name_gender:
            labels_by_word[word[0]] = "given_name", name_gender
        elif not title_gender:
            continue
        next_pos = word.end() + (
            title_gender is not None and text.startswith(".", word.end())
        )
        continuation = _NAME_CONTINUATION_PATTERN.match(text, next_pos)
        parts = continuation.captures(1) if continuation else []
        parts = [part for part in parts if part not in GENDER_BY_TITLE]
        for i, part in enumerate(parts):
            is_given_name = title_gender and i == 0 and len(parts) > 1
            labels_by_word.setdefault(
                part,
                ("given_name", title_gender) if is_given_name else ("surname", UNKNOWN),
            )

    for word in words:
        if word[0] in labels_by_word:
            kind, gender = labels_by_word[word[0]]
            name = stem_surname(word[0]) if kind == "surname" else word[0]
            yield Mention(
                word.start(), word.start() + len(name), kind, name.lower(), gender
            )
