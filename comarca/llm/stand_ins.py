"""Generate keyed surrogates for PII values and format them to match the original text."""

import hashlib
import hmac
import ipaddress
import itertools
import re
import string
import unicodedata
from collections.abc import Callable, Sequence

from comarca.llm import names
from comarca.llm.entities import dni_check_letter, iban_checksum

# After this many collisions, assume the value space is nearly full and grow surrogates by one step.
_ATTEMPTS_PER_SIZE = 6

ChoiceFn = Callable[[Sequence], object]


def generate_surrogate(
    secret: bytes, kind: str, value: str, gender: str, attempt: int
) -> str:
    """Generate a value of the same kind and format, linkable to the original only via `secret`."""
    if is_listed_name(kind, value):
        return _next_listed_name(secret, value)
    counter = itertools.count()

    def choose(options: Sequence):
        digest = _hmac_sha256(secret, f"{kind}\0{value}\0{attempt}\0{next(counter)}")
        return options[int.from_bytes(digest) % len(options)]

    growth = attempt // _ATTEMPTS_PER_SIZE
    if kind in ("given_name", "surname"):
        name = "-".join(
            _generate_name(choose, part, gender, growth) for part in value.split("-")
        )
        # The original surname suffix stays in the text, so the generated stem must not have one.
        return names.stem_surname(name) if kind == "surname" else name
    return _GENERATORS[kind](choose, value, growth)


def is_listed_name(kind: str, value: str) -> bool:
    """Return whether the value is a listed given name, which is replaced by another real name."""
    return kind == "given_name" and value in names.GENDER_BY_NAME


def format_surrogate(original: str, kind: str, surrogate: str) -> str:
    """Format the surrogate with the case, separators and padding of the original mention."""
    if kind in ("given_name", "surname", "street"):
        return surrogate.title()
    if kind == "house":
        return surrogate.rpartition(" ")[2]
    if kind == "email":
        upper_mask = itertools.chain(
            map(str.isupper, original), itertools.repeat(False)
        )
        return "".join(
            new.upper() if upper else new for new, upper in zip(surrogate, upper_mask)
        )
    if kind == "ipv4":
        octets = zip(original.split("."), surrogate.split("."))
        return ".".join(
            new.zfill(len(old)) if old[0] == "0" else new for old, new in octets
        )
    if kind == "ipv6":
        return _format_ipv6(original, surrogate)
    new_chars = iter(surrogate)
    return "".join(
        next(new_chars) if char.isalnum() else char for char in original
    ) + "".join(new_chars)


def luhn_checksum(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(product, 10)) for product in weighted) % 10


def _hmac_sha256(secret: bytes, message: str) -> bytes:
    return hmac.digest(secret, message.encode(), hashlib.sha256)


def _next_listed_name(secret: bytes, name: str) -> str:
    """Return the next name of the same script and gender in a keyed cycle, a one-to-one mapping."""
    candidates = (
        names.GIVEN_NAMES[names.get_script(name[0]), names.GENDER_BY_NAME[name]]
        .lower()
        .split()
    )
    candidates.sort(key=lambda candidate: _hmac_sha256(secret, candidate))
    return candidates[(candidates.index(name) + 1) % len(candidates)]


def _generate_name(choose: ChoiceFn, name: str, gender: str, growth: int) -> str:
    """Generate a similar-length name of alternating consonants and vowels plus a gender suffix."""
    alphabet = names.ALPHABETS.get(names.get_script(name[0] if name else "a"))
    if alphabet is None:
        return _randomize_characters(choose, name + name[-1] * growth)
    num_syllables = max(len(name) - 1, 2) // 2 + growth
    pattern = [alphabet.consonants, alphabet.vowels] * num_syllables + [
        alphabet.consonants
    ]
    suffixes = {names.FEMALE: alphabet.female_ending, names.MALE: alphabet.male_ending}
    return "".join(map(choose, pattern)) + suffixes.get(gender, "")


def _randomize_characters(choose: ChoiceFn, text: str) -> str:
    """Replace each letter and digit with one of the same class and script, preserving symbols."""
    return "".join(
        choose(_get_same_class_chars(char)) if char.isalnum() else char for char in text
    )


def _get_same_class_chars(char: str) -> Sequence[str]:
    if char in string.digits:
        return string.digits
    script = names.get_script(char)
    category = unicodedata.category(char)
    if alphabet := names.ALPHABETS.get(script):
        is_vowel = unicodedata.normalize("NFD", char)[0] in alphabet.vowels
        return alphabet.vowels if is_vowel else alphabet.consonants
    block = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    return [
        c
        for c in block
        if (names.get_script(c), unicodedata.category(c)) == (script, category)
    ]


def _generate_digits(choose: ChoiceFn, count: int) -> str:
    return "".join(choose(string.digits) for _ in range(count))


def _generate_email(choose: ChoiceFn, address: str, growth: int) -> str:
    prefix, dot, tld = address.rpartition(".")
    return _randomize_characters(choose, prefix[0] * growth + prefix) + dot + tld


def _generate_phone(choose: ChoiceFn, number: str, growth: int) -> str:
    """Generate a phone number, preserving a trunk prefix of 0.

    Otherwise, neither the area code nor the exchange starts with 0 or 1.
    """
    first_digit = "0" if number[0] == "0" else choose("23456789")
    trailing_digits = _generate_digits(choose, len(number) - 4 + growth)
    return (
        first_digit + _generate_digits(choose, 2) + choose("23456789") + trailing_digits
    )


def _generate_ipv4(choose: ChoiceFn, address: str, growth: int) -> str:
    """Generate an IPv4 address, preserving each octet's digit count while `growth` is 0."""
    ranges_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
    octet_ranges = (
        range(256) if growth else ranges_by_length[len(octet)]
        for octet in address.split(".")
    )
    return ".".join(str(choose(options)) for options in octet_ranges)


def _generate_ipv6(choose: ChoiceFn, address: str, growth: int) -> str:
    """Generate an IPv6 address, preserving group widths and zero groups while `growth` is 0."""
    widths = (4 if growth else len(group.lstrip("0")) for group in address.split(":"))
    return ":".join(
        f"{choose(range(16**width // 16, 16**width)):04x}" for width in widths
    )


def _format_ipv6(original: str, surrogate: str) -> str:
    if "::" in original:
        surrogate = ipaddress.IPv6Address(surrogate).compressed
    else:
        groups = zip(original.split(":"), surrogate.split(":"))
        surrogate = ":".join(new.lstrip("0").zfill(len(old)) for old, new in groups)
    return surrogate.upper() if original.isupper() else surrogate


def _generate_card(choose: ChoiceFn, number: str, growth: int) -> str:
    """Generate a card number with the original's network digit and Luhn validity."""
    payload = number[0] + _generate_digits(choose, len(number) - 2 + growth)
    return payload + str((luhn_checksum(number) - luhn_checksum(payload + "0")) % 10)


def _generate_iban(choose: ChoiceFn, iban: str, growth: int) -> str:
    account = _randomize_characters(choose, iban[4:].lower() + "0" * growth).upper()
    return f"{iban[:2]}{98 - iban_checksum(f'{iban[:2]}00{account}'):02}{account}"


def _generate_ssn(choose: ChoiceFn, _: str, growth: int) -> str:
    area = choose(range(1, 666))
    group = choose(range(1, 100))
    serial = choose(range(1, 10_000))
    return f"{area:03}{group:02}{serial:04}{_generate_digits(choose, growth)}"


def _generate_dni(choose: ChoiceFn, number: str, growth: int) -> str:
    digits = _generate_digits(choose, len(number) - 1 + growth)
    return digits + dni_check_letter(digits)


def _generate_street(choose: ChoiceFn, street: str, growth: int) -> str:
    return re.sub(
        "[^ -]+",
        lambda match: _generate_name(choose, match[0], names.UNKNOWN, growth),
        street,
    )


def _generate_house_number(choose: ChoiceFn, house: str, growth: int) -> str:
    """Generate a house number on the same street, so collisions are limited to that street."""
    street, _, number = house.rpartition(" ")
    return f"{street} {choose('123456789')}{_generate_digits(choose, len(number) - 1 + growth)}"


_GENERATORS = {
    "email": _generate_email,
    "phone": _generate_phone,
    "ipv4": _generate_ipv4,
    "ipv6": _generate_ipv6,
    "card": _generate_card,
    "iban": _generate_iban,
    "ssn": _generate_ssn,
    "dni": _generate_dni,
    "street": _generate_street,
    "house": _generate_house_number,
}
