"""Surrogates for personal data. All persons, addresses and numbers are made up for the test."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from comarca.llm import queries
from comarca.llm.entities import find_mentions
from comarca.llm.names import GENDER_BY_NAME, get_script
from comarca.llm.stand_ins import generate_surrogate, luhn_checksum, format_surrogate
from tests.helpers import collect_rows

SECRET = "made up for the test"
EXAMPLES = {
    "Ann.Lee+7@Mail.example.com": "email",
    "иван@пример.рф": "email",
    "用户@example.org": "email",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+34 600 00 00 00": "phone",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:370": "ipv6",
    "4111 1111 1111 1111": "card",
    "4111111111111112": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "000-12-3456": "ssn",
    "00000000-T": "dni",
}


def shape(text):
    return [
        (c.isupper(), get_script(c)) if c.isalpha() else c.isdigit() or c for c in text
    ]


@pytest.mark.parametrize(("written", "kind"), EXAMPLES.items())
@given(secret=st.binary(min_size=1))
def test_surrogate_preserves_kind_and_format(written, kind, secret):
    ((start, end, detected_kind, value, gender),) = find_mentions(
        text := f"See {written}."
    )
    surrogate = format_surrogate(
        text[start:end],
        kind,
        generate_surrogate(secret, kind, value, gender, attempt=0),
    )
    (surrogate_mention,) = find_mentions(text[:start] + surrogate + text[end:])
    assert detected_kind == kind and surrogate_mention[:3] == (start, end, kind)
    assert kind == "ipv6" or shape(surrogate) == shape(text[start:end])
    assert kind != "card" or luhn_checksum(surrogate_mention.value) == luhn_checksum(
        value
    )


@pytest.mark.parametrize(
    "text",
    [
        "Version 1.2.3.4.5 of 2020-01-31 at 12:30:45 costs 1 000 000 or 3.14159265358979323.",
        "Order 00000000A, account GB00 WEST 1234 5698 7654 32, host 256.1.1.1, a@b, @handle",
        "Wall Street rose 12 points, the Calle Mayor was full, and sie ging weg 3 mal.",
        "The Mark Will Rose In May. Annabelle drank Dr pepper with id a4111111111111111f.",
    ],
)
def test_ignores_non_pii_numbers_and_capitalized_words(text):
    assert find_mentions(text) == []


@pytest.mark.parametrize(
    ("text", "values"),
    [
        ("Dr. O'Brien and Prof. Dr. J. van Houten", ["o'brien", "houten"]),
        ("José de la Peña Ruiz-Gil called", ["josé", "peña", "ruiz-gil"]),
        ("пришла госпожа Белкина", ["белк"]),
    ],
)
def test_detects_names_after_titles_initials_and_particles(text, values):
    assert [mention.value for mention in find_mentions(text)] == values


@pytest.mark.parametrize(
    ("text", "house"),
    [
        ("at 221B Old George Street.", "old george 221"),
        ("en la calle de Antonio Brezal, 5", "antonio brezal 5"),
        ("au 12, rue des Tilleuls-Bleus", "tilleuls-bleus 12"),
        ("in der Möwenstraße 7a", "möwen 7"),
    ],
)
def test_detects_street_addresses_in_four_formats(text, house):
    values_by_kind = {mention.kind: mention.value for mention in find_mentions(text)}
    assert values_by_kind == {"street": house.rpartition(" ")[0], "house": house}


def test_replaces_pii_and_preserves_other_text(spark, data_dir):
    pii_pattern = re.compile(
        r"\S+@\S+|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b"
    )
    docs = dict(
        collect_rows(
            queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    rows = collect_rows(queries.surrogate_texts(spark, data_dir))
    assert len(rows) == len(docs) and any(count for *_, count in rows)
    for doc_id, text, count in rows:
        original_pii = pii_pattern.findall(docs[doc_id])
        assert count == len(original_pii) and not set(original_pii) & set(
            pii_pattern.findall(text)
        )
        assert pii_pattern.sub("", text) == pii_pattern.sub("", docs[doc_id])
