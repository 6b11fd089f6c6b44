"""Reference data for personal names: given names, titles and per-script alphabets."""

import unicodedata
from typing import NamedTuple

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    ("LATIN", FEMALE): (
        "Alice Ana Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Hannah "
        "Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria María Marie "
        "Marta Mary Monika Nathalie Olivia Patricia Petra Sabine Sarah Sofía Sophie Susan Ursula"
    ),
    ("LATIN", MALE): (
        "Alejandro Andreas Andrew Antonio Carlos Charles Daniel David Diego Francisco François "
        "George Hans Henry Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Luis "
        "Manuel Matthew Michael Miguel Nicolas Pablo Paul Peter Pierre Richard Robert Stefan "
        "Thomas William Wolfgang"
    ),
    (
        "CYRILLIC",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "CYRILLIC",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Пётр Сергей",
    ("GREEK", FEMALE): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "GREEK",
        MALE,
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος",
}

# Honorifics, keyed by the gender they imply.
TITLES = {
    FEMALE: "Doña Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta госпожа Госпожа κυρία Κυρία",
    MALE: "Herr Herrn Monsieur Mr Señor Sr господин Господин κύριος Κύριος",
    UNKNOWN: "Dr Mx Prof",
}

# Gendered surname suffixes, as (female, male) pairs.
SURNAME_ENDINGS = (
    ("ова", "ов"),
    ("ева", "ев"),
    ("ина", "ин"),
    ("ская", "ский"),
    ("οπούλου", "όπουλος"),
    ("ova", "ov"),
    ("ska", "ski"),
)


class Alphabet(NamedTuple):
    """Letters for generating synthetic words, and the given-name suffix for each gender."""

    consonants: str
    vowels: str
    female_ending: str
    male_ending: str


ALPHABETS = {
    "LATIN": Alphabet("bdfgklmnprstvz", "aeiou", "a", "o"),
    "CYRILLIC": Alphabet("бвгдзклмнпрст", "аеиоу", "а", "ий"),
    "GREEK": Alphabet("βγδζκλμνπρτφ", "αεηιο", "α", "ος"),
}

GENDER_BY_NAME = {
    name.lower(): gender
    for (_, gender), names in GIVEN_NAMES.items()
    for name in names.split()
}
GENDER_BY_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles.split()
}


def get_script(letter: str) -> str:
    """Return the first word of the letter's Unicode name, such as LATIN, CYRILLIC or CJK."""
    return unicodedata.name(letter, "LATIN").partition(" ")[0]


def stem_surname(surname: str) -> str:
    """Strip any gendered suffix from a surname, leaving the stem shared by family members."""
    endings = (ending for forms in SURNAME_ENDINGS for ending in forms)
    ending = next(
        (ending for ending in endings if surname[2:].lower().endswith(ending)), ""
    )
    return surname[: len(surname) - len(ending)]
