"""Small test corpora. All texts are synthetic."""

import random
import re
import string

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for output or temporary columns.
CONFLICTING_COLUMN_NAMES = "key size copy times rows number draw score rule edits text_key address _salt".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 3000) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    ranks = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("tanremiols"[int(digit)] for digit in str(rank)) for rank in ranks
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct `width`-word shingles; a shorter non-empty text is a single shingle."""
    words = split_words((text or "").translate(_TO_LOWER))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(a: set, b: set) -> float:
    """Return the Jaccard similarity of two sets."""
    return len(a & b) / max(len(a | b), 1)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, empty and very long texts, and duplicate IDs and rows."""
    rng = random.Random(0)
    duplicate_row = (7, generate_text(rng, 30), "b")
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n\x0b\x0c\r", None),
        (4, "one", None),
        (5, generate_text(rng, 120_000), "a"),
        (6, "x" * 200_000, "b"),
        duplicate_row,
        duplicate_row,
        (7, generate_text(rng, 40), "b"),
        (None, generate_text(rng, 25), "a"),
        (None, None, None),
        (8, "Ñandú 𝔟old\u00a0word\0 Σ", "ñ"),
    ]
