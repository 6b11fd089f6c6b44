"""Test connected components and fuzzy matching against brute force. All names are synthetic."""

import random
import unicodedata
from functools import cache
from comarca.audits.joins import suggest_matches
from comarca.queries import analyses, audits, cleaning
from comarca.sources.landing import LandingZone
from tests.helpers import assert_rows, collect_rows


def connected_components(pairs):
    """Map each node to its connected component by merging the sets that share a link key."""
    components = {node: {node} for node, _ in pairs if node is not None}
    first_node_by_key = {}
    for node, link_key in pairs:
        if node is not None and link_key is not None:
            merged = (
                components[node]
                | components[first_node_by_key.setdefault(link_key, node)]
            )
            components.update(dict.fromkeys(merged, merged))
    return components


@cache
def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def expected_suggestions(unmatched):
    def normalize_name(name):
        decomposed = unicodedata.normalize("NFD", name)
        return "".join(c for c in decomposed if not unicodedata.combining(c)).lower()

    candidates = [name for name, side, _ in unmatched if side == "income"]
    for name in (name for name, side, _ in unmatched if side == "crime"):
        scored = sorted(
            (edit_distance(normalize_name(name), normalize_name(other)), other)
            for other in candidates
        )
        best = [pair for pair in scored if pair[0] == scored[0][0] <= 2]
        yield (
            (name, best[0][1], best[0][0], len(best)) if best else (name, None, None, 0)
        )


def test_households_match_connected_components(spark, data_dir):
    components = connected_components(
        collect_rows(
            LandingZone(spark, data_dir).contact_log().select("dni", "phone_token")
        )
    )
    expected = [
        (dni, min(component), len(component)) for dni, component in components.items()
    ]
    assert_rows(analyses.link_households(spark, data_dir), expected)


def test_area_keys_match_connected_components_of_codes_and_names(spark, data_dir):
    parsed_df = (
        cleaning.parse_income_geography(spark, data_dir)
        .select("cp", "municipios")
        .dropna()
    )
    pairs = {(code, name.strip()) for code, name in collect_rows(parsed_df)}
    area_codes = connected_components(pairs)
    area_names = {
        code: {name for other, name in pairs if other in area_codes[code]}
        for code in area_codes
    }
    expected = [
        (cp, name, min(area_codes[cp]), len(area_codes[cp]), len(area_names[cp]))
        for cp, name in pairs
    ]
    assert_rows(analyses.link_area_keys(spark, data_dir), expected)


def test_name_suggestions_match_brute_force(spark, data_dir):
    unmatched = collect_rows(audits.unmatched_municipalities(spark, data_dir))
    assert_rows(
        audits.suggest_name_matches(spark, data_dir), expected_suggestions(unmatched)
    )
