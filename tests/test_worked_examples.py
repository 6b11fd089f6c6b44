"""Query tests on small synthetic datasets with hand-calculated expected results.

Municipalities A and B tie on income in 2019, and A and C in 2020. B has no amount in 2020, C shares
its name with another municipality, D has no crime row, and A has two.
"""

from datetime import UTC, datetime
from math import sqrt

import pytest

from comarca.plans.namesakes import resolve_namesakes
from comarca.queries.catalog import QUERIES
from tests import samples
from tests.helpers import assert_rows
from tests.odd_landing import write_landing

HOMES = "Robos_en_vivienda"
NIGHTS = "1.-De_noche"
TOTAL = "TOTAL_INFRACCIONES_PENALES"


def timestamp_at(minute):
    return None if minute is None else datetime(2020, 1, 1, 0, minute, tzinfo=UTC)


def income_rows(*records):
    return [
        (
            row_id,
            label,
            district and f"distrito {district}",
            section and f"sección {section}",
            *rest,
        )
        for row_id, (label, district, section, *rest) in enumerate(records, start=1)
    ]


def crime_lines(*reports):
    return [
        (report_id, line_no, text)
        for report_id, lines in enumerate(reports, start=1)
        for line_no, text in enumerate(
            [*samples.PREAMBLE, *lines, *samples.FOOTER], start=1
        )
    ]


def contact_log(*answers):
    return [
        (row_id, *answer, None, timestamp_at(minute), None, None)
        for row_id, (*answer, minute) in enumerate(answers, start=1)
    ]


TABLES = {
    "income_rows": income_rows(
        ("28001 A", 1, 1, 2019, "10"),
        ("28001 A", 1, 2, 2019, "30"),
        ("28001 A", None, None, 2019, "."),
        ("28001 A", 1, 1, 2020, "20"),
        ("28001 A", 1, None, 2020, "40"),
        ("28002 B", 1, 1, 2019, "20"),
        ("28002 B", 1, 1, 2020, None),
        ("08003 C", 1, 1, 2019, "50"),
        ("08003 C", None, None, 2020, "30"),
        ("08004 C", None, None, 2019, "n.d."),
        ("28005 D", None, None, 2020, "0"),
        ("Sin código", None, None, 2019, "99"),
        ("28001 A", None, None, 2017, "5"),
    ),
    "crime_lines": crime_lines(
        [
            ";1.-Robos en vivienda;;1.1.-De noche;TOTAL INFRACCIONES PENALES;Unnamed: 5;",
            ";T1 2019;T1 2020;T1 2019;T1 2019;T1 2020;",
            "REGIÓN X;9;;1;20;9;",
            "- Municipio de A;4;2;1;4;3;",
            "- Municipio de B;0;2;;6;2;",
            "- Municipio de C;4;n.d.;;4;1;",
            "- Municipio de A ;7;;;7;;",
            "- Municipio de d",
        ],
        [";Robos;", ";Enero 2019;Abril 2019", "- Municipio de D;1;2"],
    ),
    "contact_log": contact_log(
        ("b'S1=='", "X", "28001", "Piso", 0),
        ("S1", "X", "28001", "Alarma", 0),
        ("S1", "X", "28001", "Alarma", 1),
        ("S2", "X", "28001", "Chalet", None),
        ("S3", None, "28001", "Piso", 2),
        ("S3", "Y", "28001", "Piso", 3),
        ("S4", "Y", "28002", None, 4),
        (None, "Z", " 28002", "Alquiler", 5),
        (None, "Z", "8003", None, None),
        (None, "Z", "28005", None, None),
        (None, None, None, None, None),
    ),
    "crime_files": [
        (
            file_id,
            timestamp_at(file_id),
            samples.make_crime_report(
                ";Robos", f";Enero-{month} 2020", f"- Municipio de A;{cases}"
            ),
        )
        for file_id, (month, cases) in enumerate(
            [("marzo", 5), ("junio", 9), ("junio", 4), ("diciembre", 12)]
        )
    ],
}


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_landing(tmp_path, tables))


def test_outliers_must_exceed_five_mads_in_groups_of_at_least_five(query):
    groups = [
        (10, 11, 12, 13, 18),
        (10, 11, 12, 13, 17),
        (1, 1, 1, 1, 99),
        (1, 2, 3, 99, "."),
    ]
    records = [
        ("28001 A", None, None, year, str(x))
        for year, group in enumerate(groups)
        for x in group
    ]
    outliers_df = query("income_outliers", income_rows=income_rows(*records))
    assert_rows(outliers_df, [(5, "A", "28001", 0, 18.0, 12.0, 1.0)])


def test_answer_share_correlates_more_with_burglary_when_controlling_for_income(query):
    areas = [(1, "10", "Chalet", 1), (2, "10", "Piso", 3), (3, "20", "Chalet", 2)]
    areas += [(4, "20", "Piso", 6)]
    header = [";1.-Robos en vivienda;TOTAL INFRACCIONES PENALES", ";T1 2019;T1 2019"]
    correlations_df = query(
        "property_crime_correlation",
        income_rows=income_rows(
            *((f"2800{n} {n}", 1, 1, 2019, amount) for n, amount, *_ in areas)
        ),
        crime_lines=crime_lines(
            header
            + [f"- Municipio de {n};{burglaries};9" for n, *_, burglaries in areas]
        ),
        contact_log=contact_log(
            *(("s", "X", f"2800{n}", answer, 0) for n, _, answer, _ in areas)
        ),
    )
    assert_rows(
        correlations_df.filter("answer IN ('Piso', 'Chalet', 'Perro')"),
        [
            ("Piso", 2019, 4, 3 / sqrt(14), 3 / sqrt(10)),
            ("Chalet", 2019, 4, -3 / sqrt(14), -3 / sqrt(10)),
            ("Perro", 2019, 4, None, None),
        ],
    )


def test_amount_repair_infers_number_format_from_municipality(query):
    raw_amounts = [("A", "30000"), ("A", "31.250"), ("A", "31.250,5"), ("A", ".")]
    raw_amounts += [("B", "30"), ("B", "31.250"), ("C", "31.250")]
    records = [
        (f"28001 {name}", None, None, 2019, amount) for name, amount in raw_amounts
    ]
    assert_rows(
        query("repair_income_amounts", income_rows=income_rows(*records)),
        [
            (1, 30000.0, 30000.0, "plain"),
            (2, 31.25, 31250.0, "spanish"),
            (3, None, 31250.5, "spanish"),
            (4, None, None, None),
            (5, 30.0, 30.0, "plain"),
            (6, 31.25, 31.25, "plain"),
            (7, 31.25, 31250.0, "spanish"),
        ],
    )


def test_contact_profile_normalizes_postal_codes_ids_and_answers_before_counting(query):
    dirty_records = [
        ("x ", "8001", " piso"),
        ("X", "08001.0", "PISO"),
        ("Y", " 08001", "otro"),
    ]
    dirty_records += [("Z", "801", "Piso"), ("Z", "28000.0", None)]
    log_rows = contact_log(*(("s", *record, 0) for record in dirty_records))
    profile_df = query("repaired_contact_profile", contact_log=log_rows)
    counts_df = profile_df.select("cp", "total_dnis", "piso", "chalet")
    assert_rows(counts_df, [("08001", 2, 1, 0), ("28000", 1, None, None)])
