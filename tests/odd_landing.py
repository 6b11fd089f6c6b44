"""Generate a small landing zone of edge-case rows, with every table skewed by a hot key.

All people, places and data errors are synthetic.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import samples

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_INCOME_FIELDS = dict(
    municipios="string",
    distritos="string",
    secciones="string",
    periodo="int64",
    total="string",
)
_FILE_FIELDS = dict(file_id="int64", received_at=TIMESTAMP_TYPE, file_bytes="binary")
_ANSWER_FIELDS = dict.fromkeys(
    ["sessionid", "dni", "cp", "funnel_q", "phone_token"], "string"
)
SCHEMAS = {
    "contact_log": dict(
        row_id="int64",
        **_ANSWER_FIELDS,
        answered_at=TIMESTAMP_TYPE,
        notes="string",
        spare="string",
    ),
    "income_rows": dict(row_id="int64", **_INCOME_FIELDS),
    "income_revisions": dict(
        revision_id="int64", **_INCOME_FIELDS, published_at=TIMESTAMP_TYPE
    ),
    "crime_lines": dict(report_id="int64", line_no="int64", line_text="string"),
    "contact_files": _FILE_FIELDS,
    "income_files": _FILE_FIELDS,
    "crime_files": _FILE_FIELDS,
}

VILLAGES = [(f"{8000 + 5 * i:05}", f"Aldea {i}") for i in range(12)]
PLACES = [
    *VILLAGES,
    *[("28000", "Capital")] * 8,
    ("28001", "Capital"),
    ("28002", 'Río, "El" '),
]
ANSWERS = ["Piso", "Chalet", "Alquiler", "Alarma"] * 4
ANSWERS += [
    "PISO",
    "CP",
    "Periodo",
    "new_dnis",
    "Estafas_2019",
    "a.`b`",
    " ",
    None,
    None,
]
TOTALS = [
    ".",
    "..",
    None,
    "n.d.",
    "NaN",
    "1d",
    "1e999",
    "0",
    "-1",
    " 7 ",
    "31.250",
    "3.125.000,5",
]
HEADERS = [
    (
        ";1.-Robos en vivienda;;7.-Estafas;Unnamed: 4;7.1.-Por carta;TOTAL INFRACCIONES PENALES;;",
        ";{0} 2019;{0} 2020;{0} 2020;{0} 2019;{0} 2020;{0} 2019;{0} 2020;",
    ),
    (
        " 1.-Robos en vivienda ;;7.-ESTAFAS;a_b;TOTAL INFRACCIONES PENALES",
        "Lugar;{0} 2020 ;{0} 2019;avance;{0} 2020;{0} 2019",
    ),
]


def write_landing(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every landing table as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return edge-case rows for every landing table, keyed by table name."""
    rng = random.Random(seed)
    revisions = [
        (i, *_random_income_row(rng), _random_timestamp(rng)) for i in range(-5, 150)
    ]
    reports = [
        _random_crime_report(rng, i, size) for i, size in enumerate([60, 12, 10, 0])
    ]
    reports += [
        samples.make_crime_report(";A;", ";Enero 2019;Abril 2019", "x;1;2"),
        b"cut\nshort",
    ]
    lines = [
        (report_id, 3 * line_no, text)
        for report_id, content in enumerate(reports, start=-1)
        for line_no, text in enumerate(content.decode("latin-1").splitlines())
    ]
    exports = [
        _to_csv_bytes(
            ["sessionID", "DNI", "CP", "funnel_Q"],
            [_random_answer_row(rng)[:4] for _ in range(size)],
        )
        for size in (200, 30, 0)
    ]
    header = ["Municipios", "Distritos", "Secciones", "Periodo", "Total"]
    downloads = [
        _to_csv_bytes(header, [_random_income_row(rng) for _ in range(size)])
        for size in (200, 30)
    ]
    notes = [None, "", "NA", ' a,"b"\\\n']
    return {
        "contact_log": [
            (
                i,
                *_random_answer_row(rng),
                _random_timestamp(rng),
                rng.choice(notes),
                None,
            )
            for i in range(-9, 1800, 2)
        ],
        "income_rows": [(i, *_random_income_row(rng)) for i in range(-20, 900)],
        "income_revisions": revisions + revisions[:30],
        "crime_lines": rng.sample(lines, len(lines)),
        "contact_files": _make_archive_rows(rng, exports),
        "income_files": _make_archive_rows(rng, downloads),
        "crime_files": _make_archive_rows(rng, reports),
    }


def _random_timestamp(rng: random.Random) -> datetime | None:
    timestamp = datetime(2020, 1, 1, tzinfo=UTC) + timedelta(
        minutes=15 * rng.randrange(-99, 99)
    )
    return timestamp if rng.random() < 0.9 else None


def _random_answer_row(rng: random.Random) -> tuple:
    template = rng.choice(["b'{}=='", 'b"{}"', "{}", "b'hot='", "hot", "b''"])
    session_id = template.format(rng.randrange(99))
    dni = rng.choice(["D0", "D0", None, "", *[f"D{rng.randrange(90)}"] * 4])
    postal_code = rng.choice(
        [*(code for code, _ in PLACES[2:]), None, " 28000", "8000", "28000.0"]
    )
    answer = None if postal_code == "08010" else rng.choice(ANSWERS)
    phone_token = rng.choice([None, None, f"T{rng.randrange(900)}"])
    return rng.choice([session_id] * 9 + [None]), dni, postal_code, answer, phone_token


def _random_income_row(rng: random.Random) -> tuple:
    code, name = rng.choice(PLACES)
    municipality = rng.choice([f"{code} {name}"] * 9 + [f"{code} {name} ", name, None])
    district = rng.choice([None, "X Distrito 01", "X distrito 01", "X distrito 02"])
    section = rng.choice(
        [None, "X seccion 1", *[f"X sección {rng.randrange(12):03}"] * 4]
    )
    total = rng.choice([rng.choice(TOTALS), *[str(rng.randrange(15_000, 60_000))] * 3])
    year = rng.choice([2017, 2019, 2019, 2020, 2020, None])
    if code == "08050":
        total = "."
    if code == "08055":
        section = None
    return municipality, district, section, year, total


def _random_crime_report(rng: random.Random, report_index: int, num_rows: int) -> bytes:
    type_header, period_header = HEADERS[report_index % 2]
    labels = [f"- Municipio de {name}" for _, name in PLACES[1:]]
    labels += [
        "REGIÓN DE X",
        *(f"- Municipio de {name}" for name in ("capital", "", "Aldéa")),
        "NA",
    ]
    body = io.StringIO()
    for _ in range(num_rows):
        num_cells = (
            period_header.count(";")
            + rng.choice([0] * 12 + [-3, 2])
            - period_header.endswith(";")
        )
        cells = [
            rng.choice([*range(40), "", "-", " 3 ", "1.234"]) for _ in range(num_cells)
        ]
        csv.writer(body, delimiter=";").writerow([rng.choice(labels), *cells])
    period = "Enero-junio" if report_index == 2 else "Enero-marzo"
    return samples.make_crime_report(
        type_header,
        period_header.format(period),
        *body.getvalue().splitlines(),
        "",
        ";;",
    )


def _to_csv_bytes(header: list[str], rows: list[tuple]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(
        [header, *rows, [], ["short"], ["overlong"] * 9]
    )
    return buffer.getvalue().encode("utf-8-sig")


def _make_archive_rows(rng: random.Random, contents: list[bytes]) -> list[tuple]:
    contents = [*contents, contents[1], b"", b"", b"\xff\xfe", b"other;header\n1;2"]
    received_dates = [datetime(2021, 1, day, tzinfo=UTC) for day in (1, 2)]
    return [
        (i, rng.choice(received_dates), content)
        for i, content in enumerate(contents, start=-1)
    ]
