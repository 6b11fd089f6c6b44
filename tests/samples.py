"""A small delivery of each source. All places, persons and figures are made up for the tests."""

PREAMBLE = ["Informe trimestral", "Datos de ejemplo", "", "Unidades: hechos", ";;;;;"]
FOOTER = ["", "Notas:", "nota 1", "nota 2;1;1;1;1;", "", "Fuente:", "inventada"]


def make_crime_report(*lines: str, ending: str = "\n") -> bytes:
    """Build a Latin-1 encoded crime report from the given header and body lines."""
    return "".join(line + ending for line in [*PREAMBLE, *lines, *FOOTER]).encode(
        "latin-1"
    )


CRIME = make_crime_report(
    ";1.-Robos con fuerza;;5.1.-Daños leves;;",
    ";Enero-marzo 2019;Enero-marzo 2020;Enero-marzo 2019;Enero-marzo 2020;",
    "REGIÓN;100;90;50;40;",
    "- Municipio de Álamo ;10;12;1;2;",
    "- Municipio de Brezal;20;18;;4;",
    "- Municipio de Cañada;5;6;0;1;",
    "- Municipio de dehesa;7;8;2;2;",
)

CONTACT = """\
sessionID;DNI;CP;funnel_Q;vacia
b'QUJD==';A;28001;Chalet;
b'QUJE=';A;28001;Chalet;
b'QUJF';A;28001;Piso;
plain;B;28001;Piso;
b'QQ=Q=';C;28001;;
b'QUJH';D;28002;;
b'QUJI';;28003;Piso;
b'QUJJ';A;28099;Chalet;
""".encode()

INCOME = """\
Municipios;Distritos;Secciones;Periodo;Total
28001 Álamo;;;2019;100
28001 Álamo;Álamo distrito 01;;2019;200
28001 Álamo;Álamo distrito 01;Álamo sección 01001;2019;.
28001 Álamo;Álamo distrito 01;Álamo sección 01002;2019;..
28001 Álamo;;;2020;300
28001 Álamo;;;2018;9999
28002 Brezal;;;2019;n.d.
28002 Brezal;;;2020;400
28003 Cañada;;;2019;500
28003 Cañada;Cañada distrito 02;;2019;
28004 Cañada;;;2019;700
28005 Dehesa;;;2019;32.500
Sin código;;;2019;8000
""".encode("utf-8-sig")
