"""Generators for small census tables that cover edge cases. All names and values are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from itertools import accumulate

from padron.sources.tables import CROPS, MACHINES

DISTRICTS = ["Norte"] * 5 + [
    "NORTE",
    "Nórte ",
    "Sur/Este",
    "_Oeste [50%]",
    "",
    "con",
    "Ñandú",
]
NUMERIC_CELLS = [
    *[None] * 12,
    *map(str, (0, 1, 2, 5, 10, 10, 12, 100, 250, 1250, 2500, 9000, 100000, 2000000)),
    "-0",
    "-3",
    "10.5",
    "2,5",
    " 12 ",
    "\t7\n",
    "7\u2028",
    ".5",
    "5.",
    "1e2",
    "+4",
    "1e999",
    "5d",
    "inf",
    "NaN",
    "1_000",
    "٣",
    "",
    " ",
    "-",
    "? ",
    "12?",
    "10 CC",
    "10cc",
    "3 1/2",
    "31/2",
    "1/2",
    "1/2 H",
    "8 1/2 CC",
    "2 CC 3 H",
    "-5 has",
    "1.234,5 H",
    "500 MC",
    "500 METROS",
    "500 mt",
    "5 m\n2.H",
    "3 cuadras",
    "4\u00a0H",
]
UNITS = [None, "H", "H", "CC", "CC", "M", "MC", "cc", " mc ", "", "cuadras"]
TENURES = [
    None,
    "",
    " P",
    "propietario",
    "P",
    "arrendatario",
    "a",
    "mediero",
    "M",
    "dueño",
    "ámbos",
    "a\u0301mbos",
    "?",
]
SURNAMES = ["Paz"] * 4 + [
    "PAZ",
    "Páz",
    "Pa\u0301z",
    "Pez",
    "Paez",
    "Sosa",
    "id.",
    "한글",
    "😀",
]
GIVEN_NAMES = ["Ana", "Ana", "Juan", "Juana", "José María", "J."]
AGES = [
    *map(str, range(0, 70, 3)),
    "14",
    "25",
    "30.0",
    "30.5",
    " 6",
    "110",
    "-1",
    "999",
    "3 meses",
    "7,5",
    "",
    None,
]


def _random_positions(rng, count):
    """Generate increasing row positions that start below zero and have gaps of varying size."""
    return accumulate(
        (rng.choice([1] * 20 + [2, 40, 10**4]) for _ in range(count - 1)), initial=-3
    )


def _random_table(rng, count, row_factory):
    return [
        {"source": rng.choice(DISTRICTS), "row_pos": pos, **row_factory(rng)}
        for pos in _random_positions(rng, count)
    ]


def _random_name(rng, surname=None):
    if rng.random() < 0.06:
        return rng.choice([None, "", " ", "\u00a0", "Paz", "\u0301"])
    separator = rng.choice([" "] * 6 + ["  ", "\t", "\u00a0", "\n"])
    suffix = rng.choice([""] * 8 + [" ", "\u00a0", "\n"])
    return (
        f"{rng.choice(GIVEN_NAMES)}{separator}{surname or rng.choice(SURNAMES)}{suffix}"
    )


def _random_numeric_cell(rng):
    return "?" if rng.random() < 0.01 else rng.choice(NUMERIC_CELLS)


def _random_farm(rng):
    if rng.random() < 0.15:
        return rng.choice(
            [{}, {"ward": "1"}, {"holder": "Ana Paz", "tenure": "P", "area": "10"}]
        )
    measures = {name: _random_numeric_cell(rng) for name in ("area", *CROPS, *MACHINES)}
    return {
        "ward": "?",
        "holder": _random_name(rng),
        "tenure": rng.choice(TENURES),
        "unit": rng.choice(UNITS),
        **measures,
    }


def _deliveries(rng):
    start = datetime(2024, 3, 1, 23, 30, tzinfo=timezone.utc)
    feed = []
    for delivery_id in rng.sample(range(100), 12):
        source = rng.choice(["Norte", "Sur/Este", "Nuevo", "Ñandú"])
        base_saved_at = start + timedelta(hours=rng.randrange(3))
        for pos in range(-3, rng.randrange(40)):
            saved_at = base_saved_at + timedelta(hours=rng.random() < 0.03)
            delay = timedelta(
                hours=rng.choice([0, 24, 24, 500]), microseconds=rng.randrange(2)
            )
            feed.append(
                {
                    "delivery_id": delivery_id,
                    "source": source,
                    "row_pos": pos,
                    "saved_at": saved_at,
                    "received_at": saved_at + delay,
                    **_random_farm(rng),
                }
            )
    feed.append(
        {
            "delivery_id": 100,
            "source": "con",
            "row_pos": 0,
            "saved_at": start,
            "received_at": start,
        }
    )
    feed += rng.sample(feed, 30)
    return rng.sample(feed, len(feed))


def _random_legacy_headers(rng):
    base_header = [
        "Titular",
        "La explota",
        "Extensión",
        "Medida",
        "Rastrillos",
        "Arados",
        "Frutales",
        "Trigo",
        "Maíz",
        "Lino",
        "Cebada",
        "Alfalfa",
        "Papas",
        "Porotos",
        "Maní",
        "Tabaco",
        "Viña",
        "Huerta de consumo",
        "Otros",
        "Bombas",
    ]
    headers = {
        "Norte": ["Cuartel", *base_header],
        "NORTE": [
            *base_header[:3],
            "CUARTEL",
            *base_header[3:7],
            " trigo ",
            "Trigo",
            None,
            "MAIZ",
            "cuartel",
            *base_header[11:],
        ],
        "Nórte ": ["Cuartel ", *base_header],
        "Sur/Este": ["Trigo", *base_header[1:4], *rng.sample(base_header[4:], 9)],
        "_Oeste [50%]": base_header[:3],
        "": base_header[:2],
        "con": [],
        "Sin líneas": base_header,
    }
    return [{"source": source, "header": header} for source, header in headers.items()]


def _random_legacy_rows(rng, headers):
    ward_indices = {
        row["source"]: [
            i for i, text in enumerate(row["header"]) if "cuartel" in str(text).lower()
        ]
        for row in headers
    }
    rows = _random_table(rng, 400, lambda _: {})
    for row in rows:
        cells = [
            _random_name(rng),
            rng.choice(TENURES),
            _random_numeric_cell(rng),
            rng.choice(UNITS),
            *(_random_numeric_cell(rng) for _ in range(20)),
        ]
        for index in ward_indices.get(row["source"], []):
            cells.insert(index, "?")
        row["cells"] = cells[: rng.choice([0, 3, 9, 15, 30, 30, 30])]
    return rows


def _random_parcel(rng):
    return {
        "photo": rng.choice([None, "", "IMG_1"]),
        "district": rng.choice([None, " ", "Solo 1914", *DISTRICTS]),
        "last_name": rng.choice([None, None, "-", "", "Paz Ana", *SURNAMES]),
        "first_name": rng.choice([None, None, "-", "", *GIVEN_NAMES]),
        "surface_m2": rng.choice(
            [
                None,
                "s/d",
                "inf",
                "2,5",
                "-50000",
                "10040",
                "10050",
                "10150",
                "33300",
                "33400",
                " 100000 ",
                "1.2E+07",
                "50000000",
                str(rng.randrange(10**7)),
                str(rng.randrange(10**5)),
            ]
        ),
        "prop": rng.choice([None, "P", "P", "E", "e", "E "]),
    }


def _random_person(rng):
    answers = [None, "si", "si", "no", "no", "Si", "sí"]
    return {
        "district": rng.choice([None, "aggregated_counts", *DISTRICTS]),
        "setting": rng.choice([None, "Rural", "Rural", "Rural", "rural", "Urbana"]),
        "profession": rng.choice(
            [
                None,
                None,
                "",
                " ",
                "Agricultor",
                "CHACARERO",
                "estanciero ",
                "PEÓN",
                "peón",
                "peon",
            ]
        ),
        "birthplace": rng.choice([None, "", "Italia", "italia", "España", "Argentina"]),
        "age": rng.choice(AGES),
        "sex": rng.choice([None, "Mujer", "Mujer", "Varón", "Varón", "varón"]),
        "literate": rng.choice(answers),
        "in_school": rng.choice(answers),
    }


def roll(rng, source, count, stay=0.8, gaps=True):
    """Generate a roll with many mothers, where a surname repeats on the next line with probability ``stay``."""
    rows, surname = [], "Paz"
    for pos in _random_positions(rng, count) if gaps else range(count):
        is_irregular = rng.random() > stay
        surname = (
            rng.choice(SURNAMES) if is_irregular and rng.random() < 0.5 else surname
        )
        rows.append(
            {
                "source": source,
                "row_pos": pos,
                "name": _random_name(rng) if is_irregular else f"Ana {surname}",
                "sex": rng.choice(
                    ["Female", "Female", "Female", "Male", "Male", "F", None]
                ),
                "marital_status": rng.choice(
                    ["Married", "Married", "Single", "Single", "Widowed", None]
                ),
                "age": (
                    rng.choice(AGES)
                    if is_irregular
                    else str(int(rng.expovariate(1 / 15)))
                ),
                "children": rng.choice([None, None, "0", "1", "3", "31", "no"]),
            }
        )
    return rows


def _make_roll_with_duplicates(rng, source):
    """Generate a roll with a long page entered twice, a short page three times, and one line many times."""
    page = roll(rng, source, 90)
    rows = [
        *page,
        *page[10:80],
        {},
        *page[:5],
        {},
        *page[:6],
        *page[85:89],
        *[page[3]] * 14,
    ]
    return [
        {**row, "source": source, "row_pos": pos}
        for row, pos in zip(rows, _random_positions(rng, len(rows)))
    ]


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)
    headers = _random_legacy_headers(rng)
    return {
        "farm_returns": [
            *_random_table(rng, 600, _random_farm),
            {"source": "Ilegible", "row_pos": 0, "holder": "Ana", "area": "?"},
            {
                "source": "Sin tierra",
                "row_pos": 7,
                "holder": "Ana",
                "tenure": "P",
                "area": "0",
            },
            {"source": "En blanco", "row_pos": 0},
        ],
        "farm_deliveries": _deliveries(rng),
        "legacy_headers": headers,
        "legacy_rows": _random_legacy_rows(rng, headers),
        "parcels": [
            *_random_table(rng, 700, _random_parcel),
            {"source": "Vacío", "row_pos": 0, "surface_m2": "5"},
            {"source": "Sin nombres", "row_pos": 0, "surface_m2": "50000"},
            {
                "source": "Un dueño",
                "row_pos": 0,
                "last_name": "Paz",
                "surface_m2": "50000",
            },
        ],
        "persons": [
            *_random_table(rng, 700, _random_person),
            {
                "source": "Otro",
                "row_pos": 0,
                "district": "Sin niños",
                "setting": "Rural",
                "age": "40",
            },
        ],
        "roll_lines": [
            *roll(rng, "Norte", 400),
            *roll(rng, "Sur/Este", 300, stay=0.99),
            *roll(rng, "Ñandú", 50, gaps=False),
            *roll(rng, "con", 1),
            *_make_roll_with_duplicates(rng, "Repetido"),
        ],
    }
