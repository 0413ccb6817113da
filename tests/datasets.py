"""Source rows for the tests. All names, values and corrupted readings are synthetic."""

from __future__ import annotations

import datetime as dt
import math
import random

from tests.support import day

MAR_28 = day(26)
MAR_29 = day(27)
MAR_30 = day(28)
APR_1 = day(30)

# Small enough to compute every expected result by hand.
WORKED_EXAMPLE = {
    "covid19_basic_differences": [
        (MAR_28, "Czechia", 100),
        (MAR_30, "Czechia", 150),
        (APR_1, "Czechia", -4),
        (MAR_28, "Austria", 201),
        (MAR_29, "Austria", None),
        (MAR_28, "Zeroland", 7),
        (MAR_28, "Cruise Ship", 7),
    ],
    "covid19_tests": [
        (MAR_28, "Czechia", "tests performed", 1000),
        (MAR_28, "Czechia", "people tested", 800),
        (MAR_30, "Czechia", "tests performed", 1200),
        (MAR_28, "Austria", "tests performed", 500),
        (MAR_28, "Austria", "people tested", 500),
        (MAR_28, "Cruise Ship", "tests performed", 50),
    ],
    "lookup_table": [
        ("Czechia", "CZE", None, 10000),
        ("Austria", "AUT", None, 20000),
        ("Austria", "AUT", "Tyrol", 500),
        ("Zeroland", "ZRO", None, 0),
    ],
    "countries": [
        ("Czech Republic", "CZE", "Praha", 79.0, 135.0, 43.0),
        ("Austria", "AUT", "Wien", 81.0, 106.0, 44.0),
    ],
    "economies": [
        ("Czech Republic", 2017, None, 10400, 26.0, 3.5),
        ("Czech Republic", 2018, None, 10450, 25.0, 3.3),
        ("Czech Republic", 2019, None, 10480, None, 3.2),
        ("Czech Republic", 2020, 210000000.0, 10500, None, None),
        ("Austria", 2020, 1000000000.0, 21000, None, None),
    ],
    "life_expectancy": [
        ("Czech Republic", "CZE", 1965, 70.25),
        ("Czech Republic", "CZE", 2015, 78.75),
        ("Austria", "AUT", 2015, 81.25),
    ],
    "religions": [
        ("Czech Republic", 2020, "Christianity", 2000),
        ("Czech Republic", 2020, "Unaffiliated", 8500),
        ("Czech Republic", 2010, "Christianity", 2500),
        ("Austria", 2020, "Christianity", 15000),
        ("Atlantis", 2020, "Other", 10),
    ],
    "weather": [
        (MAR_28, "Prague", "03:00", "-2 °c", "40 km/h", "0.0 mm", "90%"),
        (MAR_28, "Prague", "06:00", "1 °c", "9 km/h", "0.3 mm", "80%"),
        (MAR_28, "Prague", "18:00", "6 °c", "12 km/h", None, "61%"),
        (MAR_28, "Prague", "21:00", "3 °c", "10 km/h", "0.0 mm", "70%"),
        (MAR_28, "Vienna", "21:00", "4 °c", "5 km/h", "0.0 mm", "50%"),
        (MAR_28, None, "12:00", "30 °c", "99 km/h", "5.0 mm", "10%"),
    ],
}

_COUNTRY_NAMES = [
    "Czelvania",
    "CZErulia",
    "Ábrenor",
    'Isle "Tor", North',
    "",
    "Zo𝔯via",
    "Zoｒvia",
    "Long " + "and longer " * 30,
    *(f"Land {letter}" for letter in "ABCDEF"),
]
_UNMATCHED_NAMES = [
    "czelvania",
    "Czelvania ",
    " Czeb",
    "Abrenor",
    "Ship",
    "Lung " + "and longer " * 30,
]
_CAPITALS = [
    "Praha",
    "Wien",
    "Port Ash",
    "Port Ash",
    "port ash [old]",
    "Mirefeld",
    "",
    "Nowhere",
]
_CITIES = ["Prague", "Vienna", "Port Ash", "PORT ASH", "Mirefield", ""]
_EDGE_CASE_TIMES = ["9:00", "18:00:00", "24:00", "12:30", "06:00\n", ""]
_EDGE_CASE_NUMBERS = [
    "+7",
    "-0",
    "1.005",
    "-2.675",
    " 4 ",
    "007",
    "-99",
    "999",
    "12,5",
    ".5",
    "5.",
]
_MALFORMED_VALUES = [
    "",
    " ",
    "n/a",
    "NaN",
    "1e2",
    "2 °C",
    "9 mph",
    "0 mm",
    "٣",
    "3\n",
    "\t3",
]
_MALFORMED_VALUES += ["1%2%", "4 °c °c"]
_DAY_OFFSETS = [*range(-3, 62), 200, 201, 290]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Return all tables with nulls, duplicates, conflicts, ties, malformed text and a skewed key."""
    rng = random.Random(seed)
    tables = {
        **_generate_country_tables(rng),
        "covid19_basic_differences": _generate_cases(rng),
        "covid19_tests": _generate_tests(rng),
        "weather": _generate_weather(rng),
    }
    dirty_tables = {name: _add_dirty_rows(rows, rng) for name, rows in tables.items()}
    return {**dirty_tables, "case_revisions": _generate_revisions(rng)}


def _add_dirty_rows(rows: list[tuple], rng: random.Random) -> list[tuple]:
    """Add exact duplicates, rows with nulls, and rows whose last value comes from another row."""
    dirty_rows = [(None,) * len(rows[0])]
    for row in rng.sample(rows, len(rows) // 10 + 2):
        null_index = rng.randrange(len(row))
        dirty_rows += [
            rng.choice(rows),
            (*row[:null_index], None, *row[null_index + 1 :]),
        ]
        dirty_rows.append((*rng.choice(rows)[:-1], row[-1]))
    return rng.sample(rows + dirty_rows, len(rows) + len(dirty_rows))


def _generate_cases(rng: random.Random) -> list[tuple]:
    rows = [(day(5), "Land A", rng.choice([3, 3, 4])) for _ in range(300)]
    for name in _COUNTRY_NAMES + _UNMATCHED_NAMES:
        peak = rng.randrange(60)
        gap_start = rng.randrange(60)
        for offset in _DAY_OFFSETS if name in _COUNTRY_NAMES else _DAY_OFFSETS[:9]:
            count = round(
                300 * math.exp(-(((offset - peak) / 12) ** 2)) * rng.uniform(0.5, 1.5)
            )
            if (
                rng.random() < 0.92
                and not gap_start <= offset < gap_start + len(name) % 9
            ):
                rows.append(
                    (day(offset), name, rng.choice([count] * 20 + [0, -400, 2000]))
                )
    return rows


def _generate_tests(rng: random.Random) -> list[tuple]:
    return [
        (day(offset), name, entity, rng.choice([0, -5, 500, 500, rng.randrange(5000)]))
        for name in [*_COUNTRY_NAMES[::2], "Ship"]
        for entity in ["people tested", "swabs", None]
        for offset in range(-6, 60)
        if rng.random() < 0.3
    ]


def _generate_country_tables(rng: random.Random) -> dict[str, list[tuple]]:
    lookup = []
    countries = []
    economies = []
    life_expectancy = []
    religions = []
    for index, name in enumerate(_COUNTRY_NAMES):
        code, alias = f"C{index}", name if index % 3 else f"Republic of {name}"
        lookup_population = {11: 0, 12: None, 13: -40000}.get(
            index, rng.choice([20000, 800000, 1234567])
        )
        lookup.append((name, code, None, lookup_population))
        lookup += [
            (name, code, region, rng.randrange(9000))
            for region in ["", "East"][: index % 3]
        ]
        profile = [round(rng.uniform(20, 90), 3) for _ in range(3)]
        countries.append((alias, code, _CAPITALS[index % len(_CAPITALS)], *profile))
        for year in [2016, 2018, 2019, 2020]:
            gdp = rng.choice([201.0, 2.01, 0.0, 3.7e12])
            population = rng.choice([200, 2, 0, 91234, 7])
            gini, mortality = (
                rng.choice([None, rng.randrange(20, 60) / 1.0]) for _ in range(2)
            )
            economies.append((alias, year, gdp, population, gini, mortality))
        for year in rng.sample([1965, 1965, 1990, 2015, 2015], 3):
            life_expectancy.append(
                (alias, code, year, rng.choice([60.0, 61.005, 70.125, 78.3]))
            )
        for year in [2010, 2020]:
            for religion in rng.sample(
                ["Lantern", "Tide", "", "None stated"], index % 3
            ):
                religions.append(
                    (alias, year, religion, rng.choice([0, 201, 10000, 700000]))
                )
    life_expectancy += [
        (f"Old {i}", f"X{i + j}", 1950, 50.0) for i in range(9) for j in (0, 1)
    ]
    life_expectancy += [
        ("Old 0", "C1", 1965, 41.5),
        ("C2", "X20", 1950, 50.0),
        ("Codeless", None, 1965, 44.0),
    ]
    lookup += [("Land Z", "C3", None, 5000), ("Land B", "C0", None, 20000)]
    return {
        "lookup_table": lookup,
        "countries": countries,
        "economies": economies,
        "life_expectancy": life_expectancy,
        "religions": religions,
    }


def _generate_weather(rng: random.Random) -> list[tuple]:
    def generate_reading(valid_value: object, unit: str) -> str:
        edge_cases = [
            rng.choice(_EDGE_CASE_NUMBERS) + unit,
            rng.choice(_MALFORMED_VALUES),
        ]
        return rng.choice([f"{valid_value}{unit}"] * 12 + edge_cases)

    return [
        (
            day(offset),
            city,
            rng.choice([f"{hour:02d}:00"] * 15 + [rng.choice(_EDGE_CASE_TIMES)]),
            generate_reading(rng.randrange(-9, 14), " °c"),
            (
                "20 km/h"
                if city == "Vienna"
                else generate_reading(rng.randrange(60), " km/h")
            ),
            generate_reading(rng.choice(["0.0"] * 9 + ["1.2"]), " mm"),
            generate_reading(rng.randrange(101), "%"),
        )
        for city in _CITIES
        for offset in _DAY_OFFSETS
        for hour in range(0, 24, 3)
        if rng.random() < 0.35
    ]


def _generate_revisions(rng: random.Random) -> list[tuple]:
    # The start timestamp falls in the daylight saving time gap in many time zones.
    start = dt.datetime(2021, 3, 28, 2, 10)
    rows = [
        (
            revision_id,
            start
            + dt.timedelta(
                minutes=30 * rng.randrange(70), microseconds=rng.randrange(2)
            ),
            rng.choice([None, day(100), *map(day, range(2, 9))]),
            rng.choice(
                [None, "Ship", "Newland", "Land A", "Land A", *_COUNTRY_NAMES[:3]]
            ),
            rng.choice(["set"] * 8 + ["withdraw"] * 3 + ["SET", "review", None]),
            rng.choice([None, 5, 5, -2, 800]),
        )
        for revision_id in range(300)
    ]
    return rng.sample(rows + rows[:60], 360)
