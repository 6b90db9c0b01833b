"""Source tables for the tests, with values in schema column order. All names and tax IDs are synthetic."""

import itertools
import random

# Small enough to compute every expected result by hand.
GOLDEN_TABLES = {
    "beneficiaries": [
        (1, "00000000001#1001", "00000000001", "Cliente 1", 1, 1),
        (2, "1002", "00.000.000/0000-02", "Cliente 2", 2, 2),
        (3, "00000000003#1003", "00000000003", "Cliente 3", 1, 1),
        (4, "00000000004#1004", "00000000004", "Cliente 4", 1, None),
        (5, "00000000005#1005", "00000000005", "Cliente 5", 1, 1),
    ],
    "readings": [
        ("1001", "2022-12-01", "900", "0"),
        ("1001", "2023-01-01", "1.234,99", "10,99"),
        ("1001", "2023-02-01", "1.000", None),
        ("1001", "2023-03-01", None, None),
        ("1001", "2023-07-01", "800", "0"),
        ("1002", "2023-06-01", "12.5", ",5"),
        ("1002", "2023-08-01", "N/D", "0"),
        ("1002", "2023-09-01", "310", "0"),
        ("1002", "2024-01-01", "300", "0"),
        ("1002", "2024-07-01", "-5,9", "0"),
        ("1002", "2025-01-01", "300", "0"),
        ("1003", "2023-01-01", "1", "1"),
        ("1004", "2023-01-01", "1", "1"),
        ("1005", "2023-01-01", "1", "um"),
        ("9999", "2023-01-01", "1", "1"),
    ],
    "plans": [(1, 1000, "600.00", "15.00"), (2, 300, "200.00", None)],
    "plan_history": [
        (1, 500, "100.00", "5.00", "2022-03-10 08:00:00"),
        (1, 1100, "650.00", "16.00", "2023-02-03 09:00:00"),
        (1, 1200, None, "18.00", "2023-02-20 17:30:00"),
        (2, 0, "200.00", None, "2023-09-30 23:59:59.999999"),
        (2, 350, "210.00", "9.00", "2024-01-15 12:00:00"),
        (2, 400, "250.00", "10.00", "2024-01-15 12:00:00"),
    ],
    "plant_links": [(1, 1), (2, 1), (1, 2), (2, 3), (1, 4), (1, 5)],
    "plants": [
        (1, "PLANT_A", 10, "9001"),
        (2, "PLANT_B", 10, "9002"),
        (300, "PLANT_C", None, None),
    ],
    "partners": [(1, "Parceiro A"), (2, "Parceiro Ç")],
    "tariffs": [
        (10, 2022, 2, "0.8000"),
        (10, 2023, 1, "0.8000"),
        (10, 2023, 2, "0.5000"),
        (10, 2024, 1, "0.0000"),
        (10, 2024, 2, None),
    ],
    "generation": [
        ("9001", "2022-12-01", "45.000,50"),
        ("9001", "2023-01-01", None),
        ("9002", "2023-01-01", "1"),
    ],
    "quota_overrides": [(1, 1500)],
    "report_requests": [
        (
            1,
            "PLANT_A",
            "9001",
            2023,
            ["1001", "1001", None, "1003"],
            "2026-01-01 10:00:00.000001",
        ),
        (2, "plant_a", None, 2023, ["1001"], "2026-01-02 10:00:00"),
        (2500, "PLANT_B", "9002", 2020, ["1003"], "2026-01-03 10:00:00"),
    ],
}

# Synthetic, deliberately malformed strings.
EDGE_CASE_KWH = [
    *(
        None,
        "",
        " ",
        "-",
        "+",
        ".",
        ",5",
        "-,5",
        "0",
        "-0",
        " 42 ",
        "+7,25",
        "-1.200,9",
        "12.5",
        "1,234.56",
        "1,2,3",
    ),
    *(
        "1.2345",
        ". 8",
        "3.000.000.000",
        "9.223.372.036.854.775.808",
        "12\t",
        "\n12",
        "12\n",
        "1\r\n2",
        "1 250",
        "1e3",
    ),
    *(
        "３２０",
        "٣",
        "120-",
        "--",
        "N/D",
        "NULL",
        '"275"',
        "5;6",
        "a\\",
        "7,5 kWh\n.",
        "sem acesso; " * 40,
    ),
]
EDGE_CASE_NAMES = [
    None,
    "",
    "José",
    "José",
    'A "B" / C\\',
    "two\nlines\r",
    "tab\t\x1f",
    "sol 🌞 ",
    "n" * 1500,
]
_SHARED_INSTALLATION = "500500"


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with skewed keys, plus nulls, duplicates and orphaned keys in every column that allows them."""
    rng = random.Random(seed)

    def maybe_null(value, null_rate=0.06):
        return None if rng.random() < null_rate else value

    def random_date(month: int) -> str | None:
        return maybe_null(
            f"{2022 + month // 12}-{month % 12 + 1:02d}-{rng.choice([1, 1, 1, 4, 28]):02d}",
            0.02,
        )

    def random_timestamp() -> str:
        # The first two fall in Santiago's DST gap and overlap, respectively.
        date_hour = rng.choice(
            [
                "2024-09-08 00",
                "2024-04-06 23",
                "2023-01-31 23",
                "2023-02-01 00",
                "2025-12-31 23",
            ]
        )
        date_hour = rng.choice(
            [
                date_hour,
                f"{rng.randint(2022, 2026)}-{rng.randint(1, 12):02d}-15 {rng.randint(10, 11)}",
            ]
        )
        return f"{date_hour}:{rng.choice([0, 10, 29, 30, 59]):02d}:00{rng.choice(['', '', '.000001'])}"

    def random_kwh(baseline: int) -> str | None:
        well_formed = (
            f"{int(baseline * rng.uniform(0.6, 1.3)):_},{rng.randint(0, 9999)}".replace(
                "_", "."
            )
        )
        return rng.choice(EDGE_CASE_KWH) if rng.random() < 0.1 else well_formed

    def random_plan_terms() -> tuple:
        fee = rng.choice(
            ["2.01", "250.00", "600.00", "600.00", "999.99", "0.00", "-35.55"]
        )
        return (
            maybe_null(rng.choice([2, 400, 400, 1000, 1000, 1700, 0, -300]), 0.1),
            maybe_null(fee, 0.1),
            maybe_null("15.00", 0.2),
        )

    regular_ids = [
        str(number) for number in (*range(700101, 700111), 81234, 81235, 9912345)
    ]
    edge_case_ids = ["", "007", "7", "700101 ", "1#2#3", "9" * 120, "🌞" * 100]
    tax_ids = [
        "111.222.333-44",
        "11122233344",
        "00.000.000/0001-00",
        "55566677788",
        "123",
        "",
        None,
    ]
    beneficiaries = [
        (1, "11122233344#700101", tax_ids[0], "Primeira", 1, 1),
        (2, None, None, None, None, None),
    ]
    beneficiaries += [(3, f"#{_SHARED_INSTALLATION}", tax_ids[2], "Coletiva", 1, 2)]
    for beneficiary_id, installation in enumerate(
        [*regular_ids, *edge_case_ids, *["81234"] * 20], start=4
    ):
        tax_id = rng.choice([*tax_ids, *[tax_ids[0]] * 3, f"{beneficiary_id:011d}"])
        key = rng.choice(
            [
                installation,
                *[f"{rng.choice([tax_id, tax_id, '999']) or ''}#{installation}"] * 5,
            ]
        )
        plan_id, partner_id = maybe_null(
            rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 99])
        ), maybe_null(rng.choice([1, 1, 1, 2, 3, 99]))
        beneficiaries.append(
            (
                beneficiary_id,
                key,
                tax_id,
                rng.choice(EDGE_CASE_NAMES),
                plan_id,
                partner_id,
            )
        )

    irregular_ids = [
        None,
        "0",
        "",
        "007",
        "7",
        "23",
        "8123",
        "812354",
        "9" * 99,
        "9" * 100,
        "9" * 101,
    ]
    irregular_ids += [
        "UC-700101",
        "000700101",
        "+700101",
        " 700101",
        "700101\n",
        "700101.0",
    ]
    readings = [
        (number, random_date(month), random_kwh(900), maybe_null(random_kwh(20), 0.7))
        for number in regular_ids
        for month in range(48)
    ]
    readings = rng.sample(readings, len(readings) - 25)
    readings += [
        (
            rng.choice(irregular_ids),
            random_date(rng.randrange(48)),
            random_kwh(300),
            None,
        )
        for _ in range(90)
    ]
    readings += [
        (_SHARED_INSTALLATION, random_date(rng.randrange(24, 36)), random_kwh(50), None)
        for _ in range(300)
    ]
    readings += [(_SHARED_INSTALLATION, "2024-03-01", "1", None)] * 300 + rng.sample(
        readings, 30
    )

    units = ["900000700", "900000700", "901", "902", "903", "904", None, "905"]
    plant_names = [
        "UFV_TALVORIM",
        "UFV_TALVORIM",
        "ufv_talvorim",
        "UFV_TALVORIM ",
        None,
        "B",
        "C",
        "D",
    ]
    plants = list(
        zip(range(1, 9), plant_names, [1, 2, 1, 1, 1, None, 2, 77], units, strict=True)
    )
    links = [
        (maybe_null(rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 8, 99])), row[0])
        for row in beneficiaries
    ]
    links += [
        (rng.randint(2, 5), maybe_null(rng.randint(1, 40))) for _ in range(10)
    ] + [(1, 1), (1, 1), (1, 3)]
    links += [(2, 5)] * 20

    prices = [
        "0.8000",
        "0.9137",
        "0.5000",
        "0.6250",
        "1.0050",
        "0.0000",
        "-0.1000",
        None,
    ]
    periods = itertools.product((1, 2), range(2022, 2026), (1, 2))
    tariffs = rng.sample([(*period, rng.choice(prices)) for period in periods], 14)
    tariffs += [(*row[:3], rng.choice(prices)) for row in tariffs[:3]] + tariffs[3:4]
    tariffs += [
        (None, 2023, 1, "1"),
        (1, None, 1, "1"),
        (1, 2023, None, "1"),
        (1, 2023, 3, "1"),
    ]
    tariffs += [(1, 2**31 - 1, 2, "1")]

    generation = [
        (unit, random_date(month), random_kwh(2500))
        for unit in (*units[1:6], "999", None)
        for month in range(48)
    ]
    generation += [("901", "2025-05-01", "3")] * 150 + [("905", "2025-01-01", "-40")]
    generation += [("903", f"2025-{month:02d}-01", "3.000") for month in range(1, 13)]

    history = [
        (
            maybe_null(rng.choice([1, 1, 2, 3, 4, 5, 98])),
            *random_plan_terms(),
            maybe_null(random_timestamp()),
        )
        for _ in range(200)
    ]
    history += [
        (1, 1000, "600.00", "15.00", random_timestamp()) for _ in range(40)
    ] + history[:20]
    history += [
        (6, None, None, None, "2023-05-05 05:00:00"),
        (6, None, None, None, "2023-05-05 05:30:00"),
    ]

    operations = ["upsert"] * 6 + ["delete"] * 3 + ["UPSERT", None]
    target_ids = [
        *regular_ids[:4],
        _SHARED_INSTALLATION,
        _SHARED_INSTALLATION,
        "",
        "new",
        None,
    ]
    changes = [
        (
            i,
            rng.choice(target_ids),
            random_date(rng.randrange(24, 30)),
            rng.choice(operations),
            random_kwh(700),
            None,
            random_timestamp(),
        )
        for i in range(120)
    ]
    installation_lists = [
        None,
        [],
        [None],
        regular_ids[:3] * 2,
        regular_ids,
        [_SHARED_INSTALLATION, ""],
        ["81234"],
    ]
    requests = [
        (
            i * 37 - 40,
            rng.choice(plant_names[:5]),
            rng.choice(units),
            maybe_null(2023, 0.2),
            rng.choice(installation_lists),
            random_timestamp(),
        )
        for i in range(24)
    ]
    requests += [(-(2**63), *requests[0][1:]), (2**63 - 1, *requests[0][1:])]
    # Two subscribers who shared an installation and churned long ago.
    beneficiaries += [
        (beneficiary_id, "#880088", None, None, None, None)
        for beneficiary_id in (997, 998)
    ]
    readings += [("880088", "2021-03-31", "N/D", None), ("880088", None, "5", None)]
    return {
        "beneficiaries": beneficiaries,
        "readings": readings,
        "plans": [
            (1, 1000, "600.00", "15.00"),
            (2, 0, "10.00", None),
            *((plan_id, *random_plan_terms()) for plan_id in range(3, 12)),
        ],
        "plan_history": history,
        "plant_links": links,
        "plants": plants,
        "partners": [(1, "Parceiro"), (2, "Parceiro"), (3, None), (4, "sem clientes")],
        "tariffs": tariffs,
        "generation": generation,
        "quota_overrides": [(1, 7300), (2, 50), (4, 0), (5, None), (6, -5), (999, 1)],
        "report_requests": requests,
        "reading_changes": changes + changes[:15] + changes[:1] * 50,
    }
