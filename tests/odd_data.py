"""Generate a synthetic input directory covering the edge cases that the schemas allow.

Values are drawn from small pools so that every tie-breaker is exercised. Payloads are deliberately corrupted.
"""

import datetime
import json
import math
import random
from pathlib import Path

from filinglens.sources.mappings import DEFAULT_MAPPING
from tests.build import day, make_directory_json, parse_timestamp, write_inputs

LISTED_TICKERS = [
    "AAA",
    "BBB",
    "C/C",
    "D.D",
    "É E",
    "_F*",
    "G%41",
    "STRASSE",
    'H"H',
    "",
]
TICKERS = [*LISTED_TICKERS, "aaa", "straße", " AAA", "UNLISTED", "NEW", "IN\nSIDE"]
CIKS = [1, 2, 3, 4, 5, 6, 7, 8, 9, 12_345_678_901]

TAGS = [tag for tags in DEFAULT_MAPPING.tags_by_line.values() for _, tag in tags] + [
    "Assets",
    "revenues",
    "Sales",
]
FORMS = (
    ["10-Q"] * 9
    + ["10-K"] * 3
    + ["20-F", "40-F", "10-Q/A", "10-K/A", "10-q", "8-K", None]
)
UNITS = ["USD"] * 9 + ["EUR", "JPY", "USD/shares", "shares"]
PERIOD_ENDS = [
    day(f"{year}-{end}")
    for year in (2022, 2023)
    for end in ("03-31", "06-30", "07-02", "09-30", "12-25", "12-31")
]
FILING_DATES = [
    None,
    *map(
        day,
        [
            "1899-05-01",
            "2022-08-01",
            "2023-02-01",
            "2023-06-30",
            "2023-07-01",
            "2024-02-02",
        ],
    ),
]
ACCESSION_NUMBERS = [None, "", "a1", "a2", "B3", "é4"]
FACT_VALUES = [
    None,
    0.0,
    -0.0,
    -40.0,
    1.0,
    25.0,
    25.0,
    60.5,
    100.0,
    100.0,
    130.0,
    9e6,
    math.nan,
    math.inf,
]
TIMESTAMPS = [
    parse_timestamp(text)
    for text in (
        "2023-06-30",
        "2023-06-30T23:59",
        "2024-02-01T12:00",
        "2024-02-02",
        "2024-03-01",
    )
]
VALID_NUMERIC_STRINGS = ["12.5", "900", "4000", "2.5e3"]
NUMERIC_STRING_CASES = [
    *VALID_NUMERIC_STRINGS,
    " 7 ",
    "-3",
    ".5",
    "0",
    "0.0",
    "-0",
    "",
    "n/a",
    "nan",
    "1,250",
    "1e999",
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "<html>try again later</html>",
    '{"facts": {"us-gaap": {"Rev',
]


def write(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    facts = _generate_facts(rng)
    return write_inputs(
        output_dir,
        facts=facts,
        companies=[
            (cik, ticker, f"Company {cik}") for cik, ticker in zip(CIKS, LISTED_TICKERS)
        ],
        fact_documents=_generate_payload_rows(
            rng, [_generate_fact_document(rng, facts) for _ in range(24)], with_cik=True
        ),
        ticker_directories=_generate_payload_rows(
            rng, [_generate_ticker_directory(rng) for _ in range(14)], with_cik=False
        ),
        quote_snapshots=_generate_quotes(rng),
        pack_requests=[
            (
                request_id,
                rng.choice(TIMESTAMPS),
                rng.choice(TICKERS),
                rng.choice([None, *[_generate_ticker_list(rng)] * 5]),
            )
            for request_id in range(45)
        ],
        ingest_requests=[
            (request_id, rng.choice(TIMESTAMPS), _generate_ticker_list(rng))
            for request_id in range(5)
        ],
        mapping_files=_make_mappings(),
        lbo_scenarios=_make_scenarios(),
        tag_reviews=_generate_reviews(rng),
    )


def _generate_facts(rng: random.Random) -> list[dict]:
    facts = []
    for _ in range(3000):
        period_end = rng.choice(PERIOD_ENDS)
        period_starts = [
            None,
            period_end.replace(month=1, day=1),
            *(period_end - datetime.timedelta(days) for days in (80, 91, 101)),
        ]
        facts.append(
            {
                "cik": rng.choices(
                    [1, 2, 3, 4, 5, 6, 7, CIKS[-1], 99],
                    [150, 40, 20, 10, 4, 1, 0.3, 10, 10],
                )[0],
                "taxonomy": rng.choices(["us-gaap", "ifrs-full"], [12, 1])[0],
                "tag": rng.choice(TAGS),
                "unit": rng.choice(UNITS),
                "period_start": rng.choice(period_starts),
                "period_end": period_end,
                "form": rng.choice(FORMS),
                "filed": rng.choice(FILING_DATES),
                "accn": rng.choice(ACCESSION_NUMBERS),
                "val": rng.choice(FACT_VALUES),
            }
        )
    share_tags = [
        "EntityCommonStockSharesOutstanding",
        "PreferredSharesAuthorized",
    ] * 150
    facts += [
        original | {"taxonomy": "dei", "tag": tag, "unit": "shares"}
        for original, tag in zip(facts, share_tags)
    ]
    # Add near-duplicates that differ in at most one field to exercise the final tie-breakers.
    for field, pool in (
        ("val", FACT_VALUES),
        ("unit", UNITS),
        ("accn", ACCESSION_NUMBERS),
        ("period_start", [None, PERIOD_ENDS[0]]),
    ):
        facts += [
            original | {field: rng.choice(pool)} for original in rng.sample(facts, 400)
        ]
    return [
        fact | {"fact_id": fact_id}
        for fact, fact_id in zip(facts, rng.sample(range(-50, 9000), len(facts)))
    ]


def _generate_fact_document(rng: random.Random, facts: list[dict]) -> str:
    edge_case_overrides = [
        *(
            {"end": text}
            for text in (
                None,
                "",
                "2023-02-30",
                "2023-6-30",
                "30/06/2023",
                "2023-06-30\n",
                20230630,
            )
        ),
        *({"val": text} for text in NUMERIC_STRING_CASES),
        *({"fy": year} for year in (2023, "2023", "FY23", "", 1234567890, 2023.5)),
        {"start": ""},
        {"start": "soon"},
        {"filed": "2023"},
        {"form": "10-Q (transition period)"},
        {"frame": "x" * 33},
        {"remark": {"nested": ["ignored"]}},
    ]
    facts_by_taxonomy: dict = {
        "dei": {"NoUnits": {"label": "none"}, "NoRows": {"units": {"USD": []}}}
    }
    for fact in rng.choices(facts[:120], k=60):
        fields = {
            "start": fact["period_start"],
            "end": fact["period_end"],
            "val": rng.choice([25, 25, 70.5, None]),
        }
        fields |= {name: fact[name] for name in ("accn", "form", "filed")}
        units = facts_by_taxonomy.setdefault(fact["taxonomy"], {}).setdefault(
            fact["tag"], {"units": {}}
        )["units"]
        units.setdefault(fact["unit"], []).append(
            fields | (rng.choice(edge_case_overrides) if rng.random() < 0.3 else {})
        )
    return json.dumps(
        {"cik": 777, "facts": facts_by_taxonomy},
        default=str,
        indent=rng.choice([None, 1]),
        ensure_ascii=False,
    )


def _generate_ticker_directory(rng: random.Random) -> str:
    ciks = [*CIKS[:6], *CIKS[:6], 20, "0000000021", "n/a", None, -4, "1" * 19]
    titles = [
        "Company 1",
        "Company 1",
        "Company 2",
        'Société "Générique", SA',
        "x" * 257,
        None,
    ]
    tickers = [*TICKERS[:4], "aaa", "NEW", "T" * 17, None]
    return make_directory_json(
        *(
            (rng.choice(ciks), rng.choice(tickers), rng.choice(titles))
            for _ in range(rng.randrange(12))
        )
    )


def _generate_payload_rows(
    rng: random.Random, payloads: list[str], with_cik: bool
) -> list[tuple]:
    payloads = [
        *payloads,
        payloads[0],
        payloads[1][:-1],
        payloads[2] + " trailing",
        *MALFORMED_PAYLOADS,
    ]
    rng.shuffle(payloads)
    return [
        (
            row_id,
            *([rng.choice([1, 1, 1, *CIKS[1:7], 20, 99])] if with_cik else []),
            rng.choice(TIMESTAMPS),
            payload,
        )
        for row_id, payload in enumerate(payloads)
    ]


def _generate_quotes(rng: random.Random) -> list[tuple]:
    def sample_fields(keys: list[str], pool: list) -> dict:
        return {key: rng.choice(pool) for key in keys if rng.random() < 0.75}

    numeric_strings = NUMERIC_STRING_CASES + VALID_NUMERIC_STRINGS * 4
    quotes = []
    for snapshot_id in range(110):
        fast_info = sample_fields(
            [
                "last_price",
                "lastPrice",
                "regular_market_price",
                "market_cap",
                "marketCap",
            ],
            numeric_strings,
        )
        fast_info |= sample_fields(
            ["currency", "currency_code"], ["USD", "usd", "EUR", "", "0", None]
        )
        info = sample_fields(
            ["enterpriseValue", "totalRevenue", "ebitda"], numeric_strings
        )
        info_maps = (None, {}) if rng.random() < 0.08 else (fast_info, info)
        quotes.append(
            (snapshot_id, rng.choice(TICKERS), rng.choice(TIMESTAMPS), *info_maps)
        )
    return quotes + rng.choices(quotes, k=25)


def _generate_ticker_list(rng: random.Random) -> str:
    padding = ["", "", " ", "\t", "\n", "\u00a0", "\u3000"]
    return ",".join(
        rng.choice(padding) + rng.choice(TICKERS) + rng.choice(padding)
        for _ in range(rng.randrange(8))
    )


def _make_mappings() -> list[tuple]:
    def make_line(name: str | None, *tags: str | None) -> dict:
        return {
            "line_name": name,
            "refs": [{"taxonomy": "us-gaap", "tag": tag} for tag in tags],
        }

    incomplete_lines = [
        None,
        make_line(None, "Assets"),
        make_line("cash", None, "Assets"),
        {"line_name": "da", "refs": None},
        make_line("sga"),
    ]
    return [
        (
            "reversed",
            ["EUR", "USD", "EUR"],
            [make_line("revenue", "SalesRevenueNet", "Revenues", "SalesRevenueNet")],
        ),
        (
            "twice",
            None,
            [
                make_line("revenue", "Sales"),
                make_line("größe", "Sales", "Assets"),
                make_line("revenue", "Revenues"),
            ],
        ),
        ("gaps", [None, "JPY"], incomplete_lines),
        (
            "unused",
            [],
            [make_line("cogs", "NobodyFilesThis"), make_line("backlog", "NorThis")],
        ),
        ("blank", None, None),
    ]


def _make_scenarios() -> list[tuple]:
    return [
        ("plain", 9.0, 4.0, 0.08, 3, 10.0, 0.05, 0.1),
        ("no equity", 6.0, 6.0, 0.1, 2, 8.0, 0.0, 0.1),
        ("wiped out", 11.0, 7.0, 0.1, 1, 1.0, -0.1, 0.0),
        ("same day", 9.0, 4.0, 0.1, 0, 9.0, -1.0, 1.0),
        ("repaid", 9.0, 4.0, 0.1, 2, 9.0, 0.0, 1.0),
        ("backwards", 9.0, 4.0, 0.1, -1, 9.0, 0.0, 1.0),
        ("runaway", 9.0, 0.0, 0.0, 3, 9.0, 1e200, 0.0),
        ("blanks", None, 4.0, None, 2, 9.0, 0.05, None),
        ("no term", 9.0, 4.0, 0.1, None, 9.0, 0.05, 0.1),
    ]


def _generate_reviews(rng: random.Random) -> list[tuple]:
    verdicts = [
        "revenue",
        "REVENUE ",
        "revenue",
        "none",
        " None",
        "cash",
        "",
        "ask the filer",
        None,
    ]
    return [
        (
            review_id,
            "us-gaap",
            rng.choice(TAGS),
            rng.choice("abc"),
            rng.choice(verdicts),
        )
        for review_id in range(70)
    ]
