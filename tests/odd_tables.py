"""Small input tables consisting mostly of edge cases. All values are synthetic; some are intentionally malformed."""

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from skillmarket.defaults import SKILLS
from skillmarket.schemas import CLEAN_POSTING_SCHEMA, POSTING_SCHEMA

NAN = float("nan")
LONG_TEXT = (
    "Wir betreiben Rechenzentren und pflegen Datenmodelle mit Blick aufs Ganze. " * 8
)

TITLES = [
    None,
    "",
    "Analyst",
    "analyst",
    " Analyst ",
    "Analyst (m/w/d)",
    "Dev (offen",
    "(x) -",
    'The "Lead", NA',
]
COMPANIES = [
    None,
    "Unknown",
    "",
    "NA",
    "Acme GmbH",
    "ACME",
    "O'Neil & Co",
    "Tannvik Datenwerk AG",
    "Zeta\nWerk",
    "Ärzte eG",
]
LOCATIONS = [
    None,
    "",
    "Berlin",
    "berlin",
    "Deutschland",
    "Berlin, Deutschland",
    "Köln",
    "Ko\u0308ln",
    "NaN",
]
CATEGORIES = [None, "Unknown", "unknown", "IT", "Logistik, Einkauf"]
SALARIES = [None, None, None, NAN, 0.0, -5.0, 1.005, 52000.0, 61000.125, 2.5e7, 1e16]
CREATED_VALUES = [
    None,
    "",
    "gestern",
    "2025-09",
    "2025-02-30T10:00:00Z",
    "0000-01-01",
    "2025-9-1T00:00",
    "2021-03-04",
    "2025-08-31T23:30:00-05:00",
    "2025-09-01T00:10:00+02:00",
    "2025-08-20T12:00:00Z",
    "2026-01-01T00:00:00Z",
]
DESCRIPTIONS = [
    None,
    "",
    "null",
    "Python und SQL",
    "sql, PYTHON",
    "SQL-Kenntnisse, Git",
    "C# und .NET",
    "C#10 mit ASP.NET",
    "excellent Excelübung SQL²",
    "Power BI\r\noder Tableau",
    'sagt "AWS", Agile \\',
    " Docker\tLinux ",
    "🚀Java🚀",
    "\N{MATHEMATICAL BOLD SMALL A}sql python_dev",
    "Node.js, React, JavaScript",
    LONG_TEXT,
    LONG_TEXT + " SAP",
    "🚀" * 499,
    "Jira " + "x" * 495,
    *(
        f"Team {number} nutzt {tool} täglich"
        for number in range(6)
        for tool in ("Azure", "Wolkix")
    ),
]
SKILL_LISTS = [
    "[]",
    "[]",
    "['SQL']",
    "['Power BI', 'C#']",
    "['Rust', 'SQL', 'Rust']",
    "['SQL', 'Py",
    "SQL;Git",
    "",
]
AMOUNT_TEXTS = ["", "N/A", "52000.0", "7", "0.005", "ab 50k", "45.000,00"]
INVALID_RESPONSE_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    "{}",
    '{"results": null}',
    '{"results": []}',
    '{"results": [{"title": "A"}]',
]

ANSWER_FRAGMENTS = [
    "Hiring Focus",
    "MARKET COMPARISON",
    "It lacks",
    "missing",
    "dismissing",
    "SQL",
    "sql_",
    "Power BI",
    "C#",
    "C#10",
    "ASP.NET",
    ".NET",
    "Azure Midos",
    "Git 24",
    "é",
    "🚀",
    "1.",
    "## 2.",
    "2",
    "02",
    "4.5%",
    "€48,000",
    "1..2",
    "Q3,5",
    "7.5x",
    ".",
    "\n",
    "\r\n",
]
TAXONOMY = [
    "SQL",
    "sql",
    "SQL",
    "Power BI",
    "C#",
    ".NET",
    "Azure",
    "Azure Midos",
    "Git",
    "Midos",
]

SNAPSHOT_IDS = [1, 2, 4, 5, 9]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    started_at = datetime(2025, 9, 1, 23, 30, tzinfo=UTC)
    ingest_seqs = rng.sample(range(-50, 5000), 600)
    raw_postings = [
        {
            "ingest_seq": seq,
            "snapshot_id": rng.choice(SNAPSHOT_IDS),
            **_generate_posting(rng),
        }
        for seq in ingest_seqs
    ]
    return {
        "raw_postings": raw_postings,
        "search_pages": _generate_responses(rng, started_at),
        "raw_csv_files": [
            {**file, "snapshot_id": rng.choice([1, 2])}
            for file in _generate_csv_files(rng, POSTING_SCHEMA.names)
        ],
        "clean_csv_files": _generate_csv_files(rng, CLEAN_POSTING_SCHEMA.names),
        "skill_terms": rng.sample(
            [{"term_id": 3 * i, "skill_name": s} for i, s in enumerate(SKILLS)],
            len(SKILLS),
        ),
        "fetch_runs": [
            {
                "snapshot_id": i,
                "started_at": started_at + timedelta(weeks=i - 1),
                "country": "de",
            }
            for i in range(1, 6)
        ],
        **_generate_warehouse_tables(rng),
        "skill_taxonomy": [
            {"term_id": i, "skill_name": name} for i, name in enumerate(TAXONOMY)
        ],
        "stored_briefings": [
            _generate_briefing(rng, briefing_id, started_at)
            for briefing_id in range(150)
        ],
    }


def _generate_posting(rng: random.Random) -> dict:
    flags = [None, "0", "1", "0.0", "ja"]
    choices = (
        TITLES,
        COMPANIES,
        LOCATIONS[:5],
        SALARIES,
        SALARIES,
        flags,
        CREATED_VALUES,
        CATEGORIES,
        DESCRIPTIONS,
    )
    return {
        name: rng.choice(values) for name, values in zip(POSTING_SCHEMA.names, choices)
    }


def _generate_search_hit(rng: random.Random) -> dict:
    hit = {
        **_generate_posting(rng),
        "salary_is_predicted": rng.choice([None, 0, 1, "0"]),
        "extra": {"ignored": [1]},
    }
    for name, key in (
        ("company", "display_name"),
        ("location", "display_name"),
        ("category", "label"),
    ):
        hit[name] = rng.choice([{key: hit[name]}] * 6 + [{}, None])
    return {
        name: value
        for name, value in hit.items()
        if rng.random() < 0.95 and value is not NAN
    }


def _generate_responses(rng: random.Random, started_at: datetime) -> list[dict]:
    rows = []
    for snapshot_id, query_idx in [(s, q) for s in (1, 2, 3) for q in range(12)]:
        failure_rate = 0.0 if query_idx == 0 else 0.1
        for page in range(1, 18 if query_idx == 0 else 7):
            for attempt in range(
                1, 1 if rng.random() < failure_rate else rng.choice([2, 2, 3, 4])
            ):
                valid_body = json.dumps(
                    {
                        "count": 7,
                        "results": [
                            _generate_search_hit(rng) for _ in range(rng.randint(1, 4))
                        ],
                    }
                )
                response = {
                    "snapshot_id": snapshot_id,
                    "query_idx": query_idx,
                    "page": page,
                    "attempt": attempt,
                    "response_id": len(rows),
                    "search_term": f"term {query_idx}",
                    "status": (
                        rng.choice([None, 429, 500, 599])
                        if rng.random() < failure_rate
                        else 200
                    ),
                    "fetched_at": started_at
                    + timedelta(seconds=rng.choice([0, 899.999999, 900, 7200])),
                    "body": (
                        rng.choice([*INVALID_RESPONSE_BODIES, valid_body + " x"])
                        if rng.random() < 2 * failure_rate
                        else valid_body
                    ),
                }
                rows += [response] * rng.choice([1, 1, 2])
    return rng.sample(rows, len(rows))


def _generate_csv_files(rng: random.Random, header: list[str]) -> list[dict]:
    csv_texts = ["", "\N{BOM}\n", ",".join(header)]
    for _ in range(6):
        buffer = io.StringIO()
        line_terminator = rng.choice(["\n", "\r\n"])
        writer = csv.writer(
            buffer,
            lineterminator=line_terminator,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(40):
            amounts = {
                name: rng.choice(AMOUNT_TEXTS) for name in ("salary_min", "salary_max")
            }
            flag = rng.choice(["True", "False", "true", ""])
            derived_fields = {
                "has_salary_data": flag,
                "extracted_skills": rng.choice(SKILL_LISTS),
            }
            values = _generate_posting(rng) | amounts | derived_fields
            fields = [values[name] for name in header]
            writer.writerow(rng.choice([fields] * 12 + [fields[:3], [*fields, ""], []]))
        csv_texts.append(
            rng.choice(["", "\N{BOM}"])
            + buffer.getvalue().removesuffix(rng.choice(["", line_terminator]))
        )
    csv_texts.append(csv_texts[-1])
    return [
        {"file_id": i, "csv_text": text}
        for i, text in zip(rng.sample(range(99), len(csv_texts)), csv_texts)
    ]


def _generate_warehouse_tables(rng: random.Random) -> dict[str, list[dict]]:
    company_names = [
        *COMPANIES[1:3],
        *COMPANIES[4:9],
        *(f"Firma {number % 22}" for number in range(25)),
        "ACME",
    ]
    company_ids = [*range(len(company_names) - 1), 2**40]
    amounts = [
        None,
        None,
        Decimal("0.00"),
        Decimal("45000.10"),
        Decimal("45000.20"),
        Decimal("99999999999.99"),
    ]
    dates = [
        None,
        *(
            date(2025, 8, 25) - timedelta(age_days)
            for age_days in [0, 9, 10, 29, 30] * 5 + list(range(40, 60))
        ),
    ]
    jobs = [
        {
            "job_id": job_id,
            "title": rng.choice(TITLES[1:]),
            "company_id": rng.choice(
                [None, 777, *company_ids[:7] * 4, *company_ids[9:]]
            ),
            "location": rng.choice(LOCATIONS),
            "salary_min": rng.choice(amounts),
            "salary_max": rng.choice(amounts),
            "has_salary_data": rng.choice([None, True, False]),
            "salary_is_predicted": rng.choice([None, True, False]),
            "created_date": rng.choice(dates),
            "category": rng.choice(CATEGORIES),
        }
        for job_id in [*rng.sample(range(-5, 900), 130), 2**53 + 1]
    ]
    skill_pool = ["SQL", "sql", "Python", "AWS", "Agile", "C#", ".NET", "Power BI"]
    job_skills = [
        (job["job_id"], skill)
        for job in jobs
        for skill in rng.sample(skill_pool, rng.choice([0, 0, 1, 2, 4]))
    ]
    job_skills += [*job_skills[::7], (2**53 + 2, "Git"), (2**53 + 2, "SQL")]
    return {
        "companies": [
            {"company_id": i, "company_name": name}
            for i, name in zip(company_ids, company_names)
        ],
        "jobs": jobs,
        "job_skills": [
            {"job_id": job_id, "skill_name": skill} for job_id, skill in job_skills
        ],
    }


def _generate_briefing(
    rng: random.Random, briefing_id: int, answered_at: datetime
) -> dict:
    skill_columns = ("company_skills", "market_skills", "missing_skills")
    answer = " ".join(rng.choices(ANSWER_FRAGMENTS, k=rng.randrange(25)))
    return {
        "briefing_id": briefing_id,
        "company_name": rng.choice(["", "Git 24", "ACME"]),
        **{
            name: rng.choice(
                [None, [], *[rng.sample([None, *TAXONOMY], rng.choice([2, 6]))] * 3]
            )
            for name in skill_columns
        },
        "answered_at": answered_at,
        "answer": None if briefing_id % 15 == 0 else answer,
    }
