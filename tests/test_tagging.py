"""Tests for matching vocabulary terms in job descriptions."""

import random
import re
from collections import Counter

import pytest

from skillmarket.defaults import SKILLS
from skillmarket.functions.matching import Boundary
from skillmarket.operators import tagging
from skillmarket.operators.vocabulary_review import (
    match_rule_comparison,
    find_token_matches,
)
from tests.support import assert_rows_equal, postings

WORD_RULE_CASES = {
    "Gesucht: Entwicklerin mit Python und SQL.": ["Python", "SQL"],
    "You write excellent reports.": [],
    None: [],
    "": [],
    "sql, PYTHON, sql": ["Python", "SQL"],
    "SQL-Kenntnisse": ["SQL"],
    "JavaScript, MySQL, GitHub": ["JavaScript"],
    "Python3 python_dev SQL²": [],
    "Excelübung": [],
    "PowerBI, Power-BI, Power  BI": [],
    "Node.js": ["Node.js"],
    "nodexjs": [],
    "C# und .NET": [],
    "C#10 mit ASP.NET": ["C#", ".NET"],
    "mysql oder sql": ["SQL"],
    "🚀SQL🚀": ["SQL"],
    "\N{MATHEMATICAL BOLD SMALL A}sql git\N{MATHEMATICAL BOLD SMALL A}": [],
    "Java\N{COMBINING ACUTE ACCENT}": ["Java"],
    "Füllwort " * 20_000 + "Linux": ["Linux"],
}

FILLER_TERMS = [f"Werkzeug {i}" for i in range(tagging.MAX_INLINE_TERMS)]


def tag_texts(spark, texts, *args) -> list[list[str]]:
    tagged_df = tagging.extract_skills(
        postings(spark, *[{"description": text} for text in texts]), *args
    )
    return [row.extracted_skills for row in tagged_df.orderBy("ingest_seq").collect()]


def contains_term(text: str | None, term: str, rule: Boundary = Boundary.WORD) -> bool:
    if text is None or term.lower() not in text.lower():
        return False
    edge_chars = term[0] + term[-1]
    boundary_flags = [
        rule == Boundary.WORD or (rule == Boundary.TOKEN and re.match(r"\w", char))
        for char in edge_chars
    ]
    return (
        re.search(
            re.escape(term.lower()).join(r"\b" * bool(flag) for flag in boundary_flags),
            text.lower(),
        )
        is not None
    )


def generate_texts(seed: int, count: int, max_length: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aaBbü1_  .#'\\", k=rng.randint(1, max_length)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "vocabulary", [SKILLS, [*SKILLS, *FILLER_TERMS]], ids=["compiled", "joined"]
)
def test_word_rule(spark, vocabulary):
    assert tag_texts(spark, WORD_RULE_CASES, vocabulary) == list(
        WORD_RULE_CASES.values()
    )


def test_token_rule_skips_word_boundary_only_at_punctuated_ends(spark):
    texts = ["C# und .NET", "Python3", "abc# .network"]
    assert tag_texts(spark, texts, SKILLS, Boundary.TOKEN) == [["C#", ".NET"], [], []]


def test_terms_are_matched_literally(spark):
    terms = ["a'b", "x\\Ey", "c++", "${y}z", "", "a'b"]
    assert tag_texts(spark, ["A'B x\\ey c++11 a${y}z", "ccc"], terms) == [terms[:4], []]


def test_empty_vocabulary_returns_no_matches(spark):
    assert tag_texts(spark, ["SQL"], []) == [[]]


@pytest.mark.parametrize("size", [60, 400], ids=["compiled", "joined"])
def test_matches_brute_force_on_random_text(spark, size):
    terms = list(dict.fromkeys(generate_texts(1, size, 4)))
    texts = generate_texts(2, 300, 25)
    assert tag_texts(spark, texts, terms) == [
        [term for term in terms if contains_term(text, term)] for text in texts
    ]


def test_taxonomy_counts_nested_terms_and_duplicate_postings(spark):
    terms = [
        "Bad Homburg",
        "Homburg",
        "HOMBURG",
        "Bad Homburg, Hessen",
        "Hessen ",
        "Kiel",
    ]
    texts = [
        "in Bad Homburg, Hessen",
        None,
        "Homburg Homburg",
        "Homburg Homburg",
        "Hessen ",
        "Hessen sucht",
    ]
    counts_df = tagging.count_term_postings(
        postings(spark, *[{"description": text} for text in texts]),
        spark.createDataFrame(zip(terms), "term string"),
    )
    assert_rows_equal(
        counts_df, list(zip(terms, [1, 3, 3, 1, 1, 0], [1, 1, 1, 1, 6, None]))
    )


def test_all_match_rules_handle_large_vocabulary(spark):
    terms = list(dict.fromkeys(generate_texts(1, 30_000, 6)))[:5000]
    texts = [None, "", *generate_texts(2, 150, 25)]
    postings_df = postings(spark, *[{"description": text} for text in texts])
    matches_by_rule = {
        rule: [
            (seq, term)
            for seq, text in enumerate(texts, 1)
            for term in terms
            if contains_term(text, term, rule)
        ]
        for rule in (Boundary.SUBSTRING, Boundary.WORD, Boundary.TOKEN)
    }
    counts = [Counter(term for _, term in pairs) for pairs in matches_by_rule.values()]
    word_matches = set(matches_by_rule[Boundary.WORD])
    assert len(terms) == 5000
    assert_rows_equal(
        match_rule_comparison(postings_df, terms),
        [(term, *(count[term] for count in counts)) for term in terms],
    )
    token_matches_df = find_token_matches(postings_df, terms).select(
        "ingest_seq", "skill_name", "by_word_rule"
    )
    assert_rows_equal(
        token_matches_df,
        [(*pair, pair in word_matches) for pair in matches_by_rule[Boundary.TOKEN]],
    )
