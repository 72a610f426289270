"""Tests comparing skill set analyses with brute-force results on inputs that exercise less common code paths."""

import random
from collections import Counter

import pytest

from skillmarket.operators import peers
from skillmarket.operators.gaps import gap_priorities
from skillmarket.operators.skill_sets import frequent_skill_sets, skill_cover_order
from tests.support import assert_rows_equal, make_warehouse


def generate_company_skills(num_skills: int, max_set_size: int) -> dict[str, set[str]]:
    rng = random.Random(num_skills)
    names = [f"S{i}" for i in range(num_skills)]
    weights = [1 / (i + 2) for i in range(num_skills)]
    return {
        f"Firma {i}": set(rng.choices(names, weights, k=rng.randint(1, max_set_size)))
        for i in range(300)
    }


@pytest.mark.parametrize(
    ("skills", "largest"), [(5, 3), (25, 14), (400, 6)], ids=["dense", "wide", "sparse"]
)
@pytest.mark.parametrize("deep", [False, True], ids=["one pass", "several passes"])
def test_company_peers_match_brute_force(spark, monkeypatch, skills, largest, deep):
    monkeypatch.setattr(
        peers, "_worth_another_pass", lambda _, __, depth: deep and depth <= 3
    )
    monkeypatch.setattr(peers, "HOLDERS_PER_BLOCK", 3)
    company_skills = generate_company_skills(skills, largest) | {"Allein": {"Cobol"}}
    expected = []
    for name, own_skills in company_skills.items():
        candidates = {
            peer: peer_skills
            for peer, peer_skills in company_skills.items()
            if peer != name
        }
        ranked = sorted(
            (-len(own_skills & peer_skills) / len(own_skills | peer_skills), peer)
            for peer, peer_skills in candidates.items()
        )
        top_peers = [
            (peer, len(own_skills & company_skills[peer]), -score)
            for score, peer in ranked[:5]
            if score
        ]
        expected += [(name, rank, *peer) for rank, peer in enumerate(top_peers, 1)]
    assert_rows_equal(
        peers.company_peers(make_warehouse(spark, company_skills)), expected
    )


def test_company_peers_prunes_most_pairs_for_diverse_skill_sets(spark, monkeypatch):
    rng = random.Random(0)
    match_counts = []
    original_overlaps = peers._overlaps
    names = [f"S{rank}" for rank in range(300)]
    weights = [1 / rank for rank in range(1, 301)]
    company_skills = {
        f"Firma {i}": set(rng.choices(names, weights, k=rng.randint(3, 20)))
        for i in range(2500)
    }

    def overlaps_spy(df):
        match_counts.append(df.count())
        return original_overlaps(df)

    monkeypatch.setattr(peers, "_overlaps", overlaps_spy)
    peer_rows = peers.company_peers(make_warehouse(spark, company_skills)).collect()
    assert (
        len(peer_rows) == 5 * len(company_skills)
        and sum(match_counts) < 0.1 * len(company_skills) ** 2
    )
    for name in rng.sample(list(company_skills), 100):
        ranked = sorted(
            (
                -len(company_skills[name] & skills)
                / len(company_skills[name] | skills),
                peer,
            )
            for peer, skills in company_skills.items()
        )
        top_peers = [peer for _, peer in ranked if peer != name][:5]
        assert [
            row.peer_name for row in sorted(row for row in peer_rows if row[0] == name)
        ] == top_peers


def test_gap_priorities_match_brute_force_with_many_skills(spark, no_small_lookups):
    company_skills = generate_company_skills(400, 6) | {
        "Allein": {"Cobol"},
        "Paar": {"Ada", "Lisp"},
        "Halb": {"Ada"},
    }
    mentions = Counter(skill for skills in company_skills.values() for skill in skills)
    cooccurrences = Counter(
        (skill, other)
        for skills in company_skills.values()
        for skill in skills
        for other in skills
    )
    expected = []
    for name, own_skills in company_skills.items():
        scores = {
            skill: sum(cooccurrences[own_skill, skill] for own_skill in own_skills)
            for skill in mentions.keys() - own_skills
        }
        top_skills = sorted(
            scores, key=lambda skill: (-scores[skill], -mentions[skill], skill)
        )[:3]
        expected += [
            (name, rank, skill, scores[skill], mentions[skill])
            for rank, skill in enumerate(top_skills, 1)
        ]
    assert_rows_equal(gap_priorities(make_warehouse(spark, company_skills)), expected)


@pytest.mark.parametrize("contenders", [2, 12, 30])
def test_cover_order_matches_greedy_set_cover_for_any_pass_size(spark, contenders):
    company_skills = generate_company_skills(16, 4)
    uncovered, expected = list(company_skills.values()), []
    while uncovered:
        gains = Counter(skill for skills in uncovered for skill in skills)
        best_skill = min(gains, key=lambda skill: (-gains[skill], skill))
        uncovered = [skills for skills in uncovered if best_skill not in skills]
        num_covered = len(company_skills) - len(uncovered)
        expected.append(
            (
                len(expected) + 1,
                best_skill,
                gains[best_skill],
                num_covered,
                100 * num_covered / len(company_skills),
            )
        )
    assert_rows_equal(
        skill_cover_order(make_warehouse(spark, company_skills).job_skills, contenders),
        expected,
    )


def test_min_support_threshold_is_inclusive(spark):
    skill_sets = [["A", "B", "C"]] * 7 + [["D", "E"]] * 6 + [["F"]] * 87
    job_skills_df = make_warehouse(
        spark, {str(i): skills for i, skills in enumerate(skill_sets)}
    ).job_skills
    expected = [
        (list(skills), len(skills), 7, 0.07) for skills in ("AB", "AC", "BC", "ABC")
    ]
    assert_rows_equal(frequent_skill_sets(job_skills_df, min_support=0.07), expected)
