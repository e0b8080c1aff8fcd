import random
import unicodedata

from rosterspark.operators.people import find_name_variants
from rosterspark.plans import volunteers
from tests.support import to_multiset, read_rows, table


def normalize_text(text: str | None) -> str:
    decomposed = unicodedata.normalize("NFKD", text or "")
    return (
        "".join(c for c in decomposed if unicodedata.category(c)[0] != "M")
        .lower()
        .strip(" ")
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def brute_force_matches(entries: list[dict], members: list[dict]) -> dict[tuple, int]:
    names = {(row["team_id"], row["person"]) for row in entries if row["person"]}
    expected = {}
    for team, name in names - {(m["team_id"], m["person"]) for m in members}:
        candidates = (
            (
                edit_distance(normalize_text(name), normalize_text(text)),
                m["member_id"],
                m["person"],
            )
            for m in members
            for text in (m["person"], m["full_name"])
            if m["team_id"] == team and normalize_text(text) and normalize_text(name)
        )
        distance, member_id, person = min(
            (c for c in candidates if c[0] <= 1), default=[None] * 3
        )
        expected[team, name, member_id, person, distance] = 1
    return expected


def test_name_variants_match_brute_force_on_sample_data(spark, small_dir):
    entries = read_rows(small_dir, "shift_entries") + read_rows(
        small_dir, "survey_answers"
    )
    expected = brute_force_matches(entries, read_rows(small_dir, "team_members"))
    assert to_multiset(volunteers.name_variants(spark, small_dir)) == expected


def test_finds_all_matches_within_edit_distance_one(spark):
    rng = random.Random(5)

    def random_name() -> str | None:
        chars = rng.choices("abAÁcdeİ \xa0\u0301ﬁ🎥ｚΣς", k=rng.randint(0, 5))
        return rng.choice(["".join(chars)] * 9 + [None])

    entries = [
        {"team_id": rng.choice("xyz"), "person": random_name()} for _ in range(800)
    ]
    members = [
        {
            "member_id": n,
            "team_id": rng.choice("xy"),
            "person": random_name(),
            "full_name": random_name(),
        }
        for n in range(120)
    ]
    variants_df = find_name_variants(
        table(spark, "shift_entries", entries[:500]),
        table(spark, "survey_answers", entries[300:]),
        table(spark, "team_members", members),
    )
    expected = brute_force_matches(entries, members)
    assert {row[-1] for row in expected} == {0, 1, None}
    assert to_multiset(variants_df) == expected
