"""Fuzzy matching and entity resolution for people identified only by manually entered names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    explode,
    expr,
    length,
    regexp_replace,
    struct,
    trim,
    when,
)

from rosterspark.functions.text import normalise_name, lower_case
from rosterspark.model import PERSON
from rosterspark.operators import graphs
from rosterspark.operators.facts import filter_named
from rosterspark.operators.keyed import join_on, lacking, aggregate_by_key
from rosterspark.session import checkpoint

# Anything shorter is a placeholder rather than a phone number.
MIN_PHONE_DIGITS = 8


def _explode_deletion_hashes(names: DataFrame, col_name: str) -> DataFrame:
    """Emit one row per distinct hash of the string and each of its single-character deletions."""
    deletion_sql = f"concat(left({col_name}, i), substring({col_name}, i + 2))"
    hashes_sql = f"array_distinct(transform(sequence(0, length({col_name})), i -> xxhash64({deletion_sql})))"
    return names.selectExpr(
        "*", f"explode(if({col_name} != '', {hashes_sql}, NULL)) AS probe"
    )


def find_name_variants(
    entries: DataFrame, answers: DataFrame, members: DataFrame
) -> DataFrame:
    """Return names that match no member, each with the closest member within one edit, if any.

    Normalised names are compared with both a member's display name and full name; ties go to the
    lowest ``member_id``. Two strings within edit distance 1 become equal after deleting at most one
    character from each. Joining on these deletion variants finds every match without a pairwise
    comparison of all the names in a team.
    """
    entered_names = aggregate_by_key(
        filter_named(entries.select(*PERSON).union(answers.select(*PERSON))), PERSON
    )
    unmatched = checkpoint(lacking(entered_names, members, PERSON))
    spellings = members.selectExpr("*", "explode(array(person, full_name)) AS name")
    spellings = aggregate_by_key(
        spellings.withColumn("spelling", normalise_name("name")),
        ["team_id", "spelling"],
        member=expr("min(struct(member_id, person AS member_name))"),
    )
    # Spark's size estimate ignores the explode, so hint a sort-merge join to prevent a broadcast.
    candidates = join_on(
        _explode_deletion_hashes(
            unmatched.withColumn("typed", normalise_name("person")), "typed"
        ),
        _explode_deletion_hashes(spellings, "spelling").hint("merge"),
        ["team_id", "probe"],
    ).selectExpr(*PERSON, "levenshtein(typed, spelling) AS distance", "member")
    closest = aggregate_by_key(
        candidates.filter("distance <= 1"),
        PERSON,
        best=F.min(struct("distance", "member")),
    )
    matches = closest.select(*PERSON, "best.member.*", "best.distance")
    return join_on(unmatched, matches, PERSON, "left")


def resolve_member_identities(members: DataFrame) -> DataFrame:
    """Assign one identity to sign-ups connected by shared emails or phone numbers, across teams.

    Each sign-up is linked only to the lowest ``member_id`` with the same contact, so the edge count
    for a widely shared contact is linear rather than quadratic.
    """
    email = lower_case(trim("email"))
    phone = regexp_replace("phone", "[^0-9]", "")
    valid_contacts = array(
        when(email.contains("@"), email), when(length(phone) >= MIN_PHONE_DIGITS, phone)
    )
    contacts = members.select("member_id", explode(valid_contacts).alias("contact"))
    contacts = contacts.filter("contact IS NOT NULL")
    shared = aggregate_by_key(
        contacts, ["contact"], first=F.min("member_id"), n=count("*")
    ).filter("n > 1")
    edges = join_on(contacts, shared, ["contact"]).filter("member_id != first")
    components = checkpoint(
        graphs.connected_components(edges.selectExpr("first AS a", "member_id AS b"))
    ).withColumnRenamed("node", "member_id")
    identities = aggregate_by_key(
        components.join(members, "member_id"),
        ["component"],
        identity_id=F.min("member_id"),
        n_signups=count("*"),
        n_teams=count_distinct("team_id"),
    )
    member_identities = join_on(components, identities, ["component"])
    return members.join(member_identities, "member_id", "left").selectExpr(
        "member_id",
        *PERSON,
        "coalesce(identity_id, member_id) AS identity_id",
        "coalesce(n_signups, 1) AS n_signups",
        "coalesce(n_teams, 1) AS n_teams",
    )
