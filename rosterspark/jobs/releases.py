"""Release checks: publish a save only if it is valid, has a message and changes the content."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterspark.jobs.ingest import quarantine_invalid_saves
from rosterspark.model import ROLES, TEAM_MONTH, Role
from rosterspark.operators.history import (
    RELEASE_CHECK_COLUMNS,
    release_outcomes,
    with_digest,
)
from rosterspark.operators.keyed import semi_join, join_on, latest_by_key, union_by_name
from rosterspark.operators.parsing import parse_saves, with_sections
from rosterspark.operators.rendering import HTML, Layout, page
from rosterspark.session import checkpoint
from rosterspark.sources.store import Store, Table
from rosterspark.sources.tables import Tables

OUTCOMES = Table("release_outcomes", ["save_id"], month="period")
RELEASES = Table("releases", ["save_id"], month="period")

# Saves that share this key have the same document and report.
_VERSION_KEY = (*TEAM_MONTH, "digest")


def _compute_outcomes(parsed: DataFrame, store: Store) -> DataFrame:
    """Compute release outcomes for new saves and all stored saves of the same team and month."""
    new_saves = store.unseen(OUTCOMES, parsed.select(*RELEASE_CHECK_COLUMNS))
    stored = semi_join(
        store.read_near(OUTCOMES, new_saves, by=TEAM_MONTH), new_saves, TEAM_MONTH
    )
    return release_outcomes(union_by_name(new_saves, stored))


def _reuse_stored_releases(due: DataFrame, store: Store) -> DataFrame:
    """Build releases by reusing the document and report of a stored release with the same body."""
    stored = semi_join(
        store.read_near(RELEASES, due, by=_VERSION_KEY), due, _VERSION_KEY
    )
    contents = latest_by_key(stored, _VERSION_KEY, ["save_id"]).drop(
        "save_id", "message"
    )
    return join_on(due, contents, _VERSION_KEY)


def release(
    saves: DataFrame, store: Store, roles: Sequence[Role] = ROLES, layout: Layout = HTML
) -> None:
    """Run the release checks and append each new release with its message, document and report.

    Late-arriving saves are ordered by save time. This can renumber subsequent releases and turn
    a save from an earlier run from ``unchanged`` into a release.
    """
    parsed = checkpoint(with_digest(parse_saves(saves)))
    outcomes = checkpoint(_compute_outcomes(parsed, store))
    published = outcomes.filter("outcome = 'published'").select(
        "save_id", *_VERSION_KEY, "message"
    )
    pending = store.unseen(RELEASES, published)
    pending_in_batch = parsed.dropDuplicates(["save_id"]).join(
        pending, "save_id", "left_semi"
    )
    releases = with_sections(pending_in_batch).select(
        *pending.columns,
        col("body").alias("document"),
        page(roles, layout).alias("html")
    )
    if RELEASES in store:
        pending_from_prior_runs = pending.join(
            parsed.select("save_id"), "save_id", "left_anti"
        )
        releases = releases.unionByName(
            _reuse_stored_releases(pending_from_prior_runs, store)
        )
    store.commit(
        OUTCOMES.upsert(outcomes),
        RELEASES.append(releases),
        quarantine_invalid_saves(parsed, store),
    )


def release_history(store: Store) -> DataFrame:
    """Return all releases, numbered per team and month, with their message, document and report."""
    published = store.read(OUTCOMES).filter("outcome = 'published'")
    return store.read(RELEASES).join(
        published.select("save_id", "saved_at", "release_no"), "save_id"
    )


def latest_releases(store: Store) -> DataFrame:
    """Return the latest release for each team and month."""
    return latest_by_key(release_history(store), TEAM_MONTH, ["release_no"])


def release_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the release checks, store the release history and return each save's outcome."""
    store = Store(spark, output)
    release(Tables(spark, data_dir).saves(), store)
    return store.read(OUTCOMES).select(
        "save_id", *TEAM_MONTH, "outcome", "release_no", "live_save_id"
    )
