"""Release saves to a static site: a document and page per month, and a home page per team.

::

    <site>/team_id=media/2026-05/schedule.json   the month's document, exactly as saved
    <site>/team_id=media/2026-05/index.html      the month's rendered page
    <site>/team_id=media/index.html              home page, showing the team's latest save
    <site>/team_id=media/home.json               home page metadata (month and save)

A release only opens files for the teams and months in its batch, and only reads those months'
records.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    from_json,
    greatest,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    parse_json,
    sha2,
    struct,
    to_json,
)

from rosterspark.functions.dates import month_start
from rosterspark.functions.documents import title
from rosterspark.functions.lists import first_matching_name
from rosterspark.jobs.intake import SECOND_RUN_CUTOFF, split_by_arrival
from rosterspark.model import ROLES, SAVE_ORDER, TEAM_MONTH, Role
from rosterspark.operators.changes import with_changes
from rosterspark.operators.history import with_digest
from rosterspark.operators.keyed import (
    semi_join,
    join_on,
    lacking,
    latest_by_key,
    aggregate_by_key,
)
from rosterspark.operators.parsing import parse_saves, valid_saves, with_sections
from rosterspark.operators.rendering import HTML, Layout, page
from rosterspark.session import checkpoint, staged
from rosterspark.sources.files import Folder, repartition_by_file_count
from rosterspark.sources.folders import (
    decode_content,
    build_month_file_path,
    build_team_file_path,
)
from rosterspark.sources.store import BatchStats, Store, Table
from rosterspark.sources.tables import Tables

PAGE = "index.html"
DOCUMENT = "schedule.json"
HOME_NOTE = "home.json"

# Current site state, append-only release history, and rejected saves.
SITE_PAGES = Table("site_pages", TEAM_MONTH, month="period")
SITE_RELEASES = Table("site_releases", month="period")
DESIGN_RELEASES = Table("design_releases")
REFUSED_SAVES = Table("refused_saves", ["save_id"], month="saved_in")

_RELEASE_COLUMNS = (*TEAM_MONTH, *SAVE_ORDER, "message", "digest")

# Home metadata schema and a lossless timestamp format. Later saves compare as greater.
_HOME_SCHEMA = "saved_at TIMESTAMP_NTZ, save_id BIGINT, period DATE"
_HOME_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def current_design(store: Store) -> Layout:
    """Return the layout of the latest design release, or the default layout if there is none."""
    if DESIGN_RELEASES not in store:
        return HTML
    template = (
        store.read(DESIGN_RELEASES).agg(max_by("template", "written_by")).first()[0]
    )
    return replace(HTML, page=template)


def read_home_metadata(site: Folder) -> Column:
    """Read the home page's ``(saved_at, save_id, period)`` for each row's team; null if missing."""
    return from_json(
        site.content(build_team_file_path(HOME_NOTE)).cast("string"),
        _HOME_SCHEMA,
        _HOME_JSON_OPTIONS,
    )


def site_document_digest(site: Folder) -> Column:
    """Return the SHA-256 of the published document for each row's team and month."""
    return sha2(site.content(build_month_file_path(DOCUMENT)), 256)


def _validate_saves(saves: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` (null if accepted) and a ``row_id`` to distinguish duplicates.

    The result is staged in columnar form, so only the file-writing step rereads the bodies.
    """
    reason = coalesce("error_code", expr("if(message != '', NULL, 'no_message')"))
    return staged(
        with_sections(with_digest(parse_saves(saves))).select(
            *_RELEASE_COLUMNS,
            "source_file",
            "body",
            title().alias("title"),
            reason.alias("reason"),
            monotonically_increasing_id().alias("row_id"),
        )
    )


def _select_saves_to_release(
    releasable: DataFrame, extent: BatchStats, store: Store, site: Folder
) -> DataFrame:
    """Select the latest save per team-month, unless its digest matches both site and store."""
    latest = latest_by_key(
        releasable.select(*_RELEASE_COLUMNS, "title", "row_id"), TEAM_MONTH, SAVE_ORDER
    )
    recorded = store.read_near(SITE_PAGES, releasable, extent=extent)
    recorded = recorded.selectExpr(*TEAM_MONTH, "digest AS recorded")
    return (
        repartition_by_file_count(
            join_on(latest, recorded, TEAM_MONTH, "left"), extent.n_rows
        )
        .withColumn("on_site", site_document_digest(site))
        .filter("NOT (digest <=> recorded AND digest <=> on_site)")
    )


def _write_months(saves: DataFrame, due: DataFrame, html: Column, site: Folder) -> int:
    """Write the page and document for each save in ``due``, rendering pages on the fly."""
    if not (n_due := due.count()):
        return 0
    bodies = repartition_by_file_count(
        saves.select("row_id", *TEAM_MONTH, "body"), n_due, "row_id"
    )
    bodies = bodies.join(due.select("row_id").hint("shuffle_hash"), "row_id")
    documents = with_sections(bodies.withColumn("document", parse_json("body")))
    return site.write(
        documents,
        (build_month_file_path(PAGE), html),
        (build_month_file_path(DOCUMENT), col("body")),
    )


def _compute_home_updates(
    written: DataFrame, n_written: int, store: Store, site: Folder
) -> DataFrame:
    """Return ``(team_id, home)`` with the latest save across all pages of each updated team.

    This is normally a save just written or the one in the home metadata. A team's other months are
    only read when the save in its metadata has been overwritten by an older one.
    """
    save = struct(*SAVE_ORDER, "period")
    teams = aggregate_by_key(
        written, ["team_id"], home=F.max(save), months=collect_set("period")
    )
    teams = checkpoint(
        repartition_by_file_count(teams, n_written).withColumn(
            "noted", read_home_metadata(site)
        )
    )
    is_reverted = expr(
        "(noted > home AND array_contains(months, noted.period)) IS TRUE"
    )
    homes = teams.filter(~is_reverted).select(
        "team_id", greatest("home", "noted").alias("home")
    )
    reverted = teams.filter(is_reverted).select("team_id", "home")
    if SITE_PAGES in store and not reverted.isEmpty():
        other_months = lacking(
            semi_join(store.read(SITE_PAGES), reverted, ["team_id"]),
            written,
            TEAM_MONTH,
        )
        reverted = latest_by_key(
            reverted.union(other_months.select("team_id", save)), ["team_id"], ["home"]
        )
    return homes.union(reverted)


def _write_home_pages(homes: DataFrame, site: Folder) -> int:
    pages = homes.select("*", "home.period").withColumn(
        "html", site.content(build_month_file_path(PAGE))
    )
    metadata_file = (
        build_team_file_path(HOME_NOTE),
        to_json("home", _HOME_JSON_OPTIONS),
    )
    return site.write(
        pages.dropna(subset="html"),
        (build_team_file_path(PAGE), col("html")),
        metadata_file,
    )


def release_to_site(
    saves: DataFrame,
    store: Store,
    site_dir: str,
    roles: Sequence[Role] = ROLES,
    layout: Layout | None = None,
) -> int:
    """Publish each team-month's latest valid save with a message; return the changed file count.

    Months with an unchanged document are skipped. Each file is replaced atomically and the release
    is committed only after all files are written, so an interrupted run is safe to retry.
    Saves that are invalid or have no message are logged in ``refused_saves`` with the reason.
    ``layout`` defaults to ``current_design``.
    """
    site = Folder(store.spark, site_dir)
    html = page(roles, layout or current_design(store))
    parsed = _validate_saves(saves)
    releasable = parsed.filter("reason IS NULL")
    batch_stats = BatchStats(releasable, "period")
    due = checkpoint(
        _select_saves_to_release(releasable, batch_stats, store, site).select(
            *_RELEASE_COLUMNS,
            "title",
            lit(store.version + 1).alias("written_by"),
            isnull("recorded").alias("is_first"),
            "row_id",
        )
    )
    n_files = _write_months(releasable, due, html, site)
    n_files += _write_home_pages(
        _compute_home_updates(due, batch_stats.n_rows, store, site), site
    )

    releases = due.drop("row_id")
    rejected = parsed.filter("reason IS NOT NULL").select(
        "save_id",
        "team_id",
        "source_file",
        "reason",
        month_start("saved_at").alias("saved_in"),
    )
    store.commit(
        SITE_PAGES.upsert(releases),
        SITE_RELEASES.append(releases),
        REFUSED_SAVES.append(store.unseen(REFUSED_SAVES, rejected).distinct()),
    )
    return n_files


def pending_changes(saves: DataFrame, site_dir: str) -> DataFrame:
    """Dry-run a release of each team-month's latest valid save, without writing to the site.

    Each month is marked ``created``, ``updated``, or ``untouched`` (identical document). An update
    lists its ``changes``, which are empty if only the file's formatting differs.
    """
    site = Folder(saves.sparkSession, site_dir)
    parsed = checkpoint(valid_saves(parse_saves(saves)))
    edits = with_digest(parsed).selectExpr(
        *TEAM_MONTH, *SAVE_ORDER, "digest", "document AS new"
    )
    latest = repartition_by_file_count(
        latest_by_key(edits, TEAM_MONTH, SAVE_ORDER), parsed.count()
    )
    with_content = latest.withColumn(
        "content", site.content(build_month_file_path(DOCUMENT))
    )
    action = first_matching_name(
        created=isnull("content"),
        untouched=sha2("content", 256) == col("digest"),
        otherwise="updated",
    )
    bodies = with_content.withColumns(
        {"action": action, "body": decode_content(col("content"))}
    )
    versions = parse_saves(bodies.withColumnRenamed("period", "filed")).selectExpr(
        "team_id",
        "filed AS period",
        "save_id",
        "action",
        "document AS old",
        "if(action = 'created', NULL, new) AS new",
    )
    return with_changes(versions)


def site_contents(store: Store, site_dir: str, since_version: int = 0) -> DataFrame:
    """List the published months with their change status since the given store version.

    ``is_home`` and ``document_sha256`` are derived from the site's files, and ``path`` points to
    the month's page.
    """
    site = Folder(store.spark, site_dir)
    pages = store.read(SITE_PAGES)
    action = first_matching_name(
        untouched=col("written_by") <= since_version,
        created=col("is_first"),
        otherwise="updated",
    )
    return repartition_by_file_count(pages, pages.count()).select(
        *TEAM_MONTH,
        "save_id",
        "message",
        "title",
        action.alias("action"),
        col("period").eqNullSafe(read_home_metadata(site)["period"]).alias("is_home"),
        site_document_digest(site).alias("document_sha256"),
        build_month_file_path(PAGE).alias("path"),
    )


def release_site(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = SECOND_RUN_CUTOFF,
) -> DataFrame:
    """Release pre-cutoff saves, then all saves, to ``<store>/site`` and report the changes."""
    store = Store(spark, output)
    saves = Tables(spark, data_dir).saves()
    site_dir = f"{store.root}/site"
    release_to_site(split_by_arrival(saves, cutoff)[0], store, site_dir)
    first_version = store.version
    release_to_site(saves, store, site_dir)
    return site_contents(store, site_dir, first_version)
