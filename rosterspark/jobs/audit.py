"""Detect drift between a site and what was released to it.

A site is a folder of plain files, so it can be edited without going through the store. Page edits
are overwritten by the next release, and document edits are not reflected in any page. Documents are
compared with the digests recorded in the store, and pages with the HTML rendered from their
documents. Each file is read once, in a Spark task, and only digests are stored or shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, sha2, when

from rosterspark.functions.lists import first_matching_name
from rosterspark.jobs.redesign import site_documents
from rosterspark.jobs.site import DOCUMENT, PAGE, SITE_PAGES, current_design
from rosterspark.model import ROLES, SAVE_ORDER, TEAM_MONTH, Role
from rosterspark.operators.keyed import latest_by_key
from rosterspark.operators.parsing import parse_saves, with_sections
from rosterspark.operators.rendering import Layout, page
from rosterspark.session import checkpoint
from rosterspark.sources.files import Folder, repartition_by_file_size
from rosterspark.sources.folders import (
    decode_content,
    build_month_file_path,
    build_team_file_path,
)
from rosterspark.sources.store import Store, Table

SITE_FINDINGS = Table("site_findings")


def _months_to_audit(store: Store, site: Folder) -> DataFrame:
    """Return the team-months in the store or on the site, flagging those expected on a home page."""
    released = store.read(SITE_PAGES).select(*TEAM_MONTH, *SAVE_ORDER, "digest")
    home_months = latest_by_key(released, ["team_id"], SAVE_ORDER).selectExpr(
        *TEAM_MONTH, "true AS is_home"
    )
    return checkpoint(
        released.selectExpr(*TEAM_MONTH, "digest AS recorded")
        .join(home_months, list(TEAM_MONTH), "left")
        .join(
            site_documents(site).select(*TEAM_MONTH, "n_bytes"),
            list(TEAM_MONTH),
            "full",
        )
        .fillna({"n_bytes": 0, "is_home": False})
        .withColumn("path", build_month_file_path(DOCUMENT))
    )


def _audit_documents(months: DataFrame, site: Folder, html: Column) -> DataFrame:
    """Return each month with its document ``status`` and expected page digest (``due``)."""
    raw_files = repartition_by_file_size(months).withColumn(
        "body", site.content("path", "n_bytes")
    )
    decoded = raw_files.withColumns(
        {"found": sha2("body", 256), "body": decode_content(col("body"))}
    )
    parsed = with_sections(parse_saves(decoded.withColumnRenamed("period", "filed")))
    status = first_matching_name(
        missing=isnull("found"),
        invalid=isnotnull("error_code"),
        misfiled=col("period") != col("filed"),
        unreleased=isnull("recorded"),
        edited=col("found") != col("recorded"),
        otherwise="ok",
    )
    return checkpoint(
        parsed.select(
            "team_id",
            col("filed").alias("period"),
            "is_home",
            "n_bytes",
            status.alias("status"),
            when(isnull("error_code"), sha2(html, 256)).alias("due"),
        )
    )


def _audit_pages(documents: DataFrame, site: Folder) -> DataFrame:
    page_kinds = expr("explode(if(is_home, array('month', 'home'), array('month')))")
    path = when(col("kind") == "home", build_team_file_path(PAGE)).otherwise(
        build_month_file_path(PAGE)
    )
    status = first_matching_name(
        missing=isnull("found"),
        unchecked=isnull("due"),
        differs=col("found") != col("due"),
        otherwise="ok",
    )
    return (
        documents.withColumn("kind", page_kinds)
        .withColumn("path", path)
        .withColumn("found", sha2(site.content("path", "n_bytes"), 256))
        .select(*TEAM_MONTH, "kind", "path", status.alias("status"))
    )


def audit_site(
    store: Store,
    site_dir: str,
    roles: Sequence[Role] = ROLES,
    layout: Layout | None = None,
) -> DataFrame:
    """Return ``(team_id, period, kind, path, status)`` per file of a site released by ``store``.

    A ``document`` gets the first status that applies: ``missing`` (or unreadable), ``invalid``,
    ``misfiled`` (its path and content disagree on the month), ``unreleased``, ``edited`` (since its
    release) or ``ok``. A ``month`` or ``home`` page gets ``missing``, ``unchecked`` (no valid
    document), ``differs`` (from its document rendered with ``layout``) or ``ok``. ``layout``
    defaults to the current design. A home page is compared with the month of its team's latest
    released save.

    Files that are not ``ok`` overwrite the ``site_findings`` table. The site is never modified,
    and its other files, such as images, are ignored.
    """
    site = Folder(store.spark, site_dir)
    html = page(roles, layout or current_design(store))
    documents = _audit_documents(_months_to_audit(store, site), site, html)
    document_files = documents.select(
        *TEAM_MONTH, lit("document"), build_month_file_path(DOCUMENT), "status"
    )
    files = checkpoint(_audit_pages(documents, site).union(document_files))
    store.commit(SITE_FINDINGS.replace(files.filter("status != 'ok'")))
    return files
