"""Release a design change by re-rendering every page of a site from the site's own documents."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    get,
    lit,
    regexp_extract,
    sort_array,
    struct,
    try_to_date,
)

from rosterspark.functions.text import placeholders, unescape_html
from rosterspark.jobs.site import (
    DESIGN_RELEASES,
    DOCUMENT,
    PAGE,
    site_document_digest,
    read_home_metadata,
    release_to_site,
)
from rosterspark.model import ROLES, TEAM_MONTH, Role
from rosterspark.operators.keyed import aggregate_by_key
from rosterspark.operators.parsing import parse_saves, valid_saves, with_sections
from rosterspark.operators.rendering import HTML, page
from rosterspark.session import checkpoint
from rosterspark.sources.files import (
    Folder,
    repartition_by_file_count,
    repartition_by_file_size,
)
from rosterspark.sources.folders import (
    decode_content,
    build_month_file_path,
    build_team_file_path,
    extract_team_id,
)
from rosterspark.sources.store import Store, Table
from rosterspark.sources.tables import Tables

INVALID_DOCUMENTS = Table("invalid_site_documents")

# The default template with the location in the title, so readers can tell bookmarks apart.
LOCATION_TITLE_TEMPLATE = HTML.page.replace(
    "<title>{title}", "<title>{title}, {location}"
)


def site_documents(site: Folder) -> DataFrame:
    """Return the document rows of ``Folder.files`` with their ``team_id`` and ``period``."""
    month = regexp_extract("path", r"^[^/]*/(\d{4}-\d\d)/", 1)
    files = site.files().withColumns(
        {
            "team_id": extract_team_id(col("path")),
            "period": try_to_date(month, "yyyy-MM"),
        }
    )
    return files.dropna().filter(col("path") == build_month_file_path(DOCUMENT))


def site_pages(site: Folder) -> DataFrame:
    """Return ``(team_id, period, kind, path)`` for each page expected from the site's documents.

    ``kind`` is ``month`` or ``home``, and ``n_bytes`` is the document size. A home page shows the
    month in the team's home metadata, falling back to the most recently modified document.
    """
    documents = site_documents(site)
    months_by_mtime = sort_array(
        collect_list(struct("modified_micros", "period", "n_bytes"))
    )
    teams = repartition_by_file_count(
        aggregate_by_key(documents, ["team_id"], months=months_by_mtime),
        documents.count(),
    )
    matching_months = F.filter(
        "months", lambda month: month["period"] == col("noted.period")
    )
    home_pages = (
        teams.withColumn("noted", read_home_metadata(site))
        .withColumn(
            "shown", coalesce(get(matching_months, 0), element_at("months", -1))
        )
        .select(
            "team_id",
            "shown.period",
            lit("home"),
            build_team_file_path(PAGE),
            "shown.n_bytes",
        )
    )
    month_pages = documents.select(
        *TEAM_MONTH, lit("month"), build_month_file_path(PAGE), "n_bytes"
    )
    return checkpoint(
        month_pages.union(home_pages).toDF(*TEAM_MONTH, "kind", "path", "n_bytes")
    )


def _is_design_recorded(
    store: Store, template: str, message: str, invalid: DataFrame
) -> bool:
    if DESIGN_RELEASES not in store:
        return False
    last_release = store.read(DESIGN_RELEASES).orderBy(desc("written_by")).first()
    stored_invalid = store.read(INVALID_DOCUMENTS)
    differences = stored_invalid.exceptAll(invalid).union(
        invalid.exceptAll(stored_invalid)
    )
    return (last_release.template, last_release.message) == (
        template,
        message,
    ) and differences.isEmpty()


def release_design(
    template: str,
    message: str,
    store: Store,
    folder: str,
    roles: Sequence[Role] = ROLES,
) -> int:
    """Re-render an existing site's pages with ``template`` and return the number of changed files.

    Pages are built only from the site's own files, and documents are never modified. Manually
    edited or deleted pages are rebuilt too. Documents that are no longer valid keep their pages
    and are listed in ``invalid_site_documents``.

    The operation is idempotent. The release is recorded last, so an interrupted run can be retried,
    and later releases through this store keep the design. An empty message or unusable template
    raises an error before anything is written.
    """
    if not message:
        raise ValueError("A release needs a message")
    if not placeholders(template):
        raise ValueError("The template has no placeholder to fill")
    html = page(roles, replace(HTML, page=template))
    site = Folder(store.spark, folder)

    pages = repartition_by_file_size(site_pages(site))
    raw_documents = pages.withColumn(
        "body", site.content(build_month_file_path(DOCUMENT), "n_bytes")
    )
    decoded = raw_documents.withColumn(
        "body", decode_content(col("body"))
    ).withColumnRenamed("period", "filed")
    parsed = checkpoint(parse_saves(decoded).drop("body"))
    n_files = site.write(with_sections(valid_saves(parsed)), (col("path"), html))

    invalid = (
        parsed.filter("error_code IS NOT NULL AND kind = 'month'")
        .withColumn("period", col("filed"))
        .select(
            *TEAM_MONTH, build_month_file_path(DOCUMENT).alias("path"), "error_code"
        )
    )
    if n_files or not _is_design_recorded(store, template, message, invalid):
        release_metadata = {
            "message": message,
            "template": template,
            "n_files": n_files,
        }
        record = store.spark.range(1, numPartitions=1).select(
            lit(store.version + 1).alias("written_by"),
            *(lit(value).alias(name) for name, value in release_metadata.items()),
        )
        store.commit(DESIGN_RELEASES.append(record), INVALID_DOCUMENTS.replace(invalid))
    return n_files


def _title_of(html: Column) -> Column:
    return unescape_html(regexp_extract(html, r"(?is)<title[^>]*>(.*?)</title>", 1))


def release_redesign(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    template: str = LOCATION_TITLE_TEMPLATE,
    message: str = "Show the location in the title",
) -> DataFrame:
    """Release the saves to the store's ``site`` folder, apply ``template`` and return all pages."""
    store = Store(spark, output)
    folder = f"{store.root}/site"
    site = Folder(spark, folder)
    site.location.make_folder()
    release_to_site(Tables(spark, data_dir).saves(), store, folder)

    page_html = site.content("path", "n_bytes").cast("string")
    original_pages = checkpoint(
        repartition_by_file_size(site_pages(site)).withColumn(
            "old_title", _title_of(page_html)
        )
    )
    release_design(template, message, store, folder)
    return original_pages.withColumn("html", page_html).select(
        *TEAM_MONTH,
        "kind",
        "old_title",
        _title_of(col("html")).alias("new_title"),
        site_document_digest(site).alias("document_sha256"),
        "html",
    )
