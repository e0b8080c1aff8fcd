"""Monthly jobs that build documents and reports from the team leader's planning sheet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    get,
    inline,
    lit,
    size,
    struct,
    to_json,
)

from rosterspark.functions.documents import title
from rosterspark.functions.lists import all_matching_names
from rosterspark.model import (
    HEADER_TEXTS,
    PERSON,
    PERSON_DAY,
    ROLES,
    SECTIONS,
    TEAM_MONTH,
    Role,
)
from rosterspark.operators import flatten, nesting, rules
from rosterspark.operators.keyed import prefilter_by_batch
from rosterspark.operators.rendering import HTML, Layout, page
from rosterspark.session import checkpoint
from rosterspark.sources.folders import build_team_folder_name, write_new_folder
from rosterspark.sources.store import Store, Table
from rosterspark.sources.tables import Tables

DRAFT_KEY = ("draft_id", *TEAM_MONTH)

# Documents are stored as JSON Lines. Each line is a valid document that includes its draft ID.
DRAFT_DOCUMENTS = Table("draft_documents", format="json")
NEXT_DOCUMENTS = Table("next_documents", format="json")

# Every updated draft has a totals row, so this is the header table for the other outputs.
DRAFT_TOTALS = Table("draft_totals", ["draft_id"], month="period")
PUBLISHED_DOCUMENTS = Table(
    "published_documents", ["draft_id"], format="json", header=DRAFT_TOTALS.name
)
BREACHES, DRAFT_LOADS, DRAFT_REPORTS, WITHHELD = (
    Table(name, ["draft_id"], month="period", header=DRAFT_TOTALS.name)
    for name in ("breaches", "draft_loads", "draft_reports", "withheld_drafts")
)


def _missing_header_texts() -> Column:
    return all_matching_names(**{name: col(name).isNull() for name in HEADER_TEXTS})


def get_draft_staffing(
    drafts: DataFrame,
    services: DataFrame,
    entries: DataFrame,
    roles: Sequence[Role],
    whole_sheet: bool = False,
) -> DataFrame:
    """Return the services of the given drafts with their crew (see ``nesting.with_crew``).

    The scans are prefiltered to these drafts. Set ``whole_sheet`` when passing all drafts to skip
    the prefilter, which would only add overhead. The result is the same either way.
    """
    if not whole_sheet:
        services = prefilter_by_batch(services, drafts, ["draft_id"])
        entries = prefilter_by_batch(entries, services, ["service_id"])
    draft_services = services.join(drafts, "draft_id", "left_semi")
    return checkpoint(nesting.with_crew(draft_services, entries, roles))


def update_drafts(
    drafts: DataFrame,
    services: DataFrame,
    entries: DataFrame,
    restrictions: DataFrame,
    commitments: DataFrame,
    answers: DataFrame,
    store: Store,
    roles: Sequence[Role] = ROLES,
    layout: Layout = HTML,
    whole_sheet: bool = False,
) -> None:
    """Validate, aggregate and publish the given drafts in one commit, leaving others unchanged.

    Staffing rule violations are recorded but do not block publication. A draft with a missing
    header field is withheld: it gets totals and loads, but no document or report. Unless
    ``whole_sheet`` is set, the rule tables are prefiltered to assigned people before aggregation.
    """
    staffed_services = get_draft_staffing(drafts, services, entries, roles, whole_sheet)
    shifts = staffed_services.select("draft_id", "service_id", inline("crew"))
    if not whole_sheet:
        n_shifts = shifts.count()
        restrictions = prefilter_by_batch(restrictions, shifts, PERSON, n_shifts)
        commitments = prefilter_by_batch(commitments, shifts, PERSON_DAY, n_shifts)
        answers = prefilter_by_batch(answers, shifts, PERSON_DAY, n_shifts)
    violations = rules.rule_violations(shifts, restrictions, commitments, answers)
    headers = drafts.withColumn("missing", _missing_header_texts())
    documents = checkpoint(nesting.nest_drafts(headers, staffed_services, roles))
    is_complete = size("missing") == 0
    published = documents.filter(is_complete).drop("missing")
    totals = flatten.period_headers(
        documents.withColumns(
            {
                "top_person": get("turnos_por_persona.nombre", 0),
                "published": is_complete,
            }
        ).drop("missing")
    )
    outputs = {
        BREACHES: violations.join(drafts.select("draft_id", "period"), "draft_id"),
        DRAFT_TOTALS: totals,
        DRAFT_LOADS: flatten.declared_loads(documents.drop("missing")),
        PUBLISHED_DOCUMENTS: published,
        DRAFT_REPORTS: published.select(
            *DRAFT_KEY, title().alias("title"), page(roles, layout).alias("html")
        ),
        WITHHELD: documents.select(
            *DRAFT_KEY, explode("missing").alias("missing_field")
        ),
    }
    store.commit(*(table.upsert(df) for table, df in outputs.items()))


def monthly_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check rules, count shifts, build the document and publish the report for every draft."""
    tables = Tables(spark, data_dir)
    store = Store(spark, output)
    update_drafts(
        tables["roster_drafts"],
        tables["draft_services"],
        tables["shift_entries"],
        tables["restrictions"],
        tables["commitments"],
        tables["survey_answers"],
        store,
        whole_sheet=True,
    )
    violation_counts = store.read(BREACHES).groupBy("draft_id").count()
    return (
        store.read(DRAFT_TOTALS)
        .join(violation_counts, "draft_id", "left")
        .selectExpr(
            *DRAFT_KEY,
            "n_services",
            "n_shifts",
            "n_people",
            "top_person",
            "coalesce(count, 0) AS n_breaches",
            "published",
        )
    )


def nest_schedules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every draft of the planning sheet as a monthly JSON document."""
    tables = Tables(spark, data_dir)
    store = Store(spark, output)
    staffed_services = nesting.with_crew(
        tables["draft_services"], tables["shift_entries"]
    )
    store.commit(
        DRAFT_DOCUMENTS.replace(
            nesting.nest_drafts(tables["roster_drafts"], staffed_services)
        )
    )
    return store.read(DRAFT_DOCUMENTS).select(
        *DRAFT_KEY,
        to_json("dias").alias("dias"),
        to_json("notas").alias("notas"),
        to_json(struct(*SECTIONS)).alias("document"),
    )


def open_next_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create each team's next monthly document with its last draft's header and no assignments."""
    store = Store(spark, output)
    documents = nesting.next_month_documents(Tables(spark, data_dir)["roster_drafts"])
    store.commit(NEXT_DOCUMENTS.replace(documents))
    next_documents = store.read(NEXT_DOCUMENTS).withColumn(
        "days", array_join("dias.fecha", ",")
    )
    return flatten.period_headers(next_documents).selectExpr(
        "team_id",
        "from_draft_id",
        "period",
        "title",
        *HEADER_TEXTS,
        "days",
        "int(n_services) AS n_services",
    )


def export_documents(documents: DataFrame, folder: str) -> int:
    """Write documents as indented JSON for editing, under ``team_id=<team>/`` in a new folder.

    File names combine the month and the document's other IDs, such as ``draft_id``.
    """
    id_columns = [
        name for name in documents.drop("team_id").columns if name.endswith("_id")
    ]
    file_name = concat(concat_ws("_", "period", *id_columns), lit(".json"))
    path = concat_ws("/", build_team_folder_name(col("team_id")), file_name)
    json_text = to_json(struct(*SECTIONS), {"pretty": "true"})
    return write_new_folder(documents, folder, path, json_text)
