"""Validate edited files before release, without publishing or modifying them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    format_string,
    isnull,
    lit,
    when,
    zeroifnull,
)

from rosterspark.functions.lists import first_matching_name
from rosterspark.jobs.intake import parse_for_loading
from rosterspark.model import ROLES, TEAM_MONTH, TOTALS, Role
from rosterspark.operators import flatten, rules, totals, validation
from rosterspark.operators.keyed import union_by_name
from rosterspark.operators.parsing import (
    parse_saves,
    rejected_saves,
    valid_saves,
    with_sections,
)
from rosterspark.operators.save_errors import locate_errors
from rosterspark.session import checkpoint
from rosterspark.sources.store import Store, Table
from rosterspark.sources.tables import Tables

SAVE_ERRORS = Table("save_errors")
REVIEW_FINDINGS = Table("review_findings")
REVIEW_VERDICTS = Table("review_verdicts")

_FILE_COLUMNS = ("save_id", *TEAM_MONTH, "source_file")

# Maps each count column of a verdict to the finding kind whose distinct paths it counts.
_COUNT_COLUMN_KINDS = {
    "n_warnings": "warning",
    "n_wrong_totals": "wrong_total",
    "n_wrong_loads": "wrong_load",
    "n_breaches": "breach",
    "n_to_confirm": "to_confirm",
}


def _select_findings(df: DataFrame, **finding_columns: Column) -> DataFrame:
    return df.select(
        *_FILE_COLUMNS,
        *(column.alias(name) for name, column in finding_columns.items()),
    )


def _reconciliation_findings(documents: DataFrame, roles: Sequence[Role]) -> DataFrame:
    stats_field = first_matching_name(
        **{key: col("metric") == name for name, key in TOTALS.items()}
    )
    return _select_findings(
        totals.reconcile_totals(documents, roles),
        kind=expr("if(person IS NULL, 'wrong_total', 'wrong_load')"),
        code=col("metric"),
        path=coalesce(
            concat(lit("meta.stats."), stats_field),
            format_string("turnos_por_persona[nombre=%s]", "person"),
        ),
        detail=format_string("typed %d, counted %d", "declared", "derived"),
    )


def _staffing_findings(
    documents: DataFrame, rule_tables: Tables, roles: Sequence[Role]
) -> DataFrame:
    table_names = (
        "restrictions",
        "commitments",
        "survey_answers",
        "absences",
        "conditional_members",
    )
    shifts = flatten.shifts(documents, roles)
    return _select_findings(
        rules.staffing_findings(
            shifts, *(rule_tables[name] for name in table_names), roles
        ),
        kind=expr("if(rule = 'conditional', 'to_confirm', 'breach')"),
        code=col("rule"),
        path=format_string("dias[%d].asignados.%s", "service_pos", "role"),
        detail=concat_ws(" on ", "person", "service_date"),
    )


def _compute_verdicts(files: DataFrame, findings: DataFrame) -> DataFrame:
    """Compute each save's verdict and finding counts.

    Findings are deduplicated by kind and path, so a shift that violates several rules counts once.
    """
    distinct_findings = (
        findings.repartition("save_id").select("save_id", "kind", "path").distinct()
    )
    counts = distinct_findings.groupBy("save_id").agg(
        *(
            count_if(col("kind") == kind).alias(name)
            for name, kind in _COUNT_COLUMN_KINDS.items()
        )
    )
    is_valid = isnull("error_code")
    verdict = first_matching_name(
        blocked=~is_valid, ready=isnull("n_warnings"), otherwise="review"
    )
    return files.join(counts, "save_id", "left").select(
        *_FILE_COLUMNS,
        verdict.alias("verdict"),
        *(when(is_valid, zeroifnull(name)).alias(name) for name in _COUNT_COLUMN_KINDS),
    )


def review_saves(
    saves: DataFrame,
    rule_tables: Tables | None,
    store: Store,
    roles: Sequence[Role] = ROLES,
) -> None:
    """Store every finding with its file and ``path`` in the document, and a verdict per save.

    The verdict is ``blocked`` if the save has an error, ``ready`` if it has no findings, and
    ``review`` otherwise. Syntax errors also include ``line`` and ``col``. Staffing rules are
    checked only if ``rule_tables`` is provided.
    """
    parsed = checkpoint(parse_for_loading(saves).dropDuplicates(["save_id"]))
    documents = with_sections(valid_saves(parsed).select(*_FILE_COLUMNS, "document"))
    rejected = parsed.filter("error_code IS NOT NULL").select(*_FILE_COLUMNS, "body")
    warnings = validation.find_warnings(documents, roles)
    findings = checkpoint(
        union_by_name(
            _select_findings(
                warnings, kind=col("severity"), code=col("code"), path=col("path")
            ),
            locate_errors(rejected).withColumn("kind", lit("error")),
            _reconciliation_findings(documents, roles),
            *(
                [_staffing_findings(documents, rule_tables, roles)]
                if rule_tables
                else []
            ),
        )
    )
    verdicts = _compute_verdicts(parsed.select(*_FILE_COLUMNS, "error_code"), findings)
    store.commit(REVIEW_FINDINGS.replace(findings), REVIEW_VERDICTS.replace(verdicts))


def prerelease_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a verdict per save from errors, warnings, mismatched totals and staffing findings."""
    tables = Tables(spark, data_dir)
    store = Store(spark, output)
    review_saves(tables.saves(), tables, store)
    return store.read(REVIEW_VERDICTS).drop("source_file")


def record_errors(saves: DataFrame, store: Store) -> None:
    """Overwrite ``save_errors`` with every error in the saves, including its file and location."""
    rejected = rejected_saves(parse_saves(saves)).drop("saved_at", "error_code")
    store.commit(SAVE_ERRORS.replace(locate_errors(rejected)))


def locate_save_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each rejected file's error locations: a line and column, or invalid field paths."""
    store = Store(spark, output)
    record_errors(Tables(spark, data_dir).saves(), store)
    return store.read(SAVE_ERRORS).drop("detail")
