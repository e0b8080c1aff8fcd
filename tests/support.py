"""Test helpers for building small tables and comparing results."""

import json
import uuid
from collections import Counter
from collections.abc import Callable
from contextlib import suppress
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterspark.sources.store import Store
from rosterspark.sources.tables import SCHEMAS
from rosterspark.statements import build_statement


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def run_statement(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    return run_sql(data_dir, build_statement(name))


def to_multiset(rows: DataFrame | pa.Table, *columns: str) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to 9 decimal places."""
    if columns:
        rows = rows.select(list(columns))
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row.values())
        for row in rows.to_pylist()
    )


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the rows match on the columns of ``expected``, ignoring row order."""
    actual_rows = to_multiset(actual, *expected.column_names)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus {extra[:3]}, lacking {missing[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action, and return the metrics of each of its stages."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    status_store, stages = jvm_sc.statusStore(), {}
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(job_tag):
        job_stages = {}
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds:
            # Long sessions evict even recent skipped stages. Every stage that ran must be present.
            with suppress(Py4JJavaError):
                job_stages[stage_id] = status_store.lastStageAttempt(stage_id)
        n_completed = sum(
            stage.status().toString() == "COMPLETE" for stage in job_stages.values()
        )
        assert n_completed >= status_store.job(job_id).numCompletedStages()
        stages |= job_stages
    return list(stages.values())


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def make_survey_round(round_id: int, n_people: int) -> list[dict]:
    """Build one synthetic answer per person for the same service date.

    Odd rounds mark everyone as available, and later rounds supersede earlier ones.
    """
    timestamp = datetime(2026, 4, 1) + timedelta(hours=round_id)
    shared = {
        "team_id": "team",
        "service_date": date(2026, 5, 3),
        "available": round_id % 2 == 1,
    }
    shared |= {"answered_at": timestamp, "received_at": timestamp}
    return [
        {"answer_id": round_id * n_people + n, "person": f"P{n}", **shared}
        for n in range(n_people)
    ]


def get_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of each file under a folder, keyed by relative path."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


def snapshot_store(store: Store) -> dict[str, list[str]]:
    """Reopen the store and return each table's rows as sorted strings for comparison."""
    reader = Store(store.spark, store.root)
    return {
        name: sorted(map(str, reader.read(reader.table(name)).toArrow().to_pylist()))
        for name in reader.table_names
    }


class ScanTrackingStore(Store):
    """Store that records the folders its reads would scan."""

    scanned = frozenset()

    def _scan(self, stored_table, folders):
        self.scanned |= {
            Path(self.root, stored_table.name, folder) for folder in folders
        }
        return super()._scan(stored_table, folders)

    def bytes_scanned(self) -> int:
        return sum(
            file.stat().st_size for folder in self.scanned for file in folder.iterdir()
        )


def document(**overrides) -> dict:
    """Build a small, valid synthetic document. ``overrides`` replace sections or meta fields."""
    meta = {
        "mes": "Mayo",
        "anio": 2026,
        "horario_domingo": "11:00",
        "horario_jueves": "19:30",
        "verso": "Ánimo",
        "ubicacion": "Salón",
        "stats": {"cultos": 1, "servidores": 2, "roles": 5, "turnos": 2},
    }
    assignments = {"obs": "Ana", "cam1": "Beto"}
    sections = {
        "meta": meta | {key: value for key, value in overrides.items() if key in meta},
        "dias": [
            {
                "tipo": "domingo",
                "fecha": "03",
                "asignados": assignments,
                "disponibles": ["Cora"],
            }
        ],
        "notas": [{"label": "Llaves", "texto": "En el armario"}],
        "turnos_por_persona": [{"nombre": "Ana", "turnos": 1, "estilo": "high"}],
    }
    return sections | {
        key: value for key, value in overrides.items() if key not in meta
    }


def save(save_id: int, body: dict | str, **overrides) -> dict:
    """Build a ``schedule_files`` row timestamped ``save_id`` minutes into a fixed day."""
    timestamp = datetime(2026, 4, 20) + timedelta(minutes=save_id)
    return {
        "save_id": save_id,
        "team_id": "team",
        "source_file": "month.json",
        "saved_at": timestamp,
        "received_at": timestamp,
        "message": f"save {save_id}",
        "body": body if isinstance(body, str) else json.dumps(body),
        **overrides,
    }
