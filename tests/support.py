"""Test helpers for building small inputs and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tacitrec.operators.factors import FactorModel, Factors

INTERACTIONS_SCHEMA = "user_id bigint, item_id bigint, strength double"
PAIRS_SCHEMA = "user_id bigint, item_id bigint"


class Stopped(Exception):
    """Raised to simulate a crash in the middle of a run."""


def create_df(spark, schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def factors(spark, vectors):
    rows = [
        (key, [float(value) for value in vector]) for key, vector in vectors.items()
    ]
    return Factors(create_df(spark, "id bigint, features array<double>", rows))


def model(spark, user_vectors, item_vectors):
    return FactorModel(factors(spark, user_vectors), factors(spark, item_vectors))


def collect_vectors(latent_factors):
    return {row.id: np.array(row.features) for row in latent_factors.table.collect()}


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=_sort_key)


def write_lines(path, lines):
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping(module, function, when):
    """Patch ``module.function`` to raise :class:`Stopped` if ``when(*args)`` is true."""
    original = getattr(module, function)

    def wrapper(*args, **kwargs):
        if when(*args):
            raise Stopped
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, function, wrapper)
        yield


def count_scanned_rows(spark, action):
    """Count the rows that all tasks read from files while ``action`` runs."""
    return _sum_stage_metric(spark, action, lambda stage: stage.inputRecords())


def count_shuffled_rows(spark, action):
    """Count the shuffle records that all tasks write while ``action`` runs."""
    return _sum_stage_metric(spark, action, lambda stage: stage.shuffleWriteRecords())


def _sum_stage_metric(spark, action, metric_fn):
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage():
        tracker = spark.sparkContext.statusTracker()
        spark.sparkContext.setJobGroup("marker", "")
        spark.range(0, 1, numPartitions=1).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(max(tracker.getJobIdsForGroup("marker"))).stageIds[0]

    def get_stage_metric(stage_id):
        try:
            return metric_fn(jvm_context.statusStore().lastStageAttempt(stage_id))
        except Py4JJavaError:
            # Spark's status store evicts skipped stages first, then the oldest. If the first
            # marker stage is still retained, a missing stage is one that never ran.
            tracker = spark.sparkContext.statusTracker()
            if tracker.getStageInfo(stage_id) or not tracker.getStageInfo(
                first_marker_id
            ):
                raise
            return 0

    first_marker_id = run_marker_stage()
    action()
    return sum(map(get_stage_metric, range(first_marker_id + 1, run_marker_stage())))


def connect_database(data_dir):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{source}'")
    return connection


def fetch_rows(data_dir, sql):
    return connect_database(data_dir).execute(sql).fetchall()


def assert_matches_sql(df, sql, data_dir):
    connection = connect_database(data_dir)
    expected = connection.sql(sql)
    actual = connection.from_arrow(df.toArrow())
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    actual_rows, expected_rows = (
        sorted(r.fetchall(), key=_sort_key) for r in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows), data_dir
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row)), data_dir


def _approx_if_float(value):
    if isinstance(value, list):
        return list(map(_approx_if_float, value))
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sort_key(row):
    floats_last = sorted(
        row, key=lambda value: isinstance(value, float) or value is None
    )
    return [(value is None, type(value).__name__, value) for value in floats_last]
