"""Helpers for reading test tables, querying them with DuckDB and comparing results."""

import io
import math
import os
import subprocess
import sys
from collections.abc import Callable, Hashable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from millrace import settings

# Limits low enough that a few hundred rows exercise the code paths for hot keys and tall matrices.
TINY_LIMITS = {
    settings.ROWS_PER_TASK.key: "16",
    settings.CELLS_PER_TASK.key: "100",
    settings.BROADCAST_BYTES.key: "700",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


def run_concurrently(
    actions: Mapping[Hashable, Callable[[], object]],
) -> dict[Hashable, Future]:
    """Run independent jobs concurrently, as small jobs mostly wait. Each future holds its job's result or exception."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(action) for name, action in actions.items()}


def collect_job_rows(**jobs: Callable[[], DataFrame]) -> dict[str, Future]:
    return run_concurrently(
        {name: lambda job=job: collect_rows(job()) for name, job in jobs.items()}
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def list_checkpoint_files(spark: SparkSession) -> set[Path]:
    return {
        path
        for path in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*")
        if path.is_file()
    }


def run_spark_application(work_dir: Path, cores: int, job: str, *args: str) -> None:
    """Run a job as a separate Spark application, using ``shared`` (checkpoints) and ``result`` under ``work_dir``."""
    spark_conf = {
        "spark.checkpoint.dir": work_dir / "shared",
        "spark.sql.shuffle.partitions": cores,
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
    }
    options = " ".join(f"--conf {key}={value}" for key, value in spark_conf.items())
    env = os.environ | {
        "PYSPARK_SUBMIT_ARGS": f"--master local[{cores}] {options} pyspark-shell"
    }
    command = [
        sys.executable,
        "-m",
        "millrace",
        job,
        *args,
        "--result",
        str(work_dir / "result"),
    ]
    subprocess.run(
        command, cwd=Path(__file__).parents[1], env=env, check=True, timeout=900
    )


def create_data_dir_with_overrides(
    source: str, output_dir: Path, **overrides: Sequence[dict]
) -> str:
    """Create a data directory that mirrors ``source``, replacing the named tables with the given rows."""
    output_dir.mkdir(exist_ok=True)
    for path in Path(source).glob("*.parquet"):
        if path.stem in overrides:
            pq.write_table(
                pa.Table.from_pylist(overrides[path.stem], pq.read_schema(path)),
                output_dir / path.name,
            )
        else:
            (output_dir / path.name).symlink_to(path)
    return str(output_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    assert_same_table(df.toArrow(), run_sql(data_dir, query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(
    actual: Sequence[dict], expected: Sequence[dict], tolerance: float = 1e-12
) -> None:
    """Assert row equality ignoring order. Rows are paired by int and string columns; floats use a tolerance."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert row.keys() == expected_row.keys()
        diffs = {
            key: (row[key], expected_row[key])
            for key in row
            if not _is_close(row[key], expected_row[key], tolerance)
        }
        assert not diffs, f"{diffs} in {row}"


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


def load_known_labels(data_dir: str) -> dict[int, int]:
    return {
        row["row_id"]: row["label"]
        for row in read_table_rows(data_dir, "batch_labels")
        if row["label"] is not None
    }


def compute_auc_from_scores(rows: Sequence[dict], labels: Mapping[int, int]) -> float:
    labeled_rows = [row for row in rows if row["row_id"] in labels]
    return pairwise_auc(
        [labels[row["row_id"]] for row in labeled_rows],
        [row["score"] for row in labeled_rows],
    )


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        f"[{_normalize_type(data_type.value_type)}]"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _row_sort_key(row: dict) -> str:
    return repr(
        sorted(
            (key, value) for key, value in row.items() if isinstance(value, int | str)
        )
    )


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
    return a == b
