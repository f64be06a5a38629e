from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def ask(sample_dir: str) -> Iterator[Callable[..., pa.Table]]:
    """Yield a DuckDB SQL runner over the sample corpus and any DataFrames passed by keyword."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").to_view(name)

        def run_query(sql: str, **dataframes) -> pa.Table:
            for name, df in dataframes.items():
                connection.register(name, df.toArrow())
            return connection.sql(sql).to_arrow_table()

        yield run_query
