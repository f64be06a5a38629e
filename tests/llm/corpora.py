"""Small test corpora. All text is synthetic, and some of it is deliberately corrupted."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_query_plan

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "One",
    "two WORDS",
    "12 34 -- !!",
    "Ünï ÇÖDE no-break space 😀😀 \x00 \x1c\x85 İ ß",
    "漢字だけの文章です",
)

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "doc_order",
        "text_hash",
        "kept",
        "n_words",
        "measured",
        "fingerprint",
        "first",
    ),
    *(
        "words",
        "lines",
        "size",
        "stream",
        "score",
        "features",
        "count",
        "start",
        "path",
        "host",
    ),
)


def frame(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from `rows` with up to three partitions."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema))
    ).coalesce(3)


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    """Create a documents DataFrame with an extra column for each of `CONFLICTING_COLUMN_NAMES`."""
    return frame(spark, rows, schema_ddl).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def generate_text(
    seed: object, n_words: int, syllables: str = "ka lo mi ner sta vu th and ri po"
) -> str:
    """Generate `n_words` synthetic words deterministically from `seed`."""
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_no_python_udfs_or_cross_joins(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", get_query_plan(df)
    )
