"""Small test corpora and helpers. All words, texts and addresses are synthetic."""

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
PAGE_SCHEMA = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
LABEL_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32()}
# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "doc row node kept count size target taken copies draw words score statistics component_id keep_id group_size "
    "start length offset sequence_id host path rule verdict payload marks lines shared col _salt"
).split()


def table(rows: Sequence[tuple], schema: dict[str, pa.DataType]) -> pa.Table:
    """Build an Arrow table from tuples in `schema` order; omitted trailing values are null."""
    return pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )


def create_df(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: dict[str, pa.DataType] = DOCUMENT_SCHEMA,
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions in the operators."""
    df = spark.createDataFrame(table(rows, schema)).repartition(3)
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def write_parquet(
    folder: Path, name: str, rows: Sequence[tuple], schema: dict[str, pa.DataType]
) -> None:
    pq.write_table(table(rows, schema), folder / f"{name}.parquet")


def read_sample_rows(folder: Path, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(folder / f"{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioulmnrs")
    return " ".join(
        f"t{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "changed") -> str:
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def count_text_shuffles(df: DataFrame) -> int:
    """Count the distinct hash-partitioned shuffles in the plan of `df` that include string columns."""

    def find_hash_shuffles(node) -> list:
        children = [node.children().apply(i) for i in range(node.children().size())]
        is_hash_shuffle = node.simpleString(10).startswith("Exchange hashpartitioning")
        return [node] * is_hash_shuffle + [
            shuffle for child in children for shuffle in find_hash_shuffles(child)
        ]

    plan = df._jdf.queryExecution().executedPlan().initialPlan()
    return len(
        {
            node.semanticHash()
            for node in find_hash_shuffles(plan)
            if ":string" in node.schema().catalogString()
        }
    )


def classes(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to the smallest node in its connected component, using brute-force pairwise comparison."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r",
    "one",
    "One  two\nthree",
    "one two three",
    "ÉTÉ été no\u00a0break \u2003 \x1c\x00 😀",
    "漢字" * 20_000,
    "again " * 30_000,
    generate_text(999, 120_000),
]
EDGE_CASE_ROWS = [(9000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
