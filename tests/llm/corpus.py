"""Small test corpora and helpers. All text is synthetic and includes deliberate edge cases."""

import re
from collections.abc import Hashable, Iterable
from functools import cache
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from marketlens.llm.statements import get_sql_statement
from marketlens.llm.tokenizing import resolve_vocabulary_path
from tests.support import make_df

# Names that the operators use for intermediate and output columns.
CLASHING_NAMES = """key document row size count position line host bucket tile ids start length kept
    n_words n_lines copies component group shard stays vector point text_hash a.b""".split()


def random_text(num_words: int, seed: int) -> str:
    """Generate random words varied enough that two texts won't share a phrase by chance."""
    rng = Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéñ"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (900, None, "a"),
    (901, "", None),
    (902, " \t\n\x0b\x0c\r", "b"),
    (None, random_text(60, -1), "a"),
    (None, None, None),
    (903, random_text(70, 903), None),
    (903, random_text(70, 903), None),
    (904, random_text(55, 904), "b"),
    (904, random_text(65, 1904), "a"),
    (905, "😀 naïve café ΟΔΟΣ é İ \0 中文,it's\r\n\n  <|endoftext|> x. ", "é"),
    (-906, random_text(30_000, 906), ""),
    (2**63 - 1, "one", "a"),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text, source) DataFrame with extra columns to catch name collisions."""
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string, source string", rows)
    )


def sample_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return list(zip(*table.to_pydict().values()))


def run_reference_sql(data_dir: str, job_name: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the documents in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return pa.table(conn.sql(get_sql_statement(job_name)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(name))


def reference_token_ids(text: str | None, name: str) -> list[int]:
    """Return the token IDs from encoding the full text directly with the tokenizer."""
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


class ConnectedComponents:
    """Union-find that labels each connected component with its smallest node."""

    def __init__(self, edges: Iterable[tuple]) -> None:
        self._parents: dict = {}
        for edge in edges:
            min_root, max_root = sorted(map(self.of, edge))
            self._parents[max_root] = min_root

    def of(self, node: Hashable) -> Hashable:
        while self._parents.get(node, node) != node:
            node = self._parents[node]
        return node
