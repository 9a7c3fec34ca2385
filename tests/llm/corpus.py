"""Small test corpora. All texts, keys and personal data in them are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ligandry.sources.storage import create_small_dataframe
from tests.helpers import rows_of

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n\n",
    "one",
    "É é \U0001f600 \xa0x\u2028y\x00z \x1f",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """block bit candidates chunks component component_id document end fingerprint first
    hashes id_key kept lines n_words new position repeated salt score signals start term text_key
    words""".split()
)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to test name conflicts."""
    df = create_small_dataframe(
        spark, list(rows), "doc_id bigint, text string"
    ).repartition(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Assign ids to the texts and append edge-case rows.

    These cover unusual texts, null ids, a duplicate row, a duplicate id and the minimum bigint id.
    """
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        (None, rows[0][1]),
        (None, None),
        rows[0],
        (0, rows[1][1]),
        (-(2**63), "low id"),
    ]


def generate_text(seed: int, n_words: int, vocabulary_size: int = 5000) -> str:
    """Generate sentences of synthetic words, with frequent stop words as in natural language."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "a"])
        word_id = rng.randrange(vocabulary_size)
        return "".join(
            "bdfgkmnprv"[int(d)] + "aeiou"[int(d) % 5] for d in f"{word_id:02}"
        )

    return " ".join(
        generate_word() + "." * (i % 9 == 8 or i == n_words - 1) for i in range(n_words)
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return rows_of(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )
