"""Small test corpora and related helpers. All texts are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from eventstrata.llm.tokens import resolve_tokenizer_path

SYLLABLES = "ka lo mi ne su ra to vi ché über ñu 語 ba de fo gu".split()

FINDINGS = "path string, before string, value string, after string, is_secret boolean"

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    accepted content count digest fingerprint id kept kind length line n_hit offset position row
    score shard slots spans start term terms value words
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Two words",
    "ÉCOLE École K İstanbul ΟΔΟΣ",
    "nul\x00inside \x00\x00" * 9,
    "\U0001f600 é    \n　 \x85 it's I'M 3.5, a.b,, <|endoftext|>",
    "a" * 700,
    "echo " * 300,
]


def word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))


def generate_prose(rng: random.Random, num_words: int) -> str:
    return " ".join(word(rng) for _ in range(num_words)).capitalize() + "."


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "abé語\U0001f600 "
) -> str:
    """Apply `num_edits` random character insertions, deletions or substitutions to `text`."""
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        text = (
            text[:pos] + rng.choice(alphabet) * num_inserted + text[pos + num_deleted :]
        )
    return text


def assign_doc_ids(texts: Iterable[str | None], seed: int = 0) -> dict[int, str | None]:
    """Assign sparse, shuffled document IDs to the texts, including negative IDs."""
    texts = list(texts)
    ids = [(n - 3) * 10_000_000_019 for n in range(len(texts))]
    random.Random(seed).shuffle(ids)
    return dict(zip(ids, texts))


def make_corpus_df(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def read_texts(directory: Path) -> dict[int, str | None]:
    """Read the document texts from a dataset directory, keyed by document ID."""
    table = pq.read_table(directory / "documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit(name) for name in CLASHING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns | {"a.map": create_map(lit("key"), lit(1))})


def write_tables(
    directory: Path,
    texts: Mapping[int, str | None],
    labels: Sequence[tuple] = (),
    benchmark: Sequence[tuple] = (),
) -> str:
    """Write the documents, labels and benchmark tables, leaving `lang` and `source` null."""
    documents = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in texts.items()
    ]
    for table_name, rows, columns in (
        ("documents", documents, "doc_id text lang source n_chars"),
        ("labels", labels, "doc_id quality"),
        ("benchmark", benchmark, "item_id text"),
    ):
        names = columns.split()
        types = (
            "string" if name in ("text", "lang", "source") else "int64"
            for name in names
        )
        records = [dict(zip(names, row)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(zip(names, types)))
        pq.write_table(table, directory / f"{table_name}.parquet")
    return str(directory)


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_token_ids(
    texts: Mapping[int, str | None], tokenizer_name: str, eos_id: int
) -> dict[int, list[int]]:
    """Tokenize each text without chunking and append the end-of-sequence token ID."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for doc_id, text in texts.items()
    }
