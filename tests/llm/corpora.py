"""Small test corpora. All texts, names, numbers and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th ing er ed ly wh ea ou sh tion a st".split(),
    "nl": "ij aar en ge lijk oe sch uit ver ie a st".split(),
    "de": "sch ung en ge lich ein ü ß ver ie a st".split(),
    "es": "ción os ll ñ ue mente ado que la es a st".split(),
    "pt": "ção os lh nh ão mente ado que da es a st".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    "Two Words",
    "two words",
    "12 345 ?!",
    "nul\x00inside and\xa0no-break line\x85ends\x1c",
    "İstanbul ÉCOLE ſ K 𝔉ir 😀 日本語のテキスト",
    "<|endoftext|> it's  \n\n we'll <|endoftext|",
]
# Column names that collide with the operators' own columns, need quoting, or are ambiguous.
CONFLICTING_COLUMN_NAMES = (
    "key content repeat row rank range kept ids score lang_pred secrets document redacted size"
    " Shard slot pii decoded segment hub weight bad n_words carried_0 a.b `odd` twice twice"
).split()


def random_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with up to ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def assign_doc_ids(texts: list, seed: int = 0) -> list[tuple]:
    """Pair each text with a unique random ID, which may be negative or exceed 32 bits."""
    ids = random.Random(seed).sample(range(-(2**40), 2**40), len(texts))
    return list(zip(ids, texts))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(
    data_dir: Path, docs=(), benchmark=(), labels=(), extra_columns=()
) -> str:
    """Write the documents (doc_id, text, lang), benchmark and labels tables to ``data_dir``."""
    int_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            docs,
            {"doc_id": int_type, "text": string_type, "lang": string_type},
        ),
        "benchmark": (benchmark, {"item_id": int_type, "text": string_type}),
        "labels": (labels, {"doc_id": int_type, "quality": int_type}),
    }
    for name, (rows, columns) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        if name == "documents":
            lengths = [None if row[1] is None else len(row[1]) for row in rows]
            table = table.append_column("n_chars", pa.array(lengths, int_type))
        for column in dict.fromkeys(extra_columns):
            table = table.append_column(
                column, pa.array([column] * len(rows), string_type)
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))
