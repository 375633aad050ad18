"""Small test corpora. All texts are synthetic, including the malformed ones."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depthline.llm.queries import BYTE_TOKENIZER, END_ID
from depthline.llm.tokens import tokenizer_path
from depthline.sources.tables import table_path

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "count",
        "row",
        "key",
        "digest",
        "rank",
        "size",
        "length",
        "ids",
        "piece",
        "offset",
        "start",
        "score",
    ),
    *(
        "fingerprint",
        "component",
        "block",
        "secrets",
        "lang_pred",
        "keep",
        "Leaf",
        "_salt",
        "a.b",
        "with space",
    ),
)


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ta", "ren", "mo", "lis", "u", "ké", "sta", "no"),
) -> str:
    rng = Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )
    return "".join(words).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Two words",
    "two  WORDS ",
    "It's they'll we'd 'tis,\n\n  double  spaces\ttabs.\r\nAnd 1234.50 ,.",
    "a <|endoftext|> b  <|endoftext|><|startoftext|>c <|ENDOFTEXT|> </w>",
    "ΟΔΟΣ İstanbul STRASSE straße e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} 日本語のテキスト 👩‍🔬 ½",
    "no\N{NO-BREAK SPACE} break\N{IDEOGRAPHIC SPACE} wide\x85 next\x1c \x00 nul \N{ZERO WIDTH NO-BREAK SPACE}",
    "12345 !!! ...",
    "z" * 5000,
    generate_text(1, 30_000),
    generate_text(2, 80),
    generate_text(2, 80),
]

# Each edge-case text with a unique ID, then a duplicate row, a duplicate ID, null IDs and the int64 boundary IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, EDGE_CASE_TEXTS[4]),
    (3, generate_text(3, 40)),
    (None, generate_text(4, 40)),
    (None, None),
    (-(2**63), generate_text(5, 9)),
    (2**63 - 1, generate_text(6, 9)),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a multi-partition DataFrame from `(doc_id, text)` or `(doc_id, text, lang)` rows, adding `CONFLICTING_COLUMNS`."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select("*", *[F.lit("own").alias(name) for name in CONFLICTING_COLUMNS])
    )


def read_sample_rows(
    data_dir: str, *columns: str, table: str = "documents"
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, in no guaranteed order."""
    table = df.toArrow()
    return list(zip(*table.select(columns or table.column_names).to_pydict().values()))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_rows(df, *columns))


def reference_token_ids(
    texts: Iterable[str | None],
    tokenizer_name: str = BYTE_TOKENIZER,
    end: Sequence[int] = (END_ID,),
) -> list[bytes]:
    """Encode each full text with the `tokenizers` library and return its token IDs, followed by `end`, as packed bytes."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, *end], "<u4").tobytes() for encoding in encodings]
