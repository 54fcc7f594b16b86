"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "tag",
    "part",
    "spans",
    "size",
    "counts",
    "host",
    "lines",
    "page",
    "key_0",
    "cell",
    "verdict",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\n\nleading and trailing  white   space \n",
    "nul\x00inside and a no-break space, an em space \x1c and \x85 a next line",
    "Ünïcödé İSTANBUL ΣΟΦΟΣ straße é 日本語のテキスト 🙂🙂 it's we'LL 12345",
    "<|endoftext|> a  <|endoftext|>b<|startoftext|> <|ENDOFTEXT|>",
    "12 + 34 = 46 !!! ###",
]


def create_documents_df(
    spark, rows: Iterable[tuple], **extra_columns: Sequence
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, plus extra columns, a map column and ``CONFLICTING_COLUMNS``."""
    rows = list(rows)
    table = {
        "doc_id": pa.array([r[0] for r in rows], pa.int64()),
        "text": pa.array([r[1] for r in rows], pa.string()),
    }
    table |= {
        name: pa.array(values, None if any(values) else pa.string())
        for name, values in extra_columns.items()
    }
    table["meta.data"] = pa.array(
        [[("key", "value")]] * len(rows), pa.map_(pa.string(), pa.string())
    )
    return spark.createDataFrame(
        pa.table(
            {name: pa.repeat(name, len(rows)) for name in CONFLICTING_COLUMNS} | table
        )
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5_000
) -> list[str]:
    return [
        f"{'wéx' * (1 + number % 4)}{number}"
        for number in (rng.randrange(vocabulary) for _ in range(n_words))
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(1, 3))
    return words


def build_rows_with_edge_cases(texts: Sequence[str]) -> list[tuple]:
    """Assign unique IDs to ``texts`` and ``EDGE_CASE_TEXTS``, then add null IDs, duplicate IDs and duplicate rows."""
    rng = random.Random(len(texts))
    null_id_text, duplicate_id_text, duplicate_row_text = (
        " ".join(generate_words(rng, 120)) for _ in range(3)
    )
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        (None, null_id_text),
        (None, None),
        (None, texts[0]),
        (0, duplicate_id_text),
        *[(-7, duplicate_row_text)] * 9,
        (5, None),
        (5, None),
    ]


def generate_repetitive_texts(seed: int, scale: int = 60) -> list[str]:
    """Generate texts with repetition within and across documents. Word counts are on the order of ``scale``."""
    rng = random.Random(seed)
    passage = generate_words(rng, 2 * scale)
    base = generate_words(rng, 6 * scale)
    texts = [generate_words(rng, rng.randrange(1, 3 * scale)) for _ in range(20)]
    texts += [
        base,
        base,
        *(apply_random_edits(rng, base, rng.randrange(1, 12)) for _ in range(12)),
    ]
    texts += [
        generate_words(rng, rng.randrange(scale))
        + passage
        + generate_words(rng, rng.randrange(scale))
        for _ in range(40)
    ]
    for _ in range(40):
        shared_span = generate_words(rng, rng.randrange(scale // 3, scale + 10))
        texts += [
            generate_words(rng, rng.randrange(9), 3)
            + shared_span
            + generate_words(rng, rng.randrange(9), 3)
            for _ in range(2)
        ]
    repeated_span = generate_words(rng, scale + 5)
    texts += [
        repeated_span + generate_words(rng, 7) + repeated_span,
        *(generate_words(rng, 8 * scale, vocabulary=2) for _ in range(4)),
    ]
    for period in (1, 2, 3, 7, 20):
        for length in (scale // 2, scale // 2 + 6, 4 * scale):
            texts.append(
                generate_words(rng, 9)
                + (generate_words(rng, period) * length)[:length]
                + generate_words(rng, 9)
            )
    return [
        *(" ".join(words) for words in texts),
        "a" * 400,
        "b" * 401,
        "c" * 399,
        "x" + "d" * 3_000 + "y",
    ]
