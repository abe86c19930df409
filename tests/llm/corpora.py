"""Small synthetic corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.sources.scratch import create_small_df

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sa",
    "vé",
    "dor",
    "pi",
    "no",
    "ße",
    "qua",
    "el",
    "zi",
    "bo",
    "han",
)

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "words",
    "count",
    "node",
    "root",
    "place",
    "size",
    "rate",
    "first",
    "label",
    "spans",
    "found",
    "copies",
    "draw",
    "_spare_0",
    "_SPARE_1",
    "a.b",
)

Row = tuple[int | None, str | None]


def generate_words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def phrase(seed: object, count: int) -> str:
    return " ".join(generate_words(seed, count))


def generate_prose(seed: object, n_sentences: int = 10) -> str:
    """Generate twelve-word sentences, three per line, that mix synthetic words with English stop words."""
    rng, sentences = random.Random(str(seed)), []
    for i in range(n_sentences):
        words = generate_words((seed, i), 12)
        words[1::3] = rng.choices(["the", "of", "and", "to", "in", "with"], k=4)
        sentences.append(" ".join(words).capitalize() + (".\n" if i % 3 == 2 else ". "))
    return "".join(sentences).strip()


def make_edge_case_rows(first_id: int = 9000) -> list[Row]:
    """Return rows with null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "nul\0byte 😀 İ\u00a0x\u2028y",
        generate_prose("long", 4000),
        generate_prose("twice"),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (-5, generate_prose("a")),
        (-5, generate_prose("b")),
        (None, generate_prose("no id")),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a documents DataFrame that includes each of ``CONFLICTING_COLUMNS``, filled with its own name."""
    return create_small_df(spark, rows, "doc_id long, text string").select(
        "*", *(F.lit(n).alias(n) for n in CONFLICTING_COLUMNS)
    )


def collect_and_verify(df: DataFrame, expected_rows: Sequence[Row]) -> list[dict]:
    """Collect ``df`` as dicts, asserting that it has the expected rows and that pass-through columns are unchanged."""
    actual_rows = df.toArrow().to_pylist()
    assert Counter((row["doc_id"], row["text"]) for row in actual_rows) == Counter(
        expected_rows
    )
    assert all(row[name] == name for row in actual_rows for name in CONFLICTING_COLUMNS)
    return actual_rows


def spans_to_tuples(spans: Iterable[dict]) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in spans]


def find_consecutive_runs(positions: set[int]) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive positions as half-open (start, end) ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
