"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo zu".split()


def words(count: int, seed: object, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(count: int, seed: object, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(count, seed, syllables))


def make_corpus(spark, rows, id_column: str = "doc_id", **extra_columns):
    """Build a DataFrame from ``(id, text)`` pairs, or from texts numbered from 0. Extra columns are strings."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    columns = {
        id_column: pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    for name, values in extra_columns.items():
        columns[name] = pa.array(
            [values] * len(rows) if isinstance(values, str) else values, pa.string()
        )
    return spark.createDataFrame(pa.table(columns))


def conflicting_columns(*names: str) -> dict[str, str]:
    """Return extra columns whose names collide with those an operator uses."""
    return dict.fromkeys(names, "the caller's")


def collect_by_id(df, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}
