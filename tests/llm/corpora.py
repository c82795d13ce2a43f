"""Small synthetic corpora that concentrate on edge cases."""

import random

import numpy as np
import pyarrow as pa

# Null, empty, blank, non-ASCII, and letters that only Unicode lower-casing would turn into ASCII.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "Ünï çödé 𝔘𝔘 日本語\u00a0ok",
    "\u212a \u0130 a\x00b",
]


def make_documents(spark, rows, **extra_columns):
    """Create a documents DataFrame from (doc_id, text) pairs, with optional constant columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.repeat(value, len(rows)) for name, value in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_large_partition(spark):
    """Create a single partition of 300 texts of 100,000 bytes each, all with the same doc_id."""
    return spark.range(300, numPartitions=1).selectExpr(
        "id DIV 300 AS doc_id", "rpad(id, 100000, ' word') AS text"
    )


def batch_gauge():
    """Return a stub encoder that emits one token id per text: the size of its batch in bytes."""

    class BatchSizeEncoder:
        def encode(self, texts):
            sizes = np.full(len(texts), texts.get_total_buffer_size(), np.int32)
            return sizes, np.arange(len(texts) + 1)

    return BatchSizeEncoder()


def with_doc_ids(texts, first_id=0):
    return list(enumerate(texts, first_id))


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edited(rng: random.Random, text: str, n_edits: int, vocabulary: int = 5000) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randrange(2)] = random_text(
            rng, rng.randrange(2), vocabulary
        ).split()
    return " ".join(words)


def id_text_pairs(df):
    """Collect the (doc_id, text) pairs from a documents DataFrame."""
    return [tuple(row) for row in df.select("doc_id", "text").collect()]


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
