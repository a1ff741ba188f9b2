"""Synthetic test documents and helpers for checking results."""

import random
import re
import string

import pyarrow as pa

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ke li mo nu ra se ti vo ché".split()


def generate_text(seed, num_words, words_per_line=12):
    """Generate `num_words` words of synthetic text, with one sentence per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, num_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


LONG_TEXT = generate_text("long", 40_000)

# Nulls in both columns, blank and long texts, unusual whitespace, and duplicate rows and ids.
EDGE_CASE_ROWS = [
    (0, None),
    (1, ""),
    (2, " \t\r\n\x0b\x0c \n"),
    (3, "One"),
    (4, LONG_TEXT),
    (5, "ab" * 5000),
    (6, "It's  <|endoftext|> 1234 we'll"),
    (6, "so\n\n  x\u00a0 y \u3000z\u2028\n \x1c\x85 e\u0301 中文 🙂 \x00 \n"),
    (7, "ÉTÉ été A a\n#1 & <b>\n\n \nsame line\nsame line\n same line\n \n"),
    (8, generate_text(8, 60)),
    (8, generate_text(8, 60)),
    (8, generate_text(9, 60)),
    (None, generate_text(10, 60)),
    (-(2**62), "the same five words here " * 4),
]


def documents(spark, rows, *extra_columns, partitions=2):
    """Build a DataFrame of (doc_id, text) rows, plus a null column per name in `extra_columns`."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {name: pa.nulls(len(rows), pa.date32()) for name in extra_columns}
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def tokenize_words(text, lower=False):
    """Split nullable text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_TO_LOWER) if lower else text
    )


def sorted_rows(rows):
    """Return `rows` as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
