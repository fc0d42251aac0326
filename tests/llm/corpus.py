"""Synthetic corpus generators and pure-Python reference helpers for the corpus operators."""

import random
import re

from tests.support.spark import create_df

# Synthetic words are short enough to collide often and use UTF-8 characters of one to four bytes.
_SYLLABLES = ["ka", "lo", "mi", "nu", "ré", "ßo", "Ta", "雪", "vi", "𝒳e"]


def random_text(rng: random.Random, n_words: int, n_syllables: int = 3) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=n_syllables)) for _ in range(n_words)
    )


def apply_random_edits(
    rng: random.Random, items: list, n_edits: int, make_item
) -> list:
    """Return ``items`` with random deletions, plus insertions and substitutions of ``make_item()``."""
    items = list(items)
    for _ in range(n_edits):
        pos = rng.randrange(len(items) + 1)
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[pos : pos + n_deleted] = [make_item()] * n_inserted
    return items


def create_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs from 0, out of order across partitions."""
    return create_df(
        spark, "doc_id long, text string", list(enumerate(texts))[::-1]
    ).repartition(3)


def collect_by_doc_id(df, *columns):
    """Collect ``columns`` ordered by ``doc_id``, as tuples or, for a single column, bare values."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edit_distance(source, target, match_substring=False):
    """Return the Levenshtein distance from ``source`` to ``target``, or to its closest substring."""
    row = [0] * (len(target) + 1) if match_substring else list(range(len(target) + 1))
    for i, source_item in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_item in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_item != target_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


def find_true_runs(flags):
    """Return the ``(start, end)`` span of each maximal run of true values."""
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]
