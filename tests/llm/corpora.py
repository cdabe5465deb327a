"""Small test corpora. All text is synthetic, and any corruption is intentional."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinscore.sources.parameters import parameter_frame

# Column names the operators use internally, plus one that looks like a nested field.
COLLIDING_COLUMN_NAMES = (
    "row node salt salts digest size key copies place document others text_hash weight count queue score lang_pred "
    "item offset sequence_id id kept meta.text"
).split()

SYLLABLES = {
    "en": "th er ing ou wh ed ly st an ble".split(),
    "de": "sch ung keit ver ä ß ein ge pf tz".split(),
    "fr": "eau é ment oi que aux è ç ier elle".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate synthetic text with ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    separators = [" "] * 9 + [". "]
    separators = [*separators, *separators, *separators[:-1], ".\n"]
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + separators[index % len(separators)] for index, word in enumerate(words)
    ).strip()


def replace_random_words(text: str, seed: int, edits: int) -> str:
    """Replace ``edits`` randomly chosen words with unique tokens."""
    words = tokenize(text)
    for index in random.Random(seed).sample(range(len(words)), edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f"),
    (-4, "one"),
    (-5, "ONE"),
    (-6, "Ünï\u00a0cöde \u2003 𝔘🙂 e\u0301 \x00 \x1c \x85 it's <|endoftext|> ΟΔΟΣ"),
    (-7, "12 34 -- !!"),
    (None, generate_text(900, 50)),
    (None, generate_text(901, 50)),
    (None, None),
    (-8, generate_text(900, 50)),
    (-9, generate_text(902, 40)),
    (-9, generate_text(902, 40)),
    (-9, generate_text(903, 40)),
    (2**62, generate_text(904, 30_000)),
]


def make_frame(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a five-partition DataFrame with extra columns that collide with the operators' internal column names."""
    df = parameter_frame(spark, rows, schema).repartition(5)
    return df.withColumns(
        {
            name: lit("extra")
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, matching ``collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def smallest(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
