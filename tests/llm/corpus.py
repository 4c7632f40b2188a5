"""Synthetic texts and tables for testing the corpus operators."""

import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from spokehouse.llm.vocabulary import get_tokenizer_path
from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"

# Syllables for five synthetic languages. Real language codes are used only as labels.
SYLLABLES = {
    "en": "th the and ing wh ly ea ou st ed sh er".split(),
    "de": "sch ein ung keit ü ä ß pf ge ver st er".split(),
    "fr": "eau oi é è ç que ment ier ou aux le on".split(),
    "es": "ción ñ os as ado ll rr que í ue la on".split(),
    "xq": "zx qq vv kj wz xk".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "It's 12345 o'clock; they'RE   late, we'll see...",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ẞ e\u0301 \u0301x ﬁ Å",
    "a\u00a0 b\u2003 \u2003c\u0085 d\x1c e\x1f f\u200b g\u3000 \n h",
    "日本語のテキスト、한국어 😀👩‍👩‍👧 \U0001f1e9\U0001f1ea ٣½",
    "<|endoftext|>",
    "a  <|endoftext|> b<|startoftext|><|endoftext|>c <|ENDOFTEXT|> </w>",
    "nul\x00byte \x7f \ufeff \ufffd",
    "a" * 1001 + " " + "ab" * 700 + " " * 300 + "!" * 500,
    "same text",
    "same text",
]


def prose(seed: int, num_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text: str, seed: int, edits: int) -> str:
    """Apply `edits` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split()
    for i in range(edits):
        pos = rng.randrange(len(words))
        new_word = f"edit{seed}x{i}"
        words[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_dataframe(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def write_table(folder: Path, name: str, df: DataFrame) -> str:
    parquet.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_with_reference(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def find_component_roots(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    roots = {node: node for node in node_ids}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
