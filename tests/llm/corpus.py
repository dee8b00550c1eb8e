"""Synthetic texts and helpers for the corpus tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from tillworks.llm.kernels.arrays import Ragged

# Synthetic edge cases covering nulls, whitespace, Unicode, special tokens and punctuation.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "It's 12, isn't it?  We'll see...\n\n\nNO!!  ",
    "ÉTÉ été été ΟΔΟΣ İstanbul ß ǅ",
    "no break   wide　   next\u0085 line \x1c \x00 end",
    "日本語のテキスト、句読点。 한국어 🙂👍🏽 👨‍👩‍👧",
    "a<|endoftext|>b\n\n<|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "x" * 3000,
    "tab\tseparated\r\nwindows line\r\n",
    "'s 'S ''s don't.'ll ,'re 1,234.50 a.b.c",
]

# Names that the jobs use for intermediate and output columns.
CLASHING_NAMES = (
    "id variant member root label neighbourhood tile line size prefix token count anchor digest offset length start "
    "repeats copies n_lines n_tokens ids decoded statistics kept number pool block position host role others _work"
).split()


def with_clashing_columns(df):
    return df.withColumns(
        {name: F.lit("mine") for name in CLASHING_NAMES if name not in df.columns}
    )


def split_words(text):
    """Split ``text`` on ASCII whitespace into byte strings, lowercasing ASCII letters only."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def prose(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"n{rng.randrange(300)}"
        ] * rng.randrange(len(words) == 1, 2)
    return " ".join(words)


def to_ragged(texts) -> Ragged:
    return Ragged.of_binary(pa.array(texts, pa.binary()))


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find(left), find(right)))
        parent[high] = low
    return {node: find(node) for node in nodes}
