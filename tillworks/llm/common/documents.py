"""Column and join helpers for document tables, which have an integer ``doc_id``, a ``text`` and any other columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY = ["id", "variant"]

_MAX_DOC_ID = 2**63 - 1


def text_of(docs: DataFrame) -> Column:
    """Return the ``text`` column, with nulls replaced by empty strings."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def valid_utf8(docs: DataFrame) -> Column:
    """Return ``text`` as binary, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_of(docs)).cast("binary")


def has_words(text: Column) -> Column:
    """Check whether ``text`` contains anything other than ASCII whitespace."""
    return F.btrim(text, F.lit(" \t\n\v\f\r")) != ""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row. Spark would otherwise recompute it per lambda call."""
    return F.transform(F.array(value), body)[0]


def unused_column_name(docs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``docs``."""
    return "_" * max(map(len, docs.columns)) + "work"


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a smaller side that grows with the corpus and so must not be broadcast.

    This keeps the join strategy the same at any scale. ``df`` is hashed per partition, so the other side needs no sort.
    """
    return df.hint("shuffle_hash")


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return each ``text`` as binary, keyed by ``DOC_KEY``, which also distinguishes different texts with the same id.

    A null id is treated as the maximum possible id.
    """
    return docs.select(*_doc_key_columns(docs), text_of(docs).cast("binary")).toDF(
        *DOC_KEY, "text"
    )


def join_by_doc_key(docs: DataFrame, results: DataFrame, column: str) -> DataFrame:
    """Left join ``column`` from ``results``, which has at most one row per ``DOC_KEY``. Unmatched documents get null."""
    docs = docs.drop(column)
    join_conditions = [
        key_col == results[name]
        for key_col, name in zip(_doc_key_columns(docs), DOC_KEY)
    ]
    return docs.join(hint_shuffle_hash(results), join_conditions, "left").select(
        docs["*"], results[column]
    )


def _doc_key_columns(docs: DataFrame) -> tuple[Column, Column]:
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(_MAX_DOC_ID)), F.xxhash64(
        text_of(docs)
    )
