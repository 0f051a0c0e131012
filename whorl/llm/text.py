"""Text columns shared by the corpus operators: words, folding and one-time evaluation."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whorl.session import work_dir

# Blank, tab, line feed, vertical tab, form feed and carriage return.
WHITE = "[\\x20\\x09-\\x0D]+"
WORD = "[^\\x20\\x09-\\x0D]+"


def filled(text: Column) -> Column:
    """The text, or an empty string for null."""
    return F.coalesce(text, F.lit(""))


def words_of(text: Column, gap: str = WHITE) -> Column:
    """The text's words in order: what stands between runs of ``gap``; none for null."""
    return F.array_remove(F.split(filled(text), gap), "")


def constants(values: list, kind: str = "string") -> Column:
    """An array of constant numbers or words without blanks, none of them null; not for empty lists.

    It is made from one literal: building hundreds of single ones takes seconds.
    """
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(f"array<{kind}>")


def fold(word: Column) -> Column:
    """Lower-case A-Z only, leaving letters outside ASCII as they are."""
    ascii_only = F.octet_length(word) == F.char_length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def evaluated(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """``keep`` plus ``columns``, each computed once per row.

    Catalyst may copy an expression into the lambda that uses it and so compute
    an array again for every element. A generator of one row stops that.
    """
    values = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*keep, F.inline(F.array(values)))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later stages then start from files that every executor can read, so a lost
    executor never repeats what came before.
    """
    path = f"{work_dir(df.sparkSession, name)}/{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
