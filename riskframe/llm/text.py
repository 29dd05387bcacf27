"""Text rules that several operators share.

Words are runs of characters other than the ASCII white space, and only A-Z
are lower-cased, so that results do not depend on a locale or Unicode version.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.session import checkpoint_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Tells apart rows that share an id or have none. Only rows that repeat in full have equal keys.

    A struct that starts with ``id_col``, so keys are in the order of ids. It has a digest in place of the text.
    """
    others = [F.col(c) for c in docs.columns if c not in (id_col, text_col)]
    return F.struct(F.col(id_col), F.sha2(F.col(text_col), 256).alias("text_sha256"), *others)


@F.pandas_udf(T.LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Number of words in each text; a null counts as empty."""
    return texts.map(lambda text: len(text.encode().split()) if text else 0).astype("int64")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
