"""Unicode-aware text normalization and tokenization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, lit, pandas_udf, regexp_extract_all

from cartlens.functions import ColumnOrName


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC and lowercase so that equivalent words compare equal.

    Spark has no built-in Unicode normalization, so this runs as a pandas UDF on Arrow batches.
    """

    @pandas_udf("string")
    def normalize(batch: pd.Series) -> pd.Series:
        return batch.str.normalize("NFC").str.lower()

    return normalize(text)


def distinct_terms(text: ColumnOrName) -> Column:
    """Tokenize text into distinct terms. A term is a maximal run of letters, with accents kept."""
    return array_distinct(regexp_extract_all(normalize_text(text), lit(r"\p{L}+"), 0))
