"""Normalized key for matching spelling variants of an entity name."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsvane.functions.text import CONNECTOR_CHARS


def spelling_key(entity: Column | str) -> Column:
    """Lowercase and strip accents and connector characters: ``São-Paulo`` becomes ``saopaulo``."""

    # Spark has no built-in Unicode decomposition, so this step needs a UDF.
    @F.pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    unaccented = F.regexp_replace(decompose(entity), r"\p{M}", "")
    return F.translate(F.lower(unaccented), CONNECTOR_CHARS, "")
