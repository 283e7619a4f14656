"""Serialize and parse mentions in the ``entity---score---url`` format used by legacy consumers.

The format is ambiguous because entities and URLs may contain hyphens. The pipeline itself stores
mentions in typed columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsvane.functions.text import parse_score

SEPARATOR = "---"


def pack_mention(entity: Column, sentiment: Column, url: Column) -> Column:
    """Serialize a mention; return null if any field is null, since skipping it would shift the others."""
    return F.concat(
        entity, F.lit(SEPARATOR), sentiment.cast("string"), F.lit(SEPARATOR), url
    )


def unpack_mention(packed: Column) -> Column:
    """Parse the first three fields into ``struct<entity, sentiment, url>``."""
    fields = F.split(packed, SEPARATOR)
    return F.struct(
        F.get(fields, 0).alias("entity"),
        parse_score(F.get(fields, 1)).alias("sentiment"),
        F.get(fields, 2).alias("url"),
    )
