"""Parse JSON documents stored in string columns."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.values import ColumnOrName


def parse_json_document(text: ColumnOrName) -> Column:
    """Parse a string into a variant for `get_json_field`; return null unless the entire string is valid JSON.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the input is wrapped
    in an array that must end with the input's own digest, which the input cannot forge.

    Duplicate keys resolve to the last value. Spark supports this only through a session-level config, which
    `build_session` sets. In any other session this call sets it, which also affects that session's other queries.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    digest = F.sha2(text, 256)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    )
    return F.when(
        get_json_field(wrapped, "$[1]") == digest,
        get_json_field(wrapped, "$[0]", "variant"),
    )


def get_json_field(
    document: ColumnOrName, path: str, field_type: str = "string"
) -> Column:
    """Return the value at a JSON path in a parsed document, or null if it is missing or cannot be cast."""
    return F.try_variant_get(document, path, field_type)
