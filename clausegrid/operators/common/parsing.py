"""Helpers for adding expensive computed columns, including strictly parsed JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.text import ColumnOrName, as_column, joined

# Spark's fast JSON parser fails on strings of 20 million characters, so larger inputs use the general parser.
_FAST_PARSER_MAX_BYTES = 16_000_000
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_JSON_TOO_LARGE_MESSAGE = "A JSON text is valid, but larger than the 128 MiB that Spark can hold in one parsed value."


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each expression once per row.

    Catalyst inlines a projected expression into every filter and join condition that references it, which would
    parse the same file or JSON string repeatedly. Generator output is not inlined, so the values go through `explode`.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    computed = rows.select("*", F.explode(F.array(values)).alias("_computed"))
    return computed.drop(*columns).select("*", "_computed.*").drop("_computed")


def with_parsed_json(
    rows: DataFrame, output_col: str, json_col: ColumnOrName
) -> DataFrame:
    """Parse `json_col` into the variant `output_col`, which is null unless the input is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is parsed as
    the array [text, hash of text]: the sentinel hash is the second element only if the text held exactly one value.
    Valid JSON that exceeds the variant size limit fails the job instead of being treated as invalid.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64("_text").cast("string")
    wrapped_json = joined("[", F.col("_text"), ",", sentinel, "]")
    fast_parse = F.try_variant_get(
        F.try_parse_json(wrapped_json), "$", "array<variant>"
    )
    is_valid = (
        F.get(F.from_json(wrapped_json, "array<string>", STRICT_JSON_OPTIONS), 1)
        == sentinel
    )
    general_parse = F.coalesce(
        F.from_json(wrapped_json, "array<variant>", STRICT_JSON_OPTIONS),
        F.when(is_valid, F.raise_error(_JSON_TOO_LARGE_MESSAGE)),
    )
    elements = F.when(
        F.octet_length("_text") > _FAST_PARSER_MAX_BYTES, general_parse
    ).otherwise(fast_parse)
    parsed = rows.withColumn("_text", as_column(json_col)).withColumn(
        "_sealed", elements
    )
    is_single_value = F.try_variant_get(F.get("_sealed", 1), "$", "string") == sentinel
    return with_columns_computed_once(
        parsed, **{output_col: F.when(is_single_value, F.get("_sealed", 0))}
    ).drop("_text", "_sealed")
