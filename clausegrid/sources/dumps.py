"""Database dumps: one <table>.jsonl per table, with nested values as JSON strings and ISO 8601 timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from clausegrid.functions.json_values import (
    is_json_null,
    is_json_object,
    json_field,
    json_string,
)
from clausegrid.operators.common.parsing import (
    STRICT_JSON_OPTIONS,
    with_columns_computed_once,
    with_parsed_json,
)
from clausegrid.sources import schemas
from clausegrid.sources.filesystem import Folder
from clausegrid.sources.schemas import Table

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_REPORTED_COLUMNS = {
    schemas.PROJECTS: ("name", "shared_with"),
    schemas.DOCUMENTS: ("filename", "NULL"),
    schemas.WORKFLOWS: ("title", "columns_config"),
    schemas.REVIEWS: ("title", "columns_config"),
    schemas.CELLS: ("content", "NULL"),
}


def list_dumped_tables(spark: SparkSession, dump_dir: str) -> list[Table]:
    """List the stored tables that have a dump in `dump_dir`."""
    dump_names = Folder(spark, dump_dir).find("*.jsonl")
    return [
        table for table in schemas.STORED_TABLES if f"{table.name}.jsonl" in dump_names
    ]


def write_dump(df: DataFrame, table: Table, dump_dir: str) -> None:
    json_columns = {
        field.name: F.to_json(field.name, _WRITE_OPTIONS)
        for field in df.schema
        if _is_nested(field)
    }
    df.withColumns(json_columns).write.options(**_WRITE_OPTIONS).json(
        f"{dump_dir}/{table.name}.jsonl"
    )


def read_dump(spark: SparkSession, table: Table, dump_dir: str) -> DataFrame:
    """Read and validate a dump using the table's declared schema. Invalid rows include the raw `line` and a `reason`.

    The reason is unreadable_line, bad_<column> (wrong type), missing_<column> or invalid_<column> (disallowed value).
    """
    schema = StructType.fromDDL(table.schema)
    lines = (
        spark.read.text(f"{dump_dir}/{table.name}.jsonl")
        .toDF("line")
        .filter("trim(line) <> ''")
    )
    # Binary fields can exceed the size limit of a parsed JSON value, so strip them out and decode them separately.
    stripped_line = F.col("line")
    for field in (field for field in schema if isinstance(field.dataType, BinaryType)):
        stripped_line = F.regexp_replace(
            stripped_line, _base64_field_pattern(field), '$1"'
        )
    decoded = with_columns_computed_once(
        with_parsed_json(lines, "_row", stripped_line),
        **{field.name: _decode_field(field) for field in schema},
    )

    reasons = [F.when(~is_json_object("_row"), "unreadable_line")]
    for name in schema.names:
        has_value = F.isnotnull(json_field("_row", name)) & ~is_json_null("_row", name)
        missing_reason = (
            f"missing_{name}" if name in schemas.REQUIRED_COLUMNS[table] else None
        )
        reasons.append(
            F.when(
                F.isnull(name),
                F.when(has_value, f"bad_{name}").otherwise(missing_reason),
            )
        )
    for name, allowed_values in schemas.ALLOWED_VALUES.get(table, {}).items():
        reasons.append(F.when(~F.col(name).isin(*allowed_values), f"invalid_{name}"))
    validated = decoded.withColumn("reason", F.coalesce(*reasons)).drop("_row")
    return validated.withColumn("line", F.expr("IF(reason IS NULL, NULL, line)"))


def build_load_report(df: DataFrame, table: Table) -> DataFrame:
    """Report the main text, main list size and validity of each dump row with a non-null ID."""
    text_col, list_col = _REPORTED_COLUMNS.get(table, ("NULL", "NULL"))
    return df.filter(F.isnotnull(table.key[0])).selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.key[0]} AS record_id",
        "created_at",
        f"array_size({list_col}) AS list_size",
        f"string({text_col}) AS main_text",
        "reason IS NULL AS valid",
    )


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | StructType)


def _base64_field_pattern(field: StructField) -> str:
    return rf'([{{,]\s*+"{field.name}"\s*+:\s*+")([\p{{Alnum}}+/=]++)"'


def _decode_field(field: StructField) -> Column:
    if _is_nested(field):
        return F.from_json(
            json_string("_row", field.name), field.dataType, STRICT_JSON_OPTIONS
        )
    if isinstance(field.dataType, BinaryType):
        base64_payload = F.regexp_extract("line", _base64_field_pattern(field), 2)
        return F.try_to_binary(
            F.concat(json_string("_row", field.name), base64_payload), F.lit("base64")
        )
    if isinstance(field.dataType, StringType):
        return json_string("_row", field.name)
    return F.try_variant_get("_row", f"$.{field.name}", field.dataType.simpleString())
