"""JSON sources: landed JSON export bodies read as sales records, and
file-based JSON reading.

Bodies are parsed JVM-side into Spark's VARIANT type, which keeps each
value's JSON type, so the field rules can tell the number 3 from the text
"3" without any Python:

* a body is one JSON value (an object is one record, an array one record per
  element, an empty array none), or JSON objects one per line;
* anything else is unreadable and is returned as one marked row;
* of a key that an object repeats, the last value counts (the session setting
  ``spark.sql.variant.allowDuplicateKeys`` is switched on for that);
* fields map by exact key name; missing keys and JSON nulls are NULL; other
  keys are ignored;
* ``quantity`` is an int from an integral JSON number in int range or from a
  string of an optional minus and digits; prices and discounts are doubles
  from JSON numbers only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmesh.functions.numbers import INT_TEXT_PATTERN
from salesmesh.schema import SALES_COLUMNS

TEXT_COLUMNS = [c for c in SALES_COLUMNS if c not in ("quantity", "unit_price", "discount")]
_END_MARK = "end of body 5f0c2b1e"
NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _kind(v: Column) -> Column:
    """The variant's type name (``OBJECT<...>``, ``ARRAY<...>``, ``BIGINT``, ...)."""
    return F.schema_of_variant(v)


def strict_parse(text: Column) -> Column:
    """The JSON value of ``text``, or NULL unless the text is exactly one value.

    Spark's parser stops after the first complete value and ignores what
    follows, so the text is parsed as the first of two array elements.  The
    second is a mark: if the text closes the array itself or holds more than
    one value, the mark is not found in its place and the result is NULL.
    """
    wrapped = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]'))), "$", "array<variant>"
    )
    marked = F.try_variant_get(F.get(wrapped, F.lit(1)), "$", "string") == _END_MARK
    return F.when((F.size(wrapped) == 2) & marked, wrapped[0])


def accept_repeated_keys(files: DataFrame) -> None:
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def _parse_bodies(files: DataFrame) -> DataFrame:
    """Add ``_records`` (the body's records as variants) and ``_ok`` (readable).

    Each body is parsed once, in its own projection, strictly (see
    ``strict_parse``).  A body that is not one value, or is one object
    spanning several non-blank lines, is also tried as JSON Lines; bodies
    that parse as arrays are never split.
    """
    accept_repeated_keys(files)
    whole = files.withColumn("_whole", strict_parse(F.col("body")))
    shaped = whole.withColumns(
        {
            "_array": F.try_variant_get(F.col("_whole"), "$", "array<variant>"),
            "_lines": F.filter(
                F.split(F.col("body"), "\n"),
                lambda ln: F.trim(F.regexp_replace(ln, "\r$", "")) != "",
            ),
        }
    )
    maybe_lines = F.col("_whole").isNull() | (F.col("_array").isNull() & (F.size("_lines") > 1))
    split = shaped.withColumn(
        "_per_line", F.when(maybe_lines, F.transform("_lines", lambda ln: strict_parse(ln)))
    )
    lines_ok = F.coalesce(
        F.forall("_per_line", lambda v: v.isNotNull() & _kind(v).startswith("OBJECT")), F.lit(False)
    )
    return split.withColumn("_lines_ok", lines_ok).select(
        *files.columns,
        F.when(F.col("_lines_ok"), F.col("_per_line"))
        .when(F.col("_array").isNotNull(), F.col("_array"))
        .when(F.col("_whole").isNotNull(), F.array(F.col("_whole")))
        .alias("_records"),
        (F.col("_whole").isNotNull() | F.col("_lines_ok")).alias("_ok"),
    )


def _field(record: Column, name: str) -> Column:
    return F.try_variant_get(record, f"$.{name}", "variant")


def _quantity(record: Column) -> Column:
    v = _field(record, "quantity")
    kind = _kind(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, "$", "int"))
        .when((kind == "STRING") & text.rlike(INT_TEXT_PATTERN), text.try_cast("int"))
        .cast("int")
    )


def _number(record: Column, name: str) -> Column:
    v = _field(record, name)
    kind = _kind(v)
    is_number = kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, "$", "double")).cast("double")


def _text(record: Column, name: str) -> Column:
    v = _field(record, name)
    return F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_orders_scan(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per order object of each JSON export body, in the sales schema.

    Each row carries ``file_name``, the columns ``keep`` of its file, ``element`` (1-based position of its
    object in the body) and ``corrupt_record`` (the whole body, on the single
    row of an unreadable body; NULL otherwise).
    """
    staged = _parse_bodies(files.select("file_name", *keep, "body"))
    # An unreadable body becomes one record with no fields, marked by its text.
    records = F.when(F.col("_ok"), F.col("_records")).otherwise(
        F.array(F.lit(None).cast("variant"))
    )
    exploded = staged.select(
        "file_name",
        *keep,
        F.when(~F.col("_ok"), F.col("body")).alias("corrupt_record"),
        F.posexplode(records).alias("_pos", "_rec"),
    )
    fields = {c: _text(F.col("_rec"), c) for c in TEXT_COLUMNS}
    fields["quantity"] = _quantity(F.col("_rec"))
    fields["unit_price"] = _number(F.col("_rec"), "unit_price")
    fields["discount"] = _number(F.col("_rec"), "discount")
    return exploded.select(
        *[fields[c].alias(c) for c in SALES_COLUMNS],
        "file_name",
        *keep,
        (F.col("_pos") + 1).cast("int").alias("element"),
        "corrupt_record",
    )


def json_corrupt_files(files: DataFrame) -> DataFrame:
    """Export bodies that cannot be read as JSON at all, with their length in characters."""
    return _parse_bodies(files.select("file_name", "landed_at", "body")).where(~F.col("_ok")).select(
        "file_name", "landed_at", F.length("body").cast("int").alias("body_chars")
    )


def _plain_types(dtype: T.DataType) -> T.DataType:
    """Inferred variant types mapped to what Spark's JSON reader infers."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _plain_types(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_plain_types(dtype.elementType))
    if isinstance(dtype, (T.DecimalType, T.FloatType)):
        return T.DoubleType()
    if isinstance(dtype, (T.VariantType, T.NullType)):
        return T.StringType()
    return dtype


def json_scan(files: DataFrame) -> DataFrame:
    """Read export bodies, one JSON object or array per body, inferring the schema.

    The schema is merged across all records by an aggregate (the one value
    brought to the driver is the schema text); columns come in name order,
    numbers with a fraction are doubles and mixed types become strings.
    Bodies that are not one JSON value keep their text in ``_corrupt_record``.
    """
    spark = files.sparkSession
    accept_repeated_keys(files)
    lines = F.filter(F.split("body", "\n"), lambda ln: F.trim(ln) != "")
    # every step is a projection of its own, so that a body is parsed once however often its value is used
    parsed = files.select("body", strict_parse(F.col("body")).alias("_value"), lines.alias("_lines"))
    one_value = (F.size("_lines") <= 1) | F.exists("_lines", lambda ln: strict_parse(ln).isNull())
    whole = parsed.select("body", F.when(F.col("_value").isNotNull() & one_value, F.col("_value")).alias("_whole"))
    shaped = whole.withColumn("_array", F.try_variant_get("_whole", "$", "array<variant>"))
    records = F.when(F.col("_array").isNotNull(), F.col("_array")).when(F.col("_whole").isNotNull(), F.array("_whole"))
    bad = F.col("_whole").isNull()
    exploded = shaped.select(F.explode_outer(records).alias("_rec"), bad.alias("_bad"), F.when(bad, F.col("body")).alias("body"))
    objects = exploded.where(F.col("_rec").isNotNull() & _kind(F.col("_rec")).startswith("OBJECT"))
    ddl = objects.agg(F.schema_of_variant_agg("_rec").alias("s")).first()["s"]
    if ddl is None or not ddl.startswith("OBJECT"):
        inferred = T.StructType([])
    else:
        inferred = _plain_types(_parse_variant_schema(spark, ddl))
    rows = exploded.where(F.col("_bad") | F.col("_rec").isNotNull())
    if inferred.fields:
        rows = rows.withColumn("_typed", F.try_variant_get("_rec", "$", inferred.simpleString()))
    cols = [F.col("_typed")[f.name].cast(f.dataType).alias(f.name) for f in inferred.fields]
    return rows.select(*cols, F.col("body").alias("_corrupt_record"))


def _parse_variant_schema(spark: SparkSession, ddl: str) -> T.DataType:
    """Turn a ``schema_of_variant`` text (``OBJECT<a: BIGINT, ...>``) into a Spark type."""
    text = ddl.replace("OBJECT<", "STRUCT<")
    probe = spark.range(0).select(F.lit(None).cast(text).alias("x"))
    return probe.schema["x"].dataType


def read_json(
    spark: SparkSession, path: str, multi_line: bool = True, schema: T.StructType | None = None
) -> DataFrame:
    """Read JSON files: by default one object or array per file with the schema
    inferred; ``multi_line=False`` reads JSON Lines (one object per line) and
    splits large files; a ``schema`` skips the inference pass."""
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


__all__ = [
    "json_orders_scan",
    "json_corrupt_files",
    "json_scan",
    "read_json",
]
