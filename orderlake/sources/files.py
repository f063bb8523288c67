"""Readers of landed files: order JSON, customer CSV and product XML.

All readers take a declared schema, so no inference pass runs over the input,
and every value that is text at the source stays text. Paths may be any
Hadoop file-system URI, a folder or a glob.

Splitting: line-delimited JSON and CSV without embedded line breaks split
across tasks; a JSON array or an XML document is parsed by one task per
file, so those layouts scale with the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas

LAYOUTS = ("array", "lines")

# Order messages as landed JSON: ids are numbers, everything else text,
# ingested_at ISO-8601 text with an offset.
ORDER_JSON = schemas.ORDER_FEED


def read_orders_json(spark: SparkSession, path: str | list[str], *, layout: str = "array",
                     drop_malformed: bool = False) -> DataFrame:
    """Order messages from JSON files.

    ``layout="array"``: each file is one JSON array of objects, possibly
    spread over many lines. ``layout="lines"``: one object per line. A
    malformed file is an error; with ``drop_malformed`` (lines layout only)
    bad lines are skipped instead. No corrupt-record column is produced and
    brackets or separators never become rows.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    if drop_malformed and layout == "array":
        raise ValueError("drop_malformed applies to the lines layout only")
    reader = (spark.read.schema(ORDER_JSON)
              .option("multiLine", layout == "array")
              .option("mode", "DROPMALFORMED" if drop_malformed else "FAILFAST")
              .option("recursiveFileLookup", "true"))
    return reader.json(path).select(*schemas.ORDER_FEED.fieldNames())


# Fields of an order message that every version of the files has.
KNOWN_ORDER_FIELDS = T.StructType([f for f in schemas.ORDER_FEED if f.name in schemas.ORDER_FIELDS])


def read_evolving_json(spark: SparkSession, path: str | list[str], known: T.StructType = KNOWN_ORDER_FIELDS, *,
                       layout: str = "lines") -> DataFrame:
    """Objects from JSON files whose fields changed over time, one row each.

    Columns are the ``known`` fields with their types and then, by name, every other field that
    any object has, as text: strings unchanged, other values as their JSON. A field is null where
    an object lacks it. Names that differ only in case share a column. A malformed file is an error.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    text = (spark.read.option("recursiveFileLookup", "true").text(path, wholetext=layout == "array")
            .where(F.trim("value") != ""))
    strict = {"mode": "FAILFAST"}
    if layout == "array":
        objects = text.select(F.explode(F.from_json("value", "array<map<string,string>>", strict)).alias("object"))
    else:
        objects = text.select(F.from_json("value", "map<string,string>", strict).alias("object"))
    # The files are read once for the names and again for the values. Storing the parsed objects in
    # between would write more than the files hold.
    names: dict[str, list[str]] = {f.name.lower(): [] for f in known}
    found = objects.select(F.explode(F.map_keys("object")).alias("name")).distinct().orderBy("name")
    for row in found.collect():  # one row per field name
        names.setdefault(row["name"].lower(), []).append(row["name"])
    declared = {f.name.lower(): f for f in known}

    def value(name: str) -> Column:
        values = [F.try_element_at("object", F.lit(n)) for n in names[name]]
        return F.coalesce(*values) if values else F.lit(None).cast("string")

    others = sorted(set(names) - set(declared))
    return objects.select(*[value(n).try_cast(f.dataType).alias(f.name) for n, f in declared.items()],
                          *[value(n).alias(names[n][0]) for n in others])


def read_customers_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Customer export rows from CSV files with a header, bound by column name.

    Spark's CSV reader binds a declared schema by position and takes one
    header for all files, so files whose columns come in another order would
    be misread. Here every field is read as text by position, each file's
    first record is turned into a name-to-position map for that
    file, and values are picked by name. Fields may be quoted (RFC 4180,
    doubled quotes) and hold commas or line breaks; an empty field reads as
    null; surrounding spaces are kept. Files may have any number of columns:
    extra ones are ignored, and one that a file lacks is null in its rows. Names are
    matched without case. A file without a header that names ``customer_id`` is an error.
    """
    # No header has more fields than it has commas, plus one. Fields beyond it have no name.
    commas = F.length("value") - F.length(F.translate("value", ",", ""))
    widest = (spark.read.option("recursiveFileLookup", "true").text(path)
              .where(F.lower("value").contains("customer_id")).agg(F.max(commas)).first()[0])
    max_columns = (widest or 0) + 1
    positional = T.StructType([T.StructField(f"_c{i}", T.StringType())
                               for i in range(max_columns)])
    raw = (spark.read.schema(positional)
           .option("header", "false").option("multiLine", "true")
           .option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("mode", "PERMISSIVE").option("recursiveFileLookup", "true")
           .csv(path)
           .select(F.col("_metadata.file_path").alias("_file"),
                   F.array(*[F.col(f"_c{i}") for i in range(max_columns)]).alias("_fields")))
    labels = F.transform("_fields", lambda f: F.lower(F.trim(F.translate(f, "\ufeff", ""))))
    # One task reads a file from beginning to end, so its header has its lowest row number.
    # Each row learns it through a window over the file.
    top = F.min(F.struct("_row", labels.alias("labels"))).over(Window.partitionBy("_file"))
    # (array_contains gives null rather than false when the array holds nulls.)
    named = F.coalesce(F.array_contains("_top.labels", "customer_id"), F.lit(False))
    below = F.when(named, F.col("_row") != F.col("_top._row")).otherwise(F.raise_error(F.concat(
        F.lit("no header row names customer_id in "), "_file")).cast("boolean"))
    rows = (raw.withColumn("_row", F.monotonically_increasing_id()).withColumn("_top", top)
               .filter(below).withColumn("_header", F.col("_top.labels")))

    def field(name: str) -> Column:
        pos = F.array_position(F.col("_header"), F.lit(name))
        return F.when(pos > 0, F.element_at(F.col("_fields"), pos.cast("int")))

    return rows.select(
        field("customer_id").cast("bigint").alias("customer_id"),
        *[field(n).alias(n) for n in ["first_name", "last_name", "email", "signup_date", "age",
                                      "export_file"]],
        field("exported_at").cast("timestamp").alias("exported_at"))


PRODUCT_ELEMENTS = ["product_id", "product_name", "category", "price", "listed_at"]


def read_products_xml(spark: SparkSession, path: str | list[str], *,
                      row_tag: str = "product", file_column: str = "catalog_file") -> DataFrame:
    """Product elements from XML catalog documents, text kept exactly.

    One row per ``row_tag`` element. Child text keeps surrounding spaces,
    case and Unicode; an absent element is null, an empty one ''; when an
    element repeats, the first occurrence wins. A document that is not
    well-formed fails the read. ``file_column`` comes from a partition
    column of that name when the files are laid out by it, else from the
    document's path.
    """
    schema = T.StructType([T.StructField(n, T.ArrayType(T.StringType()))
                           for n in PRODUCT_ELEMENTS])
    raw = (spark.read.format("xml").schema(schema)
           .option("rowTag", row_tag)
           .option("ignoreSurroundingSpaces", "false")
           .option("mode", "FAILFAST")
           .load(path))
    source = F.col(file_column) if file_column in raw.columns else F.col("_metadata.file_path")
    return raw.select(
        *[F.get(F.col(n), 0).alias(n) for n in ["product_id", "product_name", "category", "price"]],
        source.alias(file_column),
        F.get(F.col("listed_at"), 0).cast("timestamp").alias("listed_at"))
