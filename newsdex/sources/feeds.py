"""Raw feed files: headerless article CSV files and tab-separated country tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdex.schemas import ARTICLE_CSV

# Quotes are doubled inside quoted fields, which may hold line breaks; a backslash is text.
# With a fixed line end, the line breaks in fields stay as they are in files of both kinds.
ARTICLE_CSV_OPTIONS = {"header": "false", "multiLine": "true", "quote": '"', "escape": '"',
                       "lineSep": "\n",
                       "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_article_csv(spark: SparkSession, path: str, **csv_options) -> DataFrame:
    """Read headerless article CSV files (a path or glob) with a declared schema.

    Columns 0, 3 and 4 are title, stamp and body; 1 and 2 are carried as ``field1`` and
    ``field2``. Empty and missing fields are null, further ones are dropped. A record has no
    id of its own, so ``article_id`` is a hash of its five fields and its number among equal
    records: the same for the same records, whatever their files or order. Lines may end with
    or without a carriage return; one that ends the last field of a record is taken as part
    of the line end.
    """
    reader = spark.read.schema(ARTICLE_CSV)
    for key, value in {**ARTICLE_CSV_OPTIONS, **csv_options}.items():
        reader = reader.option(key, value)
    fields = [f.name for f in ARTICLE_CSV]
    cells = {}
    for i, name in enumerate(fields):
        last = F.coalesce(*fields[i + 1:], F.lit(None)).isNull()
        cells[name] = F.when(last, F.regexp_replace(name, r"\r\z", "")).otherwise(F.col(name))
    raw = (reader.csv(path)
           # An empty line that ends with a carriage return.
           .where(~F.coalesce(F.col(fields[0]) == "\r", F.lit(False))
                  | F.coalesce(*fields[1:]).isNotNull())
           .select(F.col("_metadata.file_name").alias("src_file"),
                   *[F.when(cell != "", cell).alias(c) for c, cell in cells.items()]))
    # Null and text must differ in the hash, wherever they stand.
    keyed = raw.withColumn("_h", F.xxhash64(F.to_json(F.struct(*fields))))
    rank = F.row_number().over(Window.partitionBy("_h").orderBy("src_file"))
    return (keyed.withColumn("article_id", F.xxhash64("_h", rank))
            .withColumn("fetched_at", F.lit(None).cast(T.TimestampNTZType()))
            .select("article_id", "src_file", "fetched_at", *fields))


def read_country_tsv(spark: SparkSession, path: str, country_col: str = "Country",
                     forms_col: str = "PeopleOrAdjective") -> DataFrame:
    """Read tab-separated country tables by the column names in their first lines.

    Returns ``src_file``, ``ord``, ``country``, ``forms`` and ``extra`` (always null). Each file
    may have its columns in another order. Fields beyond the header are dropped, missing and
    empty ones are null, and nothing is trimmed. ``ord`` numbers the lines of a file from 1,
    without empty ones; it decides which country wins a contested alias. The files are small
    dictionaries, each read as a whole.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("src_file"), F.split("value", r"\r?\n").alias("lines"))
    filled = F.filter(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))),
                      lambda line: line != "")
    rows = files.select("src_file", F.split(F.col("lines")[0], "\t").alias("names"),
                        F.posexplode(filled).alias("_i", "line"))
    cells = F.split("line", "\t")

    def field(name: str):
        at = F.array_position("names", F.lit(name)).cast("int")
        value = F.when(at > 0, F.get(cells, at - 1))
        return F.when(value != "", value)

    return rows.select("src_file", (F.col("_i") + 1).cast("long").alias("ord"),
                       field(country_col).alias("country"), field(forms_col).alias("forms"),
                       F.lit(None).cast("string").alias("extra"))
