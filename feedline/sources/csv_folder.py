"""Landing folders of delivered CSV files, each read by its own header.

Files of any size are read in splits. A line's number in its file is its place in its
split plus the lines of the splits before it, so no task holds a whole file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.plans.files import path_exists
from feedline.plans.sizing import materialize, sized_broadcast
from feedline.sources.landing import MANIFEST_COLUMNS, Landing

READING_COLUMNS = (
    "tower_id", "region", "timestamp", "signal_strength", "data_volume_mb", "cell_band", "_upload_seq",
)
BYTE_ORDER_MARK = "\ufeff"
# A comma and the field after it: quoted as a whole, or anything up to the next comma.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """A line's fields. Enclosing quotes go, and an empty field without quotes is null."""
    quoted = lambda field: field.startswith('"') & field.endswith('"') & (F.char_length(field) > 1)
    inside = lambda field: F.replace(field.substr(F.lit(2), F.char_length(field) - 2), F.lit('""'), F.lit('"'))
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1)),
        lambda field: F.when(quoted(field), inside(field)).when(field != "", field),
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_uri``, ``path``, ``file_path`` below ``folder``, ``size_bytes`` and ``modified_at`` of every file, without reading any.

    Names that start with a dot or an underscore are temporary files and left out.
    """
    scan = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    files = scan.select(
        F.col("_metadata.file_path").alias("file_uri"), "path", F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    # Scans skip empty files, though the scan's index names them; their times are asked for one by one.
    named = spark.createDataFrame([(uri,) for uri in scan.inputFiles()], "file_uri string")
    jvm, empty = spark.sparkContext._jvm, []
    one_slash = lambda files: F.regexp_replace(files["file_uri"], ":/+", ":/")  # the index and the scan differ here
    for row in named.join(files, one_slash(named) == one_slash(files), "left_anti").toLocalIterator():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row.file_uri))
        status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
        empty.append((row.file_uri, path.toString(), status.getLen(), status.getModificationTime()))
    empties = spark.createDataFrame(empty, "file_uri string, path string, size_bytes long, modified_at long")
    bare = lambda path: F.regexp_replace(path, r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    root = bare(F.lit(folder.rstrip("/")))
    return files.union(empties.withColumn("modified_at", F.timestamp_millis("modified_at"))).select(
        "file_uri", "path", bare(F.col("path")).substr(F.char_length(root) + 2, F.char_length("path")).alias("file_path"),
        "size_bytes", "modified_at",
    )


def name_files(files: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Add each file's ``delivery_id``.

    ``ids`` names the ``delivery_id`` of each ``file_path``, one row per path; files that it lacks, or all
    without it, get an id made of their path, size and time, which stays the same when
    the folder is read again.
    """
    made_id = F.xxhash64("file_path", "size_bytes", "modified_at").bitwiseAND(F.lit((1 << 63) - 1))
    if ids is None:
        return files.withColumn("delivery_id", made_id)
    return files.join(ids.select("file_path", "delivery_id"), "file_path", "left").withColumn(
        "delivery_id", F.coalesce("delivery_id", made_id)
    )


def read_csv_folder(
    spark: SparkSession, folder: str, ids: DataFrame | None = None, columns: tuple[str, ...] = READING_COLUMNS
) -> Landing:
    """The manifest and the data lines of all files below ``folder``; ``ids`` as in ``name_files``."""
    return read_csv_files(spark, name_files(list_files(spark, folder), ids), columns)


def _literal(path: str) -> str:
    """A path for Spark's readers, which would take some characters for patterns."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def read_csv_files(spark: SparkSession, files: DataFrame, columns: tuple[str, ...] = READING_COLUMNS) -> Landing:
    """The manifest and the data lines of ``files``, rows of ``name_files``; no other file is read.

    Lines end with LF, CR LF or CR. The first line that is not
    blank is the header; blank lines are counted but give no row. Columns that a header
    lacks are null, those not in ``columns`` are left out, and of a name that a header
    repeats the first counts. An empty file has a manifest row with a null header.
    """
    files, _ = materialize(files, "listed-files")
    paths = [_literal(row.path) for row in files.where("size_bytes > 0").select("path").toLocalIterator()]
    text = spark.read.text(paths) if paths else spark.createDataFrame([], "value string")
    origin = ("_metadata.file_path", "_metadata.file_block_start") if paths else ("value", "1")

    # Written once: how files are split may change between scans, as executors come and go.
    lines, _ = materialize(
        text.select(
            F.expr(origin[0]).alias("file_uri"),
            F.expr(origin[1]).cast("long").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        ),
        "lines",
    )
    text = F.ltrim(F.col("line"), F.lit(BYTE_ORDER_MARK))
    splits = lines.groupBy("file_uri", "split").agg(
        F.min("place").alias("first_place"),
        F.count("*").alias("n_lines"),
        F.min(F.when(text.rlike(r"\S"), F.struct("place", text.alias("text")))).alias("header"),
    )
    earlier = Window.partitionBy("file_uri").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_uri").orderBy("split").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = splits.select(
        "file_uri", "split",
        (F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)) - F.col("first_place") + 1).alias("offset"),
        (F.first("split", True).over(whole) == F.col("split")).alias("is_first"),
        F.first("header", True).over(whole).alias("header"),
    )
    names = csv_fields(F.col("header.text"))
    splits, small = sized_broadcast(
        splits.join(files.select("file_uri", "delivery_id"), "file_uri").select(
            "file_uri", "split", "is_first", "delivery_id", "offset",
            F.col("header.place").alias("header_place"), F.col("header.text").alias("header_line"),
            *[F.array_position(names, name).cast("int").alias(f"at_{name}") for name in columns],
        ),
        "splits",
    )
    headers = splits.where("is_first").select("file_uri", "header_line")
    manifest, _ = materialize(files.join(headers, "file_uri", "left").select(*MANIFEST_COLUMNS), "manifest")

    places = splits.drop("is_first", "header_line")
    found = lines.join(F.broadcast(places) if small else places, ["file_uri", "split"])
    is_data = text.rlike(r"\S") & (F.col("place") != F.col("header_place"))
    readings = found.where(is_data).select(
        "delivery_id", (F.col("place") + F.col("offset")).cast("int").alias("line_no"),
        csv_fields(F.col("line")).alias("fields"), *[f"at_{name}" for name in columns],
    ).select("delivery_id", "line_no", *[F.get("fields", F.col(f"at_{name}") - 1).alias(name) for name in columns])
    return Landing(manifest, readings)


def land_csv_folder(
    spark: SparkSession, folder: str, target: str, ids: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Add the files below ``folder`` to the ``deliveries`` and ``readings`` tables in ``target``; return both.

    Files that are landed already are listed but not read, also after a landing that stopped
    between the two tables; a file uploaded again under its path is a new one. Only one landing may write to ``target`` at a time.
    """
    paths = {name: f"{target.rstrip('/')}/{name}.parquet" for name in ("readings", "deliveries", "started")}
    new = name_files(list_files(spark, folder), ids)
    started = None
    if path_exists(spark, paths["started"]):
        started = spark.read.parquet(paths["started"])
    if path_exists(spark, paths["deliveries"]):
        landed = spark.read.parquet(paths["deliveries"]).select("delivery_id")
        new = new.join(landed, "delivery_id", "left_anti")
        started = started.join(landed, "delivery_id", "left_anti") if started is not None else None
    landing = read_csv_files(spark, new)
    missing = landing.deliveries.select("delivery_id")
    if started is not None and path_exists(spark, paths["readings"]) and not started.isEmpty():
        # An earlier landing stopped between the two tables: what it wrote is not written again.
        held = spark.read.parquet(paths["readings"]).select("delivery_id").join(started, "delivery_id", "left_semi")
        missing = missing.join(materialize(held.distinct(), "landed")[0], "delivery_id", "left_anti")
    missing.write.mode("append").parquet(paths["started"])
    landing.readings.join(missing, "delivery_id", "left_semi").write.mode("append").parquet(paths["readings"])
    landing.deliveries.write.mode("append").parquet(paths["deliveries"])
    return spark.read.parquet(paths["deliveries"]), spark.read.parquet(paths["readings"])
