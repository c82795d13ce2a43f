"""Find files by name in athletes' shared storage and in the landing directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    unix_millis,
    xxhash64,
)

from stridebook.defaults import EXPORT_NAME, SHEET_NAME
from stridebook.functions.clock import timestamp_from_ms
from stridebook.operators.frames import BROADCAST_ROWS
from stridebook.operators.ranking import top_n_per_group
from stridebook.sinks.landing import landed_files
from stridebook.sources.tables import ACTIVITY_PAGES, DRIVE_FILES

SPREADSHEET_MIME_TYPE = "application/vnd.google-apps.spreadsheet"

_LANDED_SCHEMA = "path string, modificationTime timestamp, length long, content binary, athlete_id bigint"


def newest_first() -> list[Column]:
    """Return the file sort order: modification time, then file ID, both descending."""
    return [desc("modified_time"), desc("file_id")]


def latest_file_per_athlete(files: DataFrame) -> DataFrame:
    """Return each athlete's most recently modified file, breaking ties by highest file ID."""
    return top_n_per_group(files, ["athlete_id"], newest_first())


def all_exports(
    files: DataFrame, file_name: str = EXPORT_NAME, file_pattern: str | None = None
) -> DataFrame:
    """Return all health exports, including older ones, matching an exact name or a glob pattern.

    ``file_pattern`` overrides ``file_name``. ``*`` matches any string and ``?`` any one character.
    """
    if file_pattern is None:
        return files.filter(col("file_name") == file_name)
    glob_to_like = {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"}
    return files.filter(
        col("file_name").like(file_pattern.translate(str.maketrans(glob_to_like)))
    )


def spread(files: DataFrame) -> DataFrame:
    """Repartition stored files to balance tasks. Decoding costs far more than the shuffle."""
    return files.repartition("file_id")


def repartition_landed_files(files: DataFrame) -> DataFrame:
    """Repartition landed files with an explicit count so AQE won't coalesce the tiny partitions."""
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(num_partitions, "file_id")


def latest_exports(
    files: DataFrame, file_name: str = EXPORT_NAME, file_pattern: str | None = None
) -> DataFrame:
    """Return each athlete's latest health export, whether or not it is readable."""
    return latest_file_per_athlete(all_exports(files, file_name, file_pattern))


def latest_stored_exports(
    files: DataFrame, file_name: str = EXPORT_NAME, file_pattern: str | None = None
) -> DataFrame:
    """Like ``latest_exports``, for files with inline binary content, distributed across tasks.

    Ranking requires a sort, so it runs on file metadata only. The binary content is streamed
    through a semi join with the selected keys, so no task has to buffer it.
    """
    exports = all_exports(files, file_name, file_pattern)
    key_cols = ["athlete_id", "modified_time", "file_id"]
    latest = latest_file_per_athlete(exports.groupBy(*key_cols).count())
    num_athletes, num_duplicates = latest.agg(
        count("*"), count_if(col("count") > 1)
    ).first()
    # Wrap the join key in a struct so its fields are compared null-safely.
    latest_keys = latest.select(struct(*key_cols).alias("_entry"))
    latest_keys = latest_keys.hint(
        "broadcast" if num_athletes <= BROADCAST_ROWS else "shuffle_hash"
    )
    matched = exports.join(latest_keys, struct(*key_cols) == col("_entry"), "semi")
    return latest_file_per_athlete(matched) if num_duplicates else spread(matched)


def log_spreadsheets(files: DataFrame, sheet_name: str = SHEET_NAME) -> DataFrame:
    """Return ``athlete_id`` and ``file_id`` of each athlete's latest spreadsheet with this name."""
    spreadsheets = files.filter(
        (col("file_name") == sheet_name) & (col("mime_type") == SPREADSHEET_MIME_TYPE)
    )
    return latest_file_per_athlete(spreadsheets).select("athlete_id", "file_id")


def read_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read API responses from ``athlete_id=<n>/*.json``, using file mtime as ``fetched_at``."""
    return spark.read.load(
        folder, "binaryFile", _LANDED_SCHEMA, pathGlobFilter="*.json"
    ).select(
        xxhash64("path").alias("page_id"),
        "athlete_id",
        timestamp_from_ms(unix_millis("modificationTime")).alias("fetched_at"),
        lit(200).alias("http_status"),
        col("content").cast("string").alias("response_body"),
    )


def current_exports(
    spark: SparkSession,
    data_dir: str,
    landing: str | None = None,
    file_name: str = EXPORT_NAME,
    file_pattern: str | None = None,
) -> DataFrame:
    """Return each athlete's latest export from ``landing`` if given, else from shared storage."""
    if landing:
        return repartition_landed_files(
            latest_exports(landed_files(spark, landing), file_name, file_pattern)
        )
    return latest_stored_exports(
        DRIVE_FILES.read(spark, data_dir), file_name, file_pattern
    )


def current_pages(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Read all API responses from ``landing`` if given, else from the activity pages table."""
    return (
        read_landed_pages(spark, landing)
        if landing
        else ACTIVITY_PAGES.read(spark, data_dir)
    )
