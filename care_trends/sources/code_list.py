"""Read and write the CSV code list that users consult to look up organisation codes."""

from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_xor,
    col,
    count,
    get,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from care_trends.functions.csv_text import (
    RECORD_END,
    format_record,
    split_fields,
    split_records,
)
from care_trends.operators.joins import size_in_bytes
from care_trends.sources.outputs import VersionedOutput
from care_trends.storage import Folder

# Maps each column name to its CSV header name.
CSV_HEADERS = {"org_code": "OrgCode", "parent_org": "ParentOrg", "org_name": "OrgName"}

PART_BYTES = 8 * 1024 * 1024


class CodeList(NamedTuple):
    """The folder containing only the current code list, and whether it was just written."""

    location: Folder
    was_written: bool


def publish_code_list(organisation_df: DataFrame, folder: Folder) -> CodeList:
    """Write the code list unless the current version has the same row count and checksum."""
    record = format_record(*map(col, CSV_HEADERS))
    n_rows, digest = organisation_df.agg(
        count("*"), F.hex(bit_xor(xxhash64(record)))
    ).first()
    marker_name = f"_made-from-{n_rows}-{digest}"
    with suppress(FileNotFoundError):
        if ((latest_dir := VersionedOutput(folder).latest()) / marker_name).exists():
            return CodeList(latest_dir, False)
    version_dir = write_code_list(organisation_df, folder)
    (version_dir / marker_name).touch()
    return CodeList(version_dir, True)


def write_code_list(
    organisation_df: DataFrame, folder: Folder, part_bytes: int = PART_BYTES
) -> Folder:
    """Write all organisations, unmodified, as a new code list version and return its folder.

    A small table produces a single file sorted by code. A large one is split into part files of
    about ``part_bytes``, each a complete CSV file with its own header.
    """
    n_parts = size_in_bytes(organisation_df) // part_bytes + 1
    headers_df = organisation_df.sparkSession.range(0, n_parts, numPartitions=1).select(
        col("id").alias("part"),
        lit(None).cast("string").alias("org_code"),
        lit(",".join(CSV_HEADERS.values())).alias("record"),
    )
    records_df = organisation_df.select(
        pmod(xxhash64("org_code"), lit(n_parts)).alias("part"),
        "org_code",
        format_record(*map(col, CSV_HEADERS)).alias("record"),
    )
    output_df = (
        headers_df.unionByName(records_df)
        .repartitionById(n_parts, col("part").cast("int"))
        .sortWithinPartitions(asc_nulls_first("org_code"))
        .select("record")
    )
    writer = output_df.write.format("text").options(
        lineSep=RECORD_END, maxRecordsPerFile=0
    )
    return VersionedOutput(folder).add(writer)


def read_code_list(folder: Folder) -> DataFrame:
    """Read the latest version of the code list in ``folder``."""
    return read_edition(VersionedOutput(folder).latest())


def read_edition(version_dir: Folder) -> DataFrame:
    """Read one code list version by header name, keeping each raw record as ``csv_line``.

    Values are read as strings to preserve leading zeros, and empty fields become null. Quoted
    names may contain line breaks, so each part file is read whole by a single task;
    :func:`write_code_list` limits the part file size.
    """
    files_df = version_dir.spark.read.text(version_dir.path, wholetext=True)
    records_df = (
        files_df.select(split_records(col("value")).alias("records"))
        .select(split_fields(get("records", 0)).alias("headings"), "records")
        .select("headings", posexplode("records").alias("position", "csv_line"))
        .filter("position > 0")
        .withColumn("fields", split_fields(col("csv_line")))
    )
    return records_df.selectExpr(
        *(
            f"nullif(element_at(fields, int(array_position(headings, '{header}'))), '') AS {name}"
            for name, header in CSV_HEADERS.items()
        ),
        "csv_line",
    )
