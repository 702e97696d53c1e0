"""Export of stored files for download requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.filenames import download_name
from clausegrid.functions.json_values import json_strings
from clausegrid.operators.catalog.rights import AccessControl
from clausegrid.operators.common.keyed import semi_join
from clausegrid.operators.common.parallelism import get_task_count
from clausegrid.operators.common.parsing import with_columns_computed_once
from clausegrid.operators.common.requests import parse_requests
from clausegrid.operators.documents.stored import StoredFiles
from clausegrid.operators.documents.versions import VERSION_KEY, get_current_version_ids
from clausegrid.sources.scratch import materialize


def parse_download_requests(request_log: DataFrame) -> DataFrame:
    """Return each request with its distinct `document_ids`. Requests are never rejected, but may yield fewer files."""
    document_ids = F.array_distinct(json_strings("body", "document_ids")).alias(
        "document_ids"
    )
    requests = parse_requests(request_log, "download_documents")
    return requests.select(
        "request_id", "user_id", document_ids, F.lit("exported").alias("outcome")
    )


def get_requested_files(
    requests: DataFrame,
    documents: DataFrame,
    stored_files: StoredFiles,
    access_control: AccessControl,
) -> DataFrame:
    """Return the current file of each requested document that the requester can read. Missing files are skipped.

    Each file's size and hash are computed once, regardless of how many requests include it.
    """
    requested_documents = requests.select(
        "request_id", "user_id", F.explode("document_ids").alias("document_id")
    )
    readable = access_control.readable_documents(requested_documents, documents)
    requested_versions = materialize(
        readable.join(get_current_version_ids(documents, "filename"), "document_id")
    )
    versions = semi_join(
        stored_files.versions.select(*VERSION_KEY, "display_name", "version_number"),
        requested_versions,
        "version_id",
    )
    existing_files = stored_files.of(versions, "content").filter(F.isnotnull("content"))
    files = with_columns_computed_once(
        existing_files,
        size_bytes=F.length("content").cast("bigint"),
        sha256=F.sha2("content", 256),
    )
    return files.join(requested_versions, VERSION_KEY).select(
        "request_id",
        "document_id",
        F.col("filename").alias("entry_name"),
        download_name(
            F.col("filename"), F.col("display_name"), F.col("version_number")
        ).alias("download_name"),
        "size_bytes",
        "sha256",
        "content",
    )


def range_partition_by_request(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Range-partition files by request_id, so that fetching one request reads a single partition.

    Range boundaries are sampled from the requests, because sampling the files would read every file a second time.
    """
    num_partitions = get_task_count(files.sparkSession)
    partitioned_requests = requests.select("request_id").repartitionByRange(
        num_partitions, "request_id"
    )
    with_partition_id = files.join(
        materialize(partitioned_requests.withColumn("part", F.spark_partition_id())),
        "request_id",
    )
    return (
        with_partition_id.repartitionById(num_partitions, "part")
        .sortWithinPartitions("request_id")
        .drop("part")
    )
