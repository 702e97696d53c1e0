"""Publish the resource access table."""

from pyspark.sql import DataFrame, SparkSession

from clausegrid.operators.catalog.sharing import get_resource_readers
from clausegrid.operators.chats.messages import document_chats
from clausegrid.sources.job import Job
from clausegrid.sources.schemas import RESOURCE_ACCESS


def resource_access(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the table of users with read access to each document, chat and review, and how access is granted."""
    job = Job(spark, "resource_access", input_dir, output_dir)
    readers = get_resource_readers(
        job.documents, document_chats(job.messages), job.reviews, job.rights
    )
    return job.commit(replace={RESOURCE_ACCESS: readers}).read(RESOURCE_ACCESS)
