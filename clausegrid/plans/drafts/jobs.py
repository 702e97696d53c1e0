"""Jobs that generate Word documents."""

from pyspark.sql import DataFrame, SparkSession

from clausegrid.operators.drafts.files import build_draft_documents, validate_drafts
from clausegrid.operators.drafts.sections import parse_draft_requests
from clausegrid.sources.job import Job
from clausegrid.sources.schemas import DOCUMENTS, VERSIONS
from clausegrid.sources.scratch import materialize


def generate_drafts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a Word file with numbered clauses from each request's title and sections, and add it to the catalog."""
    job = Job(spark, "generate_drafts", input_dir, output_dir)
    drafts = materialize(validate_drafts(parse_draft_requests(job.new_requests)))
    new_docs = materialize(build_draft_documents(drafts.filter("outcome = 'created'")))
    job.commit(
        insert={DOCUMENTS: new_docs, VERSIONS: new_docs}, files=new_docs, handled=drafts
    )
    report_cols = (
        "filename",
        "title_text",
        "landscape",
        "page_breaks",
        "table_count",
        "body_lines",
    )
    return drafts.select("request_id", "outcome").join(
        new_docs.select("request_id", *report_cols), "request_id", "left"
    )
