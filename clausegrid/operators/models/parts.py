"""Split long texts into request-sized chunks in linear time.

Spark locates a character by scanning from the start of the string, so taking successive substrings of one long string
is quadratic. Instead, each text is split once into pages and bounded-length pieces of pages. A running sum gives their
offsets, and an interval join assigns them to the chunks they overlap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausegrid.functions.lists import collect_in_order, build_struct
from clausegrid.functions.pages import PAGE_SEPARATOR, review_heading
from clausegrid.functions.text import trim_to_null


def chunk_texts(texts: DataFrame, chunk_size: int, overlap: int = 0) -> DataFrame:
    """Split each document's `review_text` into chunks of `chunk_size` characters that overlap by `overlap`.

    Returns (document_id, part_no, part_count, text, heading), where `heading` belongs to the page in which the chunk
    starts, if any. An empty text produces one empty chunk, and a null text produces none.
    """
    stride = chunk_size - overlap
    last_chunk_expr = f"greatest(text_length - {overlap + 1}, 0) DIV {stride} AS last"
    # Chunks start at a fixed stride, so the range of chunks overlapping a piece can be computed from its offsets.
    chunk_range = f"greatest(start - {overlap}, 0) DIV {stride}, least(greatest(end - 1, 0) DIV {stride}, last)"
    chunk_pieces = (
        compute_page_offsets(texts, chunk_size)
        .selectExpr("*", last_chunk_expr)
        .selectExpr("*", f"explode(sequence({chunk_range})) AS part")
        .selectExpr("*", f"part * {stride} - start AS skip")
    )
    clipped_piece = F.expr(
        f"substring(left(piece, skip + {chunk_size}), greatest(skip, 0) + 1)"
    )
    return chunk_pieces.groupBy(
        "document_id",
        F.expr("int(part) AS part_no"),
        F.expr("int(last + 1) AS part_count"),
    ).agg(
        F.array_join(collect_in_order(clipped_piece, "start"), "").alias("text"),
        F.expr("max(IF(skip >= 0, heading, NULL)) AS heading"),
    )


def compute_page_offsets(texts: DataFrame, max_length: int) -> DataFrame:
    """Split each text into consecutive pieces of at most `max_length` characters and compute their offsets.

    Returns (document_id, piece, start, end, heading, text_length), where `heading` is the last page heading that ends
    before the piece. A text within `max_length` is not split.
    """
    split_by_page = (F.col("kind") == "pdf") & (F.length("review_text") > max_length)
    segments = F.when(split_by_page, _split_page_segments()).otherwise(
        F.array(_segment_struct(F.col("review_text")))
    )
    readable_texts = texts.filter(F.isnotnull("kind"))
    exploded = readable_texts.select(
        "document_id", F.posexplode(segments).alias("stretch_no", "stretch")
    )
    text = F.col("stretch.text")
    split_text = F.when(
        F.length(text) > max_length,
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{max_length}}}+"), 0),
    )
    pieces = exploded.select(
        "*",
        F.posexplode(split_text.otherwise(F.array(text))).alias("piece_no", "piece"),
    )

    document_window = Window.partitionBy("document_id")
    running_window = document_window.orderBy("stretch_no", "piece_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end_offset = F.sum(F.length("piece")).over(running_window)
    return pieces.select(
        "document_id",
        "piece",
        (end_offset - F.length("piece")).alias("start"),
        end_offset.alias("end"),
        F.last("stretch.heading", ignorenulls=True)
        .over(running_window)
        .alias("heading"),
        F.sum(F.length("piece")).over(document_window).alias("text_length"),
    )


def _split_page_segments() -> Column:
    """Return the heading and body segments that make up a paginated review text."""

    def build_page_segments(page: Column, index: Column) -> Column:
        prefix = F.concat_ws("", F.when(index > 0, PAGE_SEPARATOR), page["heading"])
        return F.array(_segment_struct(prefix), page)

    page_structs = F.transform(
        "pages",
        lambda page, i: _segment_struct(trim_to_null(page), review_heading(i + 1)),
    )
    return F.flatten(
        F.transform(
            F.filter(page_structs, lambda page: page["text"].isNotNull()),
            build_page_segments,
        )
    )


def _segment_struct(text: Column, heading: Column | None = None) -> Column:
    return build_struct(text=text, heading=F.lit(heading).cast("string"))
