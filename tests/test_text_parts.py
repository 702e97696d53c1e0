"""Chunking long texts matches plain string slicing and runs in linear time. The texts are synthetic."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from clausegrid.operators.documents.texts import get_current_texts
from clausegrid.operators.models.parts import chunk_texts
from clausegrid.sources.tables import Tables
from tests.support.compare import assert_same_rows, rows_of
from tests.support.word import build_plain_docx


def expected_text_parts(document_id, text, size, overlap):
    starts = range(0, max(len(text) - overlap, 1), size - overlap)
    for part_no, start in enumerate(starts):
        heading = [None, *re.findall(r"## Page \d+\n\n", text[:start])][-1]
        yield document_id, part_no, len(starts), text[start : start + size], heading


@pytest.mark.parametrize(("size", "overlap"), [(40, 0), (40, 7), (5, 4)])
def test_chunks_match_slices_of_the_full_text(spark, data, size, overlap):
    def generate_page():
        return "".join(
            rng.choices("ab é🙂\n", k=rng.choice([0, 1, 3, 27, 29, 40, 41, 150]))
        )

    rng = random.Random(size + overlap)
    for n in range(60):
        data.document(f"pdf-{n}", pages=[generate_page() for _ in range(n % 13)])
        data.document(f"word-{n}", build_plain_docx(generate_page()))
    data.document("lost")
    tables = Tables(spark, data.write())
    texts_df = get_current_texts(tables.documents, tables.files)
    text_rows = rows_of(
        texts_df.dropna(subset="review_text"), "document_id", "review_text"
    )
    expected = [
        chunk for row in text_rows for chunk in expected_text_parts(*row, size, overlap)
    ]
    assert_same_rows(rows_of(chunk_texts(texts_df, size, overlap)), expected)


@pytest.mark.parametrize("page_chars", [4_000, 32_000_000])
def test_chunking_time_scales_subquadratically(spark, page_chars):
    def time_chunking(num_chars):
        page_expr = f"repeat('é🙂 ab cd', int(id) + {min(page_chars, num_chars) // 8})"
        pages_expr = (
            f"array_repeat({page_expr}, {max(num_chars // page_chars, 1)}) AS pages"
        )
        texts_df = spark.range(1).selectExpr(
            "id AS document_id", "'pdf' AS kind", pages_expr
        )
        chunks_df = chunk_texts(
            texts_df.withColumn("review_text", F.array_join("pages", "")),
            120_000,
            2_000,
        )
        start = time.perf_counter()
        assert chunks_df.agg(F.sum(F.length("text"))).first()[0] > num_chars
        return time.perf_counter() - start

    assert 24 * time_chunking(4_000_000) > time_chunking(32_000_000)
