"""Tests for the Word files written by redlining, edit resolution and drafting."""

import io
import random
import zipfile
from xml.etree.ElementTree import fromstring

from hypothesis import given, settings
from hypothesis import strategies as st

from clausegrid.plans.documents.queries import docx_text
from clausegrid.plans.redlines.jobs import redline_documents, resolve_edits
from clausegrid.sources.schemas import DOCUMENTS, EDITS, VERSIONS
from clausegrid.sources.tables import Tables
from clausegrid.sources.word.package import WordFile
from tests.brute_force import values
from tests.brute_force.values import W
from tests.support.compare import rows_of
from tests.support.word import NAMESPACES, paragraph, build_plain_docx, run, build_docx


def letters(number):
    return chr(ord("a") + (number - 1) % 26) * ((number + 25) // 26)


def roman(number):
    numeral = "i" * number
    for pair in "iiiii:v vv:x xxxxx:l ll:c viiii:ix iiii:iv lxxxx:xc xxxx:xl".split():
        numeral = numeral.replace(*pair.split(":"))
    return numeral


NUMBER_FORMATS = {
    "decimal": str,
    "lowerLetter": letters,
    "lowerRoman": roman,
    "upperLetter": lambda n: letters(n).upper(),
}


def read_docx_parts(content):
    archive = zipfile.ZipFile(io.BytesIO(content))
    return {name.replace("\\", "/"): archive.read(name) for name in archive.namelist()}


def characters_with_markup(element):
    return [
        (kind, child.get(f"{W}id"), *values.style(text_run), character)
        for child, kind, text_run in values.runs(element)
        for character in values.extract_text(text_run)
    ]


def render_paragraphs(content):
    """Yield each paragraph's text, prefixing list items with their labels according to Word's numbering rules."""
    numbering = fromstring(read_docx_parts(content)["word/numbering.xml"])
    root = values.parse_docx_root(content)
    formats, patterns = (
        [node.get(f"{W}val") for node in numbering.iter(f"{W}{name}")]
        for name in ("numFmt", "lvlText")
    )
    restart_levels = {
        num.get(f"{W}numId"): int(num.find(f"{W}lvlOverride").get(f"{W}ilvl"))
        for num in numbering.iter(f"{W}num")
    }
    counters = [0] * len(formats)
    for element, text in zip(values.paragraphs(root), values.paragraph_texts(root)):
        if (numbering_props := element.find(f"{W}pPr/{W}numPr")) is not None:
            level, list_id = int(numbering_props[0].get(f"{W}val")), numbering_props[
                1
            ].get(f"{W}val")
            if list_id in restart_levels:
                counters[restart_levels.pop(list_id)] = 0
            counters = [
                max(n, 1) if i < level else n + 1 if i == level else 0
                for i, n in enumerate(counters)
            ]
            label = patterns[level]
            for i, number in enumerate(counters):
                label = label.replace(f"%{i + 1}", NUMBER_FORMATS[formats[i]](number))
            text = f"{label} {text}"
        yield text


def test_edits_are_proposed_and_resolved_in_the_same_output_location(
    spark, data, output
):
    link = f"<w:hyperlink>{run('link')}</w:hyperlink>"
    namespaces = f'{NAMESPACES} xmlns:unused="urn:example"'
    data.document(
        "d",
        build_docx(
            paragraph(run("\tabcd", "b"), link, run("efgh\t")), namespaces=namespaces
        ),
    )
    edits = [
        {"find": find, "replace": new}
        for find, new in (("abc", "X"), ("cde", "Y"), ("efg", "Z\x00"))
    ]
    data.request("edit_document", "d", {"edits": edits})
    assert rows_of(redline_documents(spark, data.write(), output), "new_text") == [
        ("XdZ\ufffdh",)
    ]

    (*first_w_ids, first_edit_id), (*last_w_ids, last_edit_id) = rows_of(
        Tables(spark, output).edits, "del_w_id", "ins_w_id", "edit_id"
    )
    assert (first_w_ids, last_w_ids) == (["1", "2"], ["5", "6"])
    data.request("accept_edit", first_edit_id)
    data.request("reject_edit", last_edit_id)
    assert rows_of(
        resolve_edits(spark, data.write(), output), "new_text", "revisions_left"
    ) == [("Xdefgh", 0)]

    ((content,),) = rows_of(
        Tables(spark, output).read(VERSIONS).filter("version_number = 2"), "content"
    )
    xml = read_docx_parts(content)["word/document.xml"].decode()
    assert (
        xml.count("<w:tab") == 2 and link in xml and 'xmlns:unused="urn:example"' in xml
    )


def test_corrupt_files_do_not_fail_the_job(spark, data):
    # Deliberately corrupt random bytes in each copy of the file.
    rng = random.Random(4)
    content = build_plain_docx("Some text")
    for _ in range(3000):
        corrupted = bytearray(content)
        for offset in rng.sample(range(len(content)), rng.randint(1, 3)):
            corrupted[offset] = rng.choice([0, 8, 12, 14, 255, rng.randrange(256)])
        data.add(VERSIONS, document_id="d", content=bytes(corrupted))
    assert set(rows_of(docx_text(spark, data.write()), "readable", "text")) == {
        (True, "Some text"),
        (False, None),
    }


def test_oversized_media_part_does_not_affect_text_extraction():
    buffer = io.BytesIO(build_plain_docx("Some text"))
    with zipfile.ZipFile(buffer, "a") as archive:
        archive.writestr("word/media/film.bin", b"")
        # Fake the entry size so the ZIP central directory reports 3 GiB.
        archive.getinfo("word/media/film.bin").file_size = 3 << 30
    assert WordFile(buffer.getvalue()).paragraph_texts() == ["Some text"]


@settings(max_examples=50, deadline=None, database=None)
@given(st.lists(st.text(st.characters(categories=["L", "N", "P", "S", "Z"]))))
def test_serialization_preserves_text_and_is_idempotent(texts):
    serialized = WordFile(build_plain_docx(*texts)).to_bytes()
    assert WordFile(serialized).paragraph_texts() == texts
    assert WordFile(serialized).to_bytes() == serialized
