"""Build new Word files: Spark expressions generate the XML, and a UDF zips and validates the package."""

import io
import re
import zipfile

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clausegrid.functions.text import ColumnOrName, joined, empty_if_null, replace_each
from clausegrid.sources.word.package import (
    MAIN_PART,
    INVALID_XML_CHARS,
    REPLACEMENT_CHAR,
    XML_DECLARATION,
    parse_xml,
    zip_parts,
)

CONTENT_TYPES_PART = "[Content_Types].xml"
RELATIONSHIPS_PART = "word/_rels/document.xml.rels"
NUMBERING_PART = "word/numbering.xml"
REQUIRED_PARTS = (CONTENT_TYPES_PART, MAIN_PART, RELATIONSHIPS_PART, NUMBERING_PART)

PAGE_BREAK_XML = '<w:p><w:r><w:br w:type="page"/></w:r></w:p>'

# Lengths are in twips (1/20 of a point): an A4 page and a half-inch indent per clause level.
_PORTRAIT = '<w:pgSz w:w="11906" w:h="16838"/>'
_LANDSCAPE = '<w:pgSz w:w="16838" w:h="11906" w:orient="landscape"/>'
_INDENT = 720
# Word's number format and label pattern for each clause level.
_CLAUSE_FORMATS = (
    ("decimal", "%1."),
    ("decimal", "%1.%2"),
    ("lowerLetter", "(%3)"),
    ("lowerRoman", "(%4)"),
    ("upperLetter", "(%5)"),
)
_LIST_ITEM = re.compile(r'<w:ilvl w:val="(\d)"/><w:numId w:val="(\d+)"/>')

_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;"))
_OPEN_XML = "http://schemas.openxmlformats.org"
_WORD_NAMESPACE = f'xmlns:w="{_OPEN_XML}/wordprocessingml/2006/main"'
_WORD_TYPE = "application/vnd.openxmlformats-officedocument.wordprocessingml"
_BORDERS = "".join(
    f'<w:{side} w:val="single" w:sz="4"/>'
    for side in ("top", "left", "bottom", "right", "insideH", "insideV")
)


def _relationships_xml(**targets: str) -> str:
    relationships = (
        f'<Relationship Id="rId{n}" Type="{_OPEN_XML}/officeDocument/2006/relationships/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets.items(), 1)
    )
    return f'<Relationships xmlns="{_OPEN_XML}/package/2006/relationships">{"".join(relationships)}</Relationships>'


def _bold_style_xml(style_id: str, name: str, properties: str = "") -> str:
    return (
        f'<w:style w:type="paragraph" w:styleId="{style_id}"><w:name w:val="{name}"/><w:basedOn w:val="Normal"/>'
        f"<w:pPr><w:keepNext/>{properties}</w:pPr><w:rPr><w:b/></w:rPr></w:style>"
    )


_FIXED_PARTS = {
    CONTENT_TYPES_PART: (
        f'<Types xmlns="{_OPEN_XML}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/{MAIN_PART}" ContentType="{_WORD_TYPE}.document.main+xml"/>'
        f'<Override PartName="/{NUMBERING_PART}" ContentType="{_WORD_TYPE}.numbering+xml"/>'
        f'<Override PartName="/word/styles.xml" ContentType="{_WORD_TYPE}.styles+xml"/></Types>'
    ),
    "_rels/.rels": _relationships_xml(officeDocument=MAIN_PART),
    RELATIONSHIPS_PART: _relationships_xml(
        styles="styles.xml", numbering="numbering.xml"
    ),
    "word/styles.xml": (
        f'<w:styles {_WORD_NAMESPACE}><w:style w:type="paragraph" w:default="1" w:styleId="Normal">'
        '<w:name w:val="Normal"/><w:pPr><w:spacing w:after="120"/></w:pPr>'
        '<w:rPr><w:rFonts w:ascii="Times New Roman" w:hAnsi="Times New Roman"/><w:sz w:val="22"/></w:rPr></w:style>'
        + _bold_style_xml("Title", "Title", '<w:jc w:val="center"/>')
        + _bold_style_xml("TableHeader", "Table Header")
        + "".join(
            _bold_style_xml(
                f"Heading{n + 1}", f"heading {n + 1}", f'<w:outlineLvl w:val="{n}"/>'
            )
            for n in range(4)
        )
        + "</w:styles>"
    ),
}


def paragraph_xml(
    text: ColumnOrName, style: Column | str = "Normal", list_item: Column | str = ""
) -> Column:
    escaped = replace_each(
        F.regexp_replace(text, INVALID_XML_CHARS, REPLACEMENT_CHAR), _ENTITIES
    )
    properties = joined('<w:pPr><w:pStyle w:val="', style, '"/>', list_item, "</w:pPr>")
    return joined(
        "<w:p>",
        properties,
        '<w:r><w:t xml:space="preserve">',
        escaped,
        "</w:t></w:r></w:p>",
    )


def list_item_xml(level: Column, list_id: Column) -> Column:
    """Return the numbering properties for a clause paragraph, or an empty string if `level` is null.

    All lists in a file share their counters, but the first item of each list restarts the counter at its level.
    """
    return empty_if_null(
        joined(
            '<w:numPr><w:ilvl w:val="',
            level,
            '"/><w:numId w:val="',
            list_id,
            '"/></w:numPr>',
        )
    )


def table_xml(headers: ColumnOrName, rows: ColumnOrName) -> Column:
    """Build table XML from arrays of headers and rows of the same width, followed by an empty paragraph."""

    def row_xml(cells: ColumnOrName, style: str, properties: str = "") -> Column:
        cells_xml = F.transform(
            cells, lambda text: joined("<w:tc>", paragraph_xml(text, style), "</w:tc>")
        )
        return joined(f"<w:tr>{properties}", F.array_join(cells_xml, ""), "</w:tr>")

    return joined(
        f'<w:tbl><w:tblPr><w:tblW w:w="5000" w:type="pct"/><w:tblBorders>{_BORDERS}</w:tblBorders></w:tblPr>',
        "<w:tblGrid>",
        F.repeat(F.lit("<w:gridCol/>"), F.size(headers)),
        "</w:tblGrid>",
        row_xml(headers, "TableHeader", "<w:trPr><w:tblHeader/></w:trPr>"),
        F.array_join(F.transform(rows, lambda cells: row_xml(cells, "Normal")), ""),
        "</w:tbl><w:p/>",
    )


def build_word_file(body_xml: Column, landscape: Column) -> Column:
    """Return a binary column containing a Word file with the given body XML."""
    page_size_xml = F.when(landscape, _LANDSCAPE).otherwise(_PORTRAIT)
    document_xml = joined(
        f"<w:document {_WORD_NAMESPACE}><w:body>",
        body_xml,
        "<w:sectPr>",
        page_size_xml,
        "</w:sectPr></w:body></w:document>",
    )
    return F.arrow_udf(_build_packages, "binary")(document_xml)


def validate_package(content: bytes) -> bytes:
    """Return `content` if every required part is present and is well-formed XML; raise otherwise."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    for name in REQUIRED_PARTS:
        parse_xml(archive.read(name))
    return content


def _numbering_xml(document_xml: str) -> str:
    levels_xml = "".join(
        f'<w:lvl w:ilvl="{n}"><w:start w:val="1"/><w:numFmt w:val="{number_format}"/><w:lvlText w:val="{pattern}"/>'
        f'<w:pPr><w:ind w:left="{_INDENT * max(n, 1)}" w:hanging="{_INDENT}"/></w:pPr></w:lvl>'
        for n, (number_format, pattern) in enumerate(_CLAUSE_FORMATS)
    )
    first_level_by_list: dict[str, str] = {}
    for level, list_id in _LIST_ITEM.findall(document_xml):
        first_level_by_list.setdefault(list_id, level)
    lists_xml = "".join(
        f'<w:num w:numId="{list_id}"><w:abstractNumId w:val="0"/>'
        f'<w:lvlOverride w:ilvl="{level}"><w:startOverride w:val="1"/></w:lvlOverride></w:num>'
        for list_id, level in first_level_by_list.items()
    )
    abstract_num_xml = f'<w:abstractNum w:abstractNumId="0"><w:multiLevelType w:val="multilevel"/>{levels_xml}</w:abstractNum>'
    return f"<w:numbering {_WORD_NAMESPACE}>{abstract_num_xml}{lists_xml}</w:numbering>"


def _build_packages(documents: pa.Array) -> pa.Array:
    def build_package(document_xml: str) -> bytes:
        parts = {
            **_FIXED_PARTS,
            MAIN_PART: document_xml,
            NUMBERING_PART: _numbering_xml(document_xml),
        }
        return validate_package(
            zip_parts((name, XML_DECLARATION + xml) for name, xml in parts.items())
        )

    return pa.array(
        [build_package(document_xml) for document_xml in documents.to_pylist()],
        pa.binary(),
    )
