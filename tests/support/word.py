"""Helpers for building minimal DOCX files from WordprocessingML."""

import io
import zipfile
from xml.sax.saxutils import escape

NAMESPACES = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'


def run(text, style="", tag="t"):
    """Build a text run, converting tabs to tab elements. `style` may contain "b" (bold) and "i" (italic)."""
    properties = (
        "<w:rPr>" + "".join(f"<w:{flag}/>" for flag in style) + "</w:rPr>"
        if style
        else ""
    )
    parts = (
        f'<w:{tag} xml:space="preserve">{escape(part)}</w:{tag}>'
        for part in text.split("\t")
    )
    return f"<w:r>{properties}{'<w:tab/>'.join(parts)}</w:r>"


def revision(revision_type, w_id, *children):
    attributes = "" if w_id is None else f' w:id="{w_id}" w:author="Tester"'
    return f"<w:{revision_type}{attributes}>{''.join(children)}</w:{revision_type}>"


def paragraph(*children):
    return f"<w:p>{''.join(children)}</w:p>"


def build_docx(*blocks, main_part="word/document.xml", namespaces=NAMESPACES):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("word/header1.xml", "<header>kept as it is</header>")
        archive.writestr(
            main_part,
            f"<w:document {namespaces}><w:body>{''.join(blocks)}</w:body></w:document>",
        )
    return buffer.getvalue()


def build_plain_docx(*texts):
    return build_docx(*(paragraph(run(text)) for text in texts))
