"""Opening and saving Word files inside tasks."""

import io
import logging
import lzma
import shutil
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from xml.etree.ElementTree import Element, TreeBuilder, tostring
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from clausegrid.functions.text import ColumnOrName

MAIN_PART = "word/document.xml"
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
# Characters that XML cannot hold, as a regular expression, and what is written in their place.
INVALID_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"
REPLACEMENT_CHAR = "\ufffd"
PARAGRAPH_CONTAINERS = ("w:tbl", "w:tr", "w:tc", "w:sdt", "w:sdtContent")
REVISION_TAGS = ("w:ins", "w:del")

_FILES_PER_CHUNK = 256
# What a cut, encrypted or otherwise damaged archive can raise.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    expat.ExpatError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class WordFile:
    """A package with its main document parsed. Tags keep their written prefixes, so saving loses no namespace."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._main_part = (
            MAIN_PART
            if MAIN_PART in self._archive.namelist()
            else MAIN_PART.replace("/", "\\")
        )
        self.root = parse_xml(self._archive.read(self._main_part))
        self.body = self.root.find("w:body")
        if self.body is None:
            raise ValueError("The main document has no body.")

    def paragraphs(self) -> Iterator[Element]:
        """The body's paragraphs in file order, including those in tables and content controls."""
        waiting = self.body[::-1]
        while waiting:
            element = waiting.pop()
            if element.tag == "w:p":
                yield element
            elif element.tag in PARAGRAPH_CONTAINERS:
                waiting += element[::-1]

    def paragraph_texts(self) -> list[str]:
        """The accepted view of each paragraph: insertions shown, deletions hidden."""
        return [
            "".join(
                [
                    shown_text(run)
                    for _, holder, run in iter_runs(paragraph)
                    if holder.tag != "w:del"
                ]
            )
            for paragraph in self.paragraphs()
        ]

    def revisions(self) -> list[Element]:
        return [element for element in self.root.iter() if element.tag in REVISION_TAGS]

    def to_bytes(self) -> bytes:
        """The package with the main document as it is now. Other parts stream through, however large they are."""
        xml = XML_DECLARATION + tostring(self.root, encoding="unicode").replace(
            "\r", "&#13;"
        )
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for part in self._archive.infolist():
                entry = zipfile.ZipInfo(part.filename)
                entry.compress_type, entry.file_size = (
                    zipfile.ZIP_DEFLATED,
                    part.file_size,
                )
                if part.filename == self._main_part:
                    archive.writestr(entry, xml)
                else:
                    with self._archive.open(part) as source, archive.open(
                        entry, "w"
                    ) as target:
                        shutil.copyfileobj(source, target)
        return buffer.getvalue()


def parse_xml(xml: bytes) -> Element:
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(xml, True)
    return builder.close()


def zip_parts(parts: Iterable[tuple[str, str | bytes]]) -> bytes:
    """A ZIP archive without timestamps, so that equal parts always give equal bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in parts:
            archive.writestr(zipfile.ZipInfo(name), data, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def iter_runs(paragraph: Element) -> Iterator[tuple[int, Element, Element]]:
    """A paragraph's runs, each with the child that holds it (itself or a revision) and that child's position."""
    for position, child in enumerate(paragraph):
        if child.tag == "w:r":
            yield position, child, child
        elif child.tag in REVISION_TAGS:
            for run in child.findall("w:r"):
                yield position, child, run


def shown_text(run: Element) -> str:
    return "".join([node.text or "" for node in run.findall("w:t")])


def word_file_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Turn `function(word_file, *arguments)` into a column function of (content, *argument columns).

    Files cross into Python in Arrow batches. The result is null for content that is no readable Word file.
    """

    def decorate(function: Callable) -> Callable[..., Column]:
        def apply(content: bytes | None, *arguments: object) -> object:
            if content is None:
                return None
            word = None
            try:
                word = WordFile(content)
                return function(word, *arguments)
            except _CORRUPT_FILE_ERRORS:
                if word is not None:
                    logging.getLogger(__name__).exception(
                        "%s failed on a file that could be opened", function.__name__
                    )
                return None

        @wraps(function)
        def column_function(*columns: ColumnOrName) -> Column:
            spark_type = DataType.fromDDL(return_type)
            arrow_type = to_arrow_type(spark_type)

            def apply_to_batch(*batch: pa.Array) -> pa.Array:
                results = [pa.array([], arrow_type)]
                for start in range(0, len(batch[0]), _FILES_PER_CHUNK):
                    chunk = (
                        values.slice(start, _FILES_PER_CHUNK).to_pylist()
                        for values in batch
                    )
                    results.append(pa.array(list(map(apply, *chunk)), arrow_type))
                return pa.concat_arrays(results)

            apply_to_batch.__name__ = function.__name__
            return F.arrow_udf(apply_to_batch, spark_type)(*columns)

        return column_function

    return decorate
