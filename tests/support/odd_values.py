"""Random edge-case values for tests. All data is synthetic."""

import json
import random

from tests.support.word import paragraph, revision, run, build_docx

# Number of users, projects, folders, documents, versions, edits, workflows, reviews, chats and messages, by ID prefix.
ID_POOL_SIZES = {
    "u": 5,
    "p": 3,
    "f": 24,
    "d": 24,
    "v": 48,
    "e": 80,
    "w": 8,
    "r": 8,
    "c": 24,
    "m": 160,
}

WORDS = "pay 10 days the a aa aaa İzmir ß café 🙂 𝐀 it’s “term” – a.c (x) & < [b] $5,000.50 …".split()
WORDS += [
    "laws of Utopia",
    "does not renew",
    "liability is unlimited",
    "Written  Notice",
    "force majeure",
]
SEPARATORS = (" ", " ", " ", "  ", " ", "\u200b", "  ", ", ", "")
EMAILS = (
    "a@x.example",
    "A@X.example",
    " b@x.example",
    "b@x.example",
    "é@x.example",
    "É@x.example",
    "no at",
    "",
    None,
)
FILENAMES = "a.docx A.DOCX night.pdf nights.pdf knights.pdf aaaa aaa .doc x. ! ? v1.2 É.pdf".split()
FILENAMES += [
    "",
    "a (1).docx",
    "a/b\t.c d",
    " report.verylong ",
    "n" * 210 + ".doc",
    "a.docx\n",
]
COLUMN_NAMES = (
    "Parties",
    "TERM",
    "terms",
    "Fee|cap",
    "non-disclosure",
    "éfee",
    "x_fee",
    "force  majeure",
    "",
    None,
)
OVERSIZED_NUMBER = "9" * 30
ANSWERS = {
    "text": (
        "plain  \ttext §3§",
        "[[]] [[a]b]] [[[c]]",
        '"q", line\r\nbreak',
        "x" * 450,
        " ",
    ),
    "bulleted_list": ("* a\n\n*  b ", "* a\n * b", "*", "* a\r\n* b"),
    "number": (
        "12",
        "-1,200.5",
        "1,20",
        "0.1234567",
        f"{OVERSIZED_NUMBER}.999999",
        f"{OVERSIZED_NUMBER}9",
        "١٢",
    ),
    "percentage": ("42%", "42 %", "-0.5%", "42"),
    "monetary_amount": (
        "$5",
        "$5.00",
        "€-1,000",
        f"${OVERSIZED_NUMBER}.999998",
        f"${OVERSIZED_NUMBER}.999999",
        "$1.2m",
        "-$5",
    ),
    "currency": ("[[usd]], [[EUR]]", "[[USD]][[EUR]]", "[[USDX]]", "[[USD]],"),
    "yes_no": ("[[Yes]]", "[[NO]]", "Yes", "[[Yes]] mostly"),
    "date": (
        "1 January 2024",
        "29 feb 2023",
        "01 JAN 2024—5 May 1500",
        "1 Sept 2024",
        "1 May 2024 — 31 Jun 2024",
    ),
    "tag": ("[[low]]", "[[HIGH]]", "[[ low]]", "[[low]] [[high]]"),
}
FORMATS = tuple(ANSWERS)
TOOLS = ("doc_read", "doc_find", "doc_edited", "doc_created", "doc_replicated")
WRONG_TYPE_VALUES = (None, 7, "7", 2.5, True, [], {}, "")


class RandomValueGenerator(random.Random):
    """Seeded value generator. IDs come from small pools, so they often collide, skew to the first ID and may not exist."""

    def __init__(self, seed):
        super().__init__(seed)
        self.texts = {}

    def one(self, *options):
        return self.choice(options)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.85 else self.choice(alternatives or (None,))

    def some(self, factory, max_size=4):
        return [factory() for _ in range(self.randint(0, max_size))]

    def holey(self, factory, max_size=4):
        """Generate a nullable list with nullable elements."""
        return self.mostly(self.some(lambda: self.mostly(factory()), max_size))

    def entries(self, factory, max_size=4):
        """Generate a JSON array whose elements may have the wrong type."""
        return self.some(lambda: self.mostly(factory(), *WRONG_TYPE_VALUES), max_size)

    def fields(self, **values):
        """Generate a JSON object whose fields may be missing or have the wrong type."""
        sampled = {
            name: value for name, value in values.items() if self.random() < 0.95
        }
        return {
            name: value if self.random() < 0.93 else self.choice(WRONG_TYPE_VALUES)
            for name, value in sampled.items()
        }

    def dumped(self, value):
        """Serialize a value to JSON, occasionally corrupting the output."""
        text = json.dumps(value, ensure_ascii=self.one(True, False))
        corrupt_variants = (
            text[:-1],
            f"{text},",
            f"{text}]",
            f"{text} {text}",
            text.replace('"', "'"),
            "null",
            "[]",
        )
        return (
            self.mostly(text, f" {text}\t")
            if self.random() < 0.9
            else self.choice(corrupt_variants)
        )

    def ref(self, id_prefix):
        return f"{id_prefix}{self.mostly(self.randrange(ID_POOL_SIZES[id_prefix]), 0, 0, ID_POOL_SIZES[id_prefix])}"

    def user(self):
        return self.one("u0", self.ref("u"))

    def name(self):
        return self.mostly(self.choice(FILENAMES), "  ", "plain")

    def emails(self):
        return self.some(lambda: self.choice(EMAILS), 6)

    def prose(self, max_words=8):
        return "".join(
            self.some(lambda: self.choice(WORDS) + self.choice(SEPARATORS), max_words)
        )

    def excerpt(self, document_id, max_chars=60):
        text = self.texts.get(document_id) or "nothing"
        start = self.randrange(len(text))
        return text[start : start + self.randint(1, max_chars)]

    def column(self):
        index = self.randrange(len(FORMATS))
        return {
            "index": self.mostly(index),
            "name": self.choice(COLUMN_NAMES),
            "prompt": self.mostly("Find it."),
            "format": self.mostly(FORMATS[index], None, "unknown"),
            "tags": self.mostly([None, "Low", "High", "low"]),
        }

    def inline_citation(self, document_id):
        quote = self.mostly(
            self.excerpt(document_id),
            f"{self.excerpt(document_id)}...{self.prose()}",
            "…",
            "",
        )
        page = f"{self.one('page', 'PAGE')}:{self.mostly(self.one(1, 1, 2), 0, ' 1', OVERSIZED_NUMBER)}"
        return f" [[{page}||{self.one('quote:', 'Quote: ', '')}{quote}{self.mostly(']]', '')}"

    def answer(self, document_id, index):
        def make_citations(max_count):
            return "".join(
                self.some(lambda: self.inline_citation(document_id), max_count)
            )

        summary = {
            self.mostly("summary", "value"): self.choice(ANSWERS[FORMATS[index]])
            + make_citations(1)
        }
        flag = self.one("red", "red", "green", "yellow", "grey", "RED")
        return self.fields(
            **summary, flag=flag, reasoning=make_citations(2), column_index=index
        )

    def annotation(self):
        """Generate an object that combines the fields of all citation and annotation types."""
        n = self.randrange(ID_POOL_SIZES["d"])
        multi_page_quote = "[[PAGE_BREAK]]".join(
            self.some(lambda: self.excerpt(f"d{n}", 9), 3)
        )
        return self.fields(
            **self.mostly(
                {"ref": self.randrange(4)}, {"marker": "[3]"}, {"marker": "[3] "}
            ),
            **{
                self.mostly("quote", "text"): self.one(
                    self.excerpt(f"d{n}"), multi_page_quote
                )
            },
            type=self.mostly("citation_data", "edit_data"),
            doc_id=f"doc-{self.randrange(6)}",
            document_id=f"d{n}",
            version_id=self.one(f"v{2 * n + 1}", None, self.ref("v")),
            page=self.one(1, 2, "1-2", "1 - 2", "3rd", "iv", -1),
            edit_id=self.ref("e"),
            status="pending",
            version_number=3,
            col_index=self.randint(-1, 6),
            row_index=self.randint(-1, 30),
        )

    def word_content(self):
        def make_text_run(tag="t"):
            return run(
                self.prose(3) + self.mostly("", "\t", "\tx", "\n"),
                self.one("", "", "b", "i", "bi"),
                tag,
            )

        def make_revision(revision_type):
            runs = self.some(
                lambda: make_text_run("t" if revision_type == "ins" else "delText"), 2
            )
            nested = (
                make_revision("del")
                if revision_type == "ins" and self.random() < 0.3
                else ""
            )
            return revision(
                revision_type,
                self.mostly(self.randrange(8), None, "x", ""),
                *runs,
                nested,
            )

        def make_paragraph_child():
            link = f"<w:hyperlink>{make_text_run()}</w:hyperlink>"
            return self.one(
                *[make_text_run()] * 4,
                make_revision("ins"),
                make_revision("del"),
                link,
                '<w:bookmarkStart w:id="99"/>',
            )

        def make_block():
            paragraph_mark = self.mostly(
                "",
                f"<w:pPr><w:rPr>{revision('ins', self.randrange(8))}</w:rPr></w:pPr>",
            )
            xml = paragraph(paragraph_mark, *self.some(make_paragraph_child, 8))
            nested = f"<w:tbl><w:tr><w:tc><w:sdt><w:sdtContent>{xml}</w:sdtContent></w:sdt></w:tc></w:tr></w:tbl>"
            return self.mostly(xml, nested, f"<w:customXml>{xml}</w:customXml>")

        content = build_docx(
            *self.some(make_block, 5),
            main_part=self.mostly("word/document.xml", "word\\document.xml"),
        )
        blank_docx = build_docx(paragraph(*self.some(lambda: make_revision("del"), 1)))
        return self.mostly(content, content[:-9], None, blank_docx, blank_docx)
