"""Test that Unicode-obfuscated insults are normalized to plain words. All sentences are synthetic test data."""

import pyarrow as pa
import pytest

from clausegrid.llm.toxicity.classifier import score_toxicity
from clausegrid.llm.toxicity.model import ToxicityModel
from clausegrid.llm.toxicity.sentences import split_sentences
from tests.llm.support import make_df, collect_records

OBFUSCATED_INSULTS = [
    "you ｉｄｉｏｔ",
    "you 𝐈𝐝𝐢𝐨𝐭",
    "you ⓘⓓⓘⓞⓣ",
    "you\u00a0idiot",
    "you\u3000i\u2009d\u2009i\u2009o\u2009t",
    "you " + "".join(f"{letter}\u0336" for letter in "idiot"),
    "you id\u200bi\ufe0fot",
]


def test_obfuscated_insults_score_same_as_plain_text(spark):
    model = ToxicityModel(landmarks=["idiot"], weights=[2.0])
    scored_df = score_toxicity(
        make_df(spark, enumerate(["you ｐｉｌｏｔ", "you idiot", *OBFUSCATED_INSULTS])),
        model,
    )
    clean, plain, *obfuscated = collect_records(
        scored_df.orderBy("doc_id").select("score", "predicted", "worst_sentence")
    )
    assert (clean["predicted"], plain["predicted"]) == (0, 1)
    assert obfuscated == [plain] * len(OBFUSCATED_INSULTS)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Imbe\u0301cile！ imbécile", [["imbécile"], ["imbécile"]]),
        ("año ano", [["año", "ano"]]),
        ("नमस्ते दुनिया", [["नमस्ते", "दुनिया"]]),
        ("\u0336 \u00a0", []),
    ],
)
def test_preserves_diacritics_within_words(text, expected):
    sentences, _ = split_sentences(pa.array([text]))
    assert sentences.to_lists().to_pylist() == expected
