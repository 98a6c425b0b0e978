"""The corpus pipeline on odd rows, and its stages on columns whose names they also use."""

from __future__ import annotations
from crawlframe.llm.language import UNKNOWN, LanguageModel, fit_language_model


def test_number_signs_are_no_letters(odd_docs):
    model: LanguageModel = fit_language_model(odd_docs)
    assert {model.predict(t)[0] for t in ("½ ²", "Ⅷ ①", "12 _", "", None)} == {UNKNOWN}
    assert model.predict("the dog")[0] in ("en", "de")
