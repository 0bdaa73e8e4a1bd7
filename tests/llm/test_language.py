from __future__ import annotations

import random

from keyflow.llm.language import fit_languages, predict_languages

SYLLABLES = {"en": "the th ing ed wh ou sh", "de": "der sch ung ei ich zu ß", "fr": "eau les oi ç é que ou", "es": "ción los ñ ado que rr ó",
             "xx": "zz kk qq yy vv"}


def text(lang: str, seed: int) -> str:
    """Invented words from syllables typical of a language."""
    own = random.Random(f"{lang}{seed}")
    return " ".join("".join(own.choice((SYLLABLES[lang] + " a e n r s t").split()) for _ in range(own.randint(1, 4))) for _ in range(own.randint(8, 60)))


def test_held_out_texts_get_their_language(spark):
    rows = [(i, text(lang, i), lang) for i in range(250) for lang in [list(SYLLABLES)[i % 5]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 150"))
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"], "xx": ["xx"]}
    found = {r["doc_id"]: r for r in predict_languages(docs.where("doc_id >= 150"), model).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in rows[150:]) >= 97
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "en", "x"), (None, "12 !? \n", "en", "x"), (2, text("en", 1), "en", None), (2, text("en", 1), None, "x")],
                                 "doc_id long, text string, lang string, score string")
    found = predict_languages(docs, fit_languages(docs)).collect()
    assert [(r["lang_pred"], r["score"] > 0) for r in found] == [("und", False), ("und", False), ("en", True), ("en", True)]
    none = fit_languages(docs.limit(0))
    assert {r["lang_pred"] for r in predict_languages(docs, none).collect()} == {"und"}
