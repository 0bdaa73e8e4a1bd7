from __future__ import annotations

from keyflow.llm.grams import collect_shares
from keyflow.llm.samples import even_share, text_sample

#: Rows with made-up texts.
ROWS = "doc_id long, text string, lang string"


def test_rows_without_an_id_are_sampled_like_others(spark):
    own = [(None, f"text {i}", "en") for i in range(3000)] + [(i, f"text {i}", "en") for i in range(3000)]
    sample = text_sample(spark.createDataFrame(own, ROWS), 600).collect()
    assert 480 < len(sample) < 720 and 200 < sum(r["doc_id"] is None for r in sample) < 400


def test_copies_without_an_id_leave_room_for_others(spark):
    own = [(None, "copy", "en")] * 5000 + [(i, f"text {i}", "en") for i in range(1000)]
    sample = text_sample(spark.createDataFrame(own, ROWS), 500).collect()
    assert 400 < len(sample) < 600 and sum(r["text"] == "copy" for r in sample) <= 1


def test_rare_groups_are_not_missed(spark):
    own = [(i, f"text {i}", "en" if i % 2000 else "is") for i in range(10_000)] + [(i, f"text {i}", "de") for i in range(10_000, 12_000)]
    sample = [r["lang"] for r in text_sample(spark.createDataFrame(own, ROWS), 405, "lang").collect()]
    assert sample.count("is") == 5 and 140 < sample.count("en") < 260 and 140 < sample.count("de") < 260
    assert even_share([5, 9995, 2000], 405) == 200 and even_share([5, 7], 12) == 7 and even_share([], 5) == 0


def test_small_tables_are_used_whole(spark):
    own = spark.createDataFrame([(None, "copy", "en")] * 20, ROWS)
    assert text_sample(own, 20).count() == 20 and text_sample(own.limit(0), 20).count() == 0


def test_what_reaches_the_driver_is_limited(spark):
    own = spark.createDataFrame([(None, f"text {i}", "en") for i in range(100)], ROWS)
    x, lang = collect_shares(own, "lang", 40)
    assert len(x) == len(lang) == 50
