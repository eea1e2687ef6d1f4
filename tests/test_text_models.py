"""Models per quarter and per kind of toxicity against models fitted alone."""

from __future__ import annotations

from datetime import datetime

import pytest

from tocsin.operators import features
from tocsin.operators.logreg import Problem, fit_text_logreg, prepare_targets
from tocsin.sources.tables import COMMENTS_SCHEMA, INCOMING_SCHEMA

#: Made-up comments: a month, a text and whether it counts as toxic and as a threat.
ROWS = [
    (month, f"{word} {filler}", int(word == "nasty"), int(word == "nasty" and filler == "run"))
    for month in (2, 5, 8, 11)
    for word in ("nasty", "lovely", "plain")
    for filler in ("run", "tree", "water", f"only{month}")
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    comments = [
        (i, 1, text, toxic, 0, 0, threat, None, -1, datetime(2024, month, 3), datetime(2024, month, 4)) for i, (month, text, toxic, threat) in enumerate(ROWS)
    ]
    comments.append((900, 1, "nasty without a time", 0, 0, 0, 0, 0, 0, None, datetime(2024, 1, 1)))
    spark.createDataFrame(comments, COMMENTS_SCHEMA).write.parquet(f"{path}/comments.parquet")
    incoming = [(1000 + i, 1, text, datetime(2025, 1, 1), datetime(2025, 1, 2)) for i, text in enumerate(["nasty run", "lovely tree", None])]
    spark.createDataFrame(incoming, INCOMING_SCHEMA).write.parquet(f"{path}/incoming_comments.parquet")
    return path


@pytest.mark.parametrize("at_once", [2, 8])
def test_vocabularies_of_all_pasts_from_one_count(spark, monkeypatch, at_once):
    """Each equals the vocabulary of the earlier texts alone, also when cut inside ties."""
    monkeypatch.setattr(features, "PERIODS_AT_ONCE", at_once)
    docs = spark.createDataFrame([(month, text) for month, text, _, _ in ROWS] + [(2, None)], "month int, text string")
    starts = [5, 8, 11]
    found = features.past_vocabularies(docs, "month", starts, 9)
    assert len(found) == len(starts)
    for start, ranked in zip(starts, found):
        alone = features.vocabulary(features.ngram_counts(docs.filter(docs.month < start), "month"), 9)
        assert sorted(ranked.collect()) == sorted(alone.collect())


def test_types_share_one_vector_per_comment(spark):
    """Each comment is stored once, however many labels are learnt from it."""
    rows = [(i, row[1], row[2], row[3], 1 - row[2]) for i, row in enumerate(ROWS)]
    docs = spark.createDataFrame(rows, "comment_id long, text string, toxic int, threat int, harmless int").persist()
    prepared = prepare_targets(docs, ["toxic", "threat", "harmless"])
    try:
        assert prepared.design.n_rows == len(rows)
        toxic, threat, harmless = prepared.fit_many([Problem(part) for part in range(3)])
    finally:
        prepared.release()
        docs.unpersist()
    assert toxic.last_fit.coef == pytest.approx(-harmless.last_fit.coef, abs=1e-4)
    alone = fit_text_logreg(docs.select("comment_id", "text", docs.threat.alias("label")))
    assert threat.last_fit.coef == pytest.approx(alone.last_fit.coef, abs=1e-4)
