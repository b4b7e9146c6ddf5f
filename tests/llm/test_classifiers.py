"""Language, toxicity and quality models: accuracy on held-out documents, and odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from rulewatch.llm import language_id, queries, quality_model, toxicity

ODD = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "123 !!", "x"), (5, "é", "x"), (5, "é", "x"), (None, "the", None),
       (6, "word " * 200_000, "x")]
SCHEMA = "doc_id long, text string, score string"


def held_out_share(scored, truth, predicted, actual):
    rows = scored.where("held_out").join(truth, "doc_id").where(F.col(actual).isNotNull())
    return rows.agg(F.avg((F.col(predicted) == F.col(actual)).cast("double"))).first()[0]


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    assert held_out_share(queries.document_languages(spark, folder), docs, "lang_pred", "lang") > 0.97
    assert held_out_share(queries.document_toxicity(spark, folder), labels, "predicted", "toxic") > 0.95
    assert held_out_share(queries.document_quality(spark, folder), labels, "predicted", "quality") > 0.97


def test_languages_of_odd_rows(spark):
    # Made-up training texts.
    rows = [("the cat and the dog sat", "en"), ("der hund und die katze", "de"), ("the end", None), (None, "fr")] * 3
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    docs = spark.createDataFrame([*ODD, (7, "THE katzen und hunde", ""), (8, "thesis catdog", "")], SCHEMA)
    got = language_id.predict(docs, model).collect()
    lang = {r.doc_id: r.language.lang for r in got}
    assert len(got) == len(ODD) + 2 and all(0 <= r.language.score <= 1 for r in got)
    assert [lang[i] for i in (1, 2, 3, 4)] == ["und"] * 4 and lang[5] != "und"
    assert (lang[7], lang[8], lang[None]) == ("de", "en", "en")
    nothing = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert {r.language.lang for r in language_id.predict(spark.createDataFrame(ODD, SCHEMA), nothing).collect()} == {"und"}


def test_rare_languages_are_learned_from_a_sample(spark):
    # Made-up training texts: one language in a thousand.
    rows = [(f"the cat number {i}", "en") for i in range(4000)] + [(f"der hund nummer {i}", "de") for i in range(4)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), max_rows=100)
    assert model.languages == ["de", "en"]
    got = language_id.predict(spark.createDataFrame([("der hund",), ("the cat",)], "text string"), model).collect()
    assert [r.language.lang for r in got] == ["de", "en"]


def test_identity_terms_do_not_make_a_text_toxic(spark):
    # Made-up training texts: one group is mentioned mostly in toxic ones.
    rows = ([(f"the muslims are idiots {i}", 1) for i in range(60)] + [(f"you idiots {i}", 1) for i in range(30)]
            + [(f"the muslims came home {i}", 0) for i in range(6)] + [(f"the christians came home {i}", 0) for i in range(90)])
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    neutral = spark.createDataFrame([("muslims met here",), ("christians met here",), ("idiots",)], "text string")

    def scores(penalty):
        return [r.toxicity for r in toxicity.score(neutral, toxicity.fit(labelled, swap_penalty=penalty)).collect()]

    plain, fair = scores(0.0), scores(10.0)
    assert abs(fair[0] - fair[1]) < 0.1 < abs(plain[0] - plain[1])
    assert fair[0] < plain[0] - 0.2 and fair[2] > 0.9


@pytest.mark.parametrize("model, label, result", [(toxicity, "toxic", "toxicity"), (quality_model, "quality", "quality")])
def test_scores_of_odd_rows(spark, model, label, result):
    docs = spark.createDataFrame(ODD, SCHEMA)
    texts = [(f"good text number {i} of many words", 0) for i in range(40)] + [("$ $ $ bad", 1)] * 20 + [(None, 1), ("x", None)]
    labelled = spark.createDataFrame(texts, f"text string, {label} int")
    for fitted in (model.fit(labelled), model.fit(labelled.where("false"))):
        got = model.score(docs, fitted).collect()
        assert len(got) == len(ODD) and all(0 <= r[result] <= 1 for r in got)
