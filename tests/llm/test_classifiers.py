"""Test FTRL against a reference implementation, and both classifiers on held-out and edge-case texts.

The toxic phrases and languages in the inline test data are synthetic.
"""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabflow.errors import TooLargeError
from tabflow.llm import ftrl, queries, toxicity
from tabflow.llm.language import CharNgramFeaturizer, fit_language_classifier
from tabflow.llm.toxicity import drop_toxic, fit_toxicity_model
from tests.helpers import pairwise_auc, collect_sorted_rows, make_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
LABELLED_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"


def generate_random_text(rng, num_words, alphabet="abcdefgh"):
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randrange(2, 5))) for _ in range(num_words)
    )


def apply_model(spark, model_column, texts):
    rows = (
        create_documents_df(spark, dict(enumerate(texts)))
        .select("doc_id", model_column)
        .collect()
    )
    return [value for _, value in sorted(rows)]


def test_training_matches_reference_ftrl_proximal_update():
    rng = np.random.default_rng(0)
    settings = ftrl.FtrlSettings(alpha=0.5, beta=1.0, l1=0.8, l2=0.3, least_updates=1)
    keys = np.array([rng.choice(40, 4, replace=False) for _ in range(120)])
    values = rng.random(keys.shape, np.float32)
    targets = (keys < 5).any(axis=1).astype(int)
    z, n = defaultdict(float), defaultdict(float)

    def weight(key):
        l1, l2 = (0, 0) if key == ftrl.BIAS_KEY else (0.8, 0.3)
        return (
            0
            if abs(z[key]) <= l1
            else -(z[key] - math.copysign(l1, z[key]))
            / ((1 + math.sqrt(n[key])) / 0.5 + l2)
        )

    for row_keys, row_values, target in zip(keys.tolist(), values.tolist(), targets):
        row = {ftrl.BIAS_KEY: 1, **dict(zip(row_keys, row_values))}
        error = (
            1 / (1 + math.exp(-sum(weight(key) * x for key, x in row.items()))) - target
        )
        for key, x in row.items():
            z[key] += error * x - (
                math.sqrt(n[key] + (error * x) ** 2) - math.sqrt(n[key])
            ) / 0.5 * weight(key)
            n[key] += (error * x) ** 2

    rows = ftrl.SparseRows(np.arange(121) * 4, keys.ravel(), values.ravel())
    model = ftrl.train(rows, targets, ftrl.LinearModel.empty(1), settings)
    assert dict(zip(model.keys.tolist(), model.weights[:, 0])) == pytest.approx(
        {k: weight(k) for k in z if weight(k)}
    )
    assert len(model.keys) < 30
    margins = [
        weight(ftrl.BIAS_KEY) + sum(weight(k) * x for k, x in zip(*row))
        for row in zip(keys, values.tolist())
    ]
    assert model.scorer()(rows)[:, 0] == pytest.approx(margins)


def test_toxicity_model_learns_unigrams_bigrams_and_skip_grams_across_shards(spark):
    rng = random.Random(1)
    toxic_phrases = ["zorblat", "you mop", "go {} slurp"]
    benign_phrases = ["you {} {} mop", "mop you", "go slurp", "slurp {} go"]
    phrases = [
        (phrase, int(phrase in toxic_phrases))
        for phrase in (toxic_phrases + benign_phrases) * 120
    ]
    texts = [
        f"{generate_random_text(rng, 9)} {phrase.format(*generate_random_text(rng, 2).split())} {generate_random_text(rng, 9)}"
        for phrase, _ in phrases
    ]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(phrases)] + [
        (0, 0),
        (0, 1),
        (3, None),
        (None, 1),
        (-5, 1),
    ]
    docs = create_documents_df(spark, {**dict(enumerate(texts)), 3: None})
    labels = add_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels))
    settings = replace(toxicity.DEFAULT_SETTINGS, shard_bytes=70_000)
    model = fit_toxicity_model(docs, labels, settings=settings)
    assert len(model.linear.keys) < 200

    toxic_texts = [
        "“ZORBLAT”!",
        "zorblatting",
        "You, mop.",
        "go and slurp",
        "xy " * 300_000 + "zorblat",
    ]
    scores = apply_model(
        spark,
        model.score("text"),
        [*toxic_texts, "mop you", "go slurp", "xy " * 300_000, "", None],
    )
    assert [score >= 0.3 for score in scores] == [True] * 5 + [False] * 5 and scores[
        -1
    ] == scores[-2] > 0

    df = add_conflicting_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [(1, "zorblat"), (1, "fine"), (1, "fine"), (None, None)],
        )
    )
    assert collect_sorted_rows(drop_toxic(df, model)) == collect_sorted_rows(
        df.where("text IS DISTINCT FROM 'zorblat'")
    )
    refitted_model = fit_toxicity_model(docs.repartition(7), labels, settings=settings)
    assert np.array_equal(refitted_model.linear.weights, model.linear.weights)
    with pytest.raises(TooLargeError):
        fit_toxicity_model(docs, labels, settings=replace(settings, most_weights=2))


def test_toxicity_scores_are_zero_without_toxic_examples(spark):
    empty_df = create_documents_df(spark, {})
    model = fit_toxicity_model(empty_df, make_df(spark, LABELS_SCHEMA, [(1, 1)]))
    assert apply_model(spark, model.score("text"), ["anything", None]) == [0, 0]
    assert drop_toxic(empty_df, model).count() == 0


def test_toxicity_metrics_on_held_out_documents(spark, large_folder):
    labels = spark.read.parquet(f"{large_folder}/labels.parquet")
    scored = (
        queries.toxicity_scores(spark, large_folder)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert pairwise_auc(scored["toxic"], scored["score"]) > 0.98
    positive_rates = scored.groupby("toxic")["predicted"].mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.02


def test_character_ngrams_are_counted_per_text():
    texts = ["Ab,  ab!", None, "12", "ÉÉÉé x", "漢字"]
    counts = CharNgramFeaturizer().counts(pa.array(texts))
    for i, normalized in enumerate([" ab ab ", " ", " ", " éééé x ", " 漢字 "]):
        ngrams = Counter(
            normalized[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(normalized) - n + 1)
        )
        assert sorted(
            counts.values[counts.offsets[i] : counts.offsets[i + 1]]
        ) == sorted(ngrams.values())


def test_language_scores_are_calibrated_for_overlapping_languages(spark):
    rng = random.Random(2)
    alphabets = {"aa": "aaabbcde", "bb": "abbbccde", "cc": "abcccdde"}
    rows = [
        (doc_id, generate_random_text(rng, 6, alphabets[lang]), lang)
        for doc_id, lang in enumerate([*alphabets] * 1500)
    ]
    docs = add_conflicting_columns(
        make_df(
            spark,
            LABELLED_DOCUMENTS_SCHEMA,
            [*rows, (None, None, "dd"), (-1, "123", "dd"), (-2, "abc", None)],
        )
    )
    model = fit_language_classifier(docs.where("doc_id < 3000 OR doc_id IS NULL"))
    predictions = docs.where("doc_id >= 3000").select(
        "lang", model.predict("text").alias("guess")
    )
    accuracy, confidence = predictions.agg(
        F.avg(F.expr("int(guess.lang = lang)")), F.avg("guess.score")
    ).first()
    assert model.languages == ("aa", "bb", "cc") and model.temperature != 1
    assert 0.6 < accuracy < 0.95 and confidence == pytest.approx(accuracy, abs=0.05)

    padded_text = "7 " * 200_000 + generate_random_text(rng, 200, alphabets["cc"])
    *undetermined, detected = apply_model(
        spark, model.predict("text"), [None, "", " 12 ?! ", padded_text]
    )
    assert undetermined == [("und", 0)] * 3 and detected.lang == "cc"


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], "und"),
        ([(1, "abc", "aa")] * 2, "aa"),
        ([(1, "abc", "bb"), (2, "xyz", "aa")], "bb"),
    ],
)
def test_language_classifier_handles_few_or_no_examples(spark, rows, expected):
    model = fit_language_classifier(make_df(spark, LABELLED_DOCUMENTS_SCHEMA, rows))
    assert apply_model(spark, model.predict("text"), ["abc"])[0].lang == expected


def test_language_accuracy_on_held_out_documents(spark, medium_folder):
    docs = spark.read.parquet(f"{medium_folder}/documents.parquet")
    predictions = (
        queries.language_predictions(spark, medium_folder)
        .where("held_out")
        .join(docs, "doc_id")
        .toPandas()
    )
    assert (predictions["lang_pred"] == predictions["lang"]).mean() > 0.98
    assert predictions["score"].between(0, 1).all()
