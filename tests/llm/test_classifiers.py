"""Tests for the language and toxicity classifiers, using synthetic languages and toxic terms."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest

from starloom.llm import toxicity
from starloom.llm.ftrl import FtrlConfig, SparseRows
from starloom.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from starloom.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_text
from tests.support.frames import (
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
    values,
)

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, toxic int"
LANGUAGES = {
    "aa": ("ka", "lo", "mi", "ne", "su"),
    "bb": ("ka", "lo", "zor", "gue", "thy"),
    "cc": ("да", "нет", "ло", "ми"),
}


@pytest.fixture(scope="module")
def language_model():
    rows = [
        (n, generate_text(n, 30, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for n in range(80)
    ]
    invalid_rows = [(1, None, "dd"), (2, "no label", None), (None, "", "aa")]
    return train_language_model(
        make_documents([*rows, *rows[:5], *invalid_rows], LABELLED_DOCS_SCHEMA)
    )


def test_ftrl_matches_published_update_rule():
    config = FtrlConfig(alpha=0.5, beta=1.0, l1=1.5, l2=0.2, epochs=2)
    rng = random.Random(0)
    examples = [sorted(rng.sample(range(12), 4)) for _ in range(60)]
    labels = [int(3 in features) for features in examples]
    z, n = [0.0] * 12, [0.0] * 12

    def compute_weight(i):
        thresholded = 0 if abs(z[i]) <= 1.5 else z[i] - math.copysign(1.5, z[i])
        return -thresholded / ((1 + math.sqrt(n[i])) / 0.5 + 0.2)

    for features, label in [*zip(examples, labels)] * 2:
        gradient = 1 / (1 + math.exp(-sum(map(compute_weight, features)))) - label
        for i in features:
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += gradient**2
    rows = SparseRows(
        np.arange(0, 241, 4), np.ravel(examples), np.ones(240, np.float32)
    )
    fitted_weights = config.fit_shard([(rows, labels)], outputs=1).weights.ravel()
    assert fitted_weights == pytest.approx(
        [compute_weight(i) for i in range(12)], abs=1e-4
    )
    assert 0 < np.count_nonzero(fitted_weights) < 12


def test_identifies_unseen_texts_and_scores_unknown_language_low(language_model):
    texts = [generate_text(1000, 40, syllables) for syllables in LANGUAGES.values()]
    mixed_text = f"{texts[0]} {generate_text(1, 20_000, LANGUAGES['cc'])}"
    rows = list(enumerate([*texts, mixed_text, "καλημέρα κόσμε"]))
    _, predictions, scores = zip(
        *collect_sorted_rows(identify_languages(make_documents(rows), language_model))
    )
    assert language_model.languages == tuple(LANGUAGES)
    assert language_model.temperature != 1
    assert predictions[:4] == ("aa", "bb", "cc", "cc")
    assert min(scores[:3]) > 0.9 > 0.5 > scores[4]


def test_texts_without_letters_are_undetermined_and_filtered_out(language_model):
    rows = [*make_edge_case_rows(), (1, generate_text(1, 40, LANGUAGES["aa"]))]
    predictions = identify_languages(make_documents(rows), language_model)
    assert collect_sorted_rows(predictions, "doc_id") == sort_rows(
        row[:1] for row in rows
    )
    assert collect_sorted_rows(
        predictions.where("lang_pred = 'und'"), "doc_id", "score"
    ) == [(doc_id, 0.0) for doc_id in (None, 9001, 9002, 9003, 9005)]
    docs = make_documents([*rows[:3], rows[-1], (2, "καλημέρα κόσμε")])
    filtered_df = filter_by_language_score(docs, language_model)
    assert filtered_df.dtypes == docs.dtypes
    assert values(filtered_df, "doc_id") == [1]


def test_untrained_language_model_predicts_undetermined_and_keeps_texts_with_letters():
    model = train_language_model(make_documents([], LABELLED_DOCS_SCHEMA))
    docs = make_documents([(1, "words"), (2, "123")])
    assert collect_sorted_rows(identify_languages(docs, model)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert values(filter_by_language_score(docs, model), "doc_id") == [1]
    assert identify_languages(make_documents([]), model).collect() == []


@pytest.mark.parametrize("shard_bytes", [16 << 20, 60_000])
def test_learns_toxic_words_and_word_pairs_with_sparse_weights(shard_bytes):
    def make_text(doc_id):
        filler = generate_text(-doc_id, 1)
        phrases = [
            "Grumbleworm!",
            f"soggy {filler} turnip",
            f"turnip {filler} soggy",
            "fine",
        ]
        return f"{generate_text(doc_id, 10)} {phrases[doc_id % 4]} {generate_text(doc_id + 5000, 10)}"

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(1200)]
    label_rows = [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(1000)]
    labels = create_dataframe(
        LABELS_SCHEMA,
        [*label_rows, (0, 0), (1001, None), (None, 1), (9001, 0), (77_777, 1)],
    )
    docs = make_documents([*rows, *make_edge_case_rows()])
    config = replace(toxicity.DEFAULT_OPTIMISER, shard_bytes=shard_bytes)
    model = train_toxicity_model(docs, labels, training=config)
    scores = collect_sorted_rows(score_toxicity(docs, model))
    assert len(scores) == len(rows) + len(make_edge_case_rows())
    assert [dict(scores)[n] >= 0.5 for n in range(1000, 1200)] == [
        n % 4 < 2 for n in range(200)
    ]
    assert dict(scores)[9001] == dict(scores)[9002] <= 0.5
    assert len(model.features) < 200


def test_detects_rare_toxic_words_in_short_texts_after_training_on_long_texts():
    toxic_words = [f"grumble{i}worm" for i in range(20)]
    injected_words = [
        toxic_words[doc_id // 10 % 20] * (doc_id % 10 == 0) for doc_id in range(1600)
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 150)} {word}")
        for doc_id, word in enumerate(injected_words)
    ]
    labels = create_dataframe(
        LABELS_SCHEMA,
        [(doc_id, int(bool(word))) for doc_id, word in enumerate(injected_words)],
    )
    model = train_toxicity_model(make_documents(rows), labels)
    unseen_texts = [
        f"{generate_text(-doc_id, 4)} {word}"
        for doc_id, word in enumerate(toxic_words + [""] * 20)
    ]
    scores = collect_sorted_rows(
        score_toxicity(make_documents(list(enumerate(unseen_texts))), model)
    )
    assert [score >= 0.5 for _, score in scores] == [True] * 20 + [False] * 20


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_always_predicts_that_class(label):
    docs = make_documents([(doc_id, generate_text(doc_id, 5)) for doc_id in range(60)])
    model = train_toxicity_model(
        docs, create_dataframe(LABELS_SCHEMA, [(doc_id, label) for doc_id in range(40)])
    )
    assert {round(score) for score in values(score_toxicity(docs, model), "score")} == {
        label
    }


def test_untrained_toxicity_model_scores_one_half():
    model = train_toxicity_model(
        make_documents([]), create_dataframe(LABELS_SCHEMA, [])
    )
    assert collect_sorted_rows(
        score_toxicity(make_documents([(1, "words")]), model)
    ) == [(1, 0.5)]
    assert score_toxicity(make_documents([]), model).collect() == []
