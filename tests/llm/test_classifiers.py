"""Tests for the quality, toxicity and language classifiers: held-out accuracy and edge cases."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest

from natalytics.llm.frames import sample_labelled_texts
from natalytics.llm.language import identify_language, train_classifier
from natalytics.llm.quality import score_quality, train_quality_model
from natalytics.llm.toxicity import (
    WeakLabelsWarning,
    score_toxicity,
    train_from_documents,
    train_from_spans,
)
from tests.comparing import collect_by_key
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_labels_df,
    generate_prose,
    add_conflicting_columns,
    words,
)

# Synthetic placeholders for insults.
TOXIC_WORDS = ("grubnik", "zxyfod")


def generate_corrupted_text(rng):
    """Generate synthetic low-quality text by deliberately corrupting random prose."""
    corrupt_word = rng.choice(
        [
            lambda word: f"{word}###",
            lambda word: f"{word.upper()}!!",
            lambda word: "buy",
        ]
    )
    return "\n".join(
        " ".join(map(corrupt_word, line.split()))
        for line in generate_prose(rng).split("\n")
    )


def generate_toxic_text(rng):
    tokens = words(rng, 40)
    for _ in range(2):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(TOXIC_WORDS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(0)
    labels = [int(i % 3 > 0) for i in range(300)]
    texts = [
        generate_prose(rng) if is_clean else generate_corrupted_text(rng)
        for is_clean in labels
    ]
    return train_quality_model(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]),
        make_labels_df(spark, [*labels, 1, None, 0]),
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(0)
    labels = [int(i % 5 == 0) for i in range(400)]
    texts = [
        generate_toxic_text(rng) if is_toxic else generate_prose(rng)
        for is_toxic in labels
    ]
    # A heavily duplicated toxic text with a rare benign word that the model must not learn as toxic.
    duplicates = [f"{texts[0]} bystander"] * 30
    return train_from_documents(
        documents(spark, [*texts, *duplicates, None]),
        make_labels_df(spark, labels + [1] * 31),
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(0)
    labels = ["aa"] * 200 + ["bb"] * 60 + ["cc"] * 20
    texts = [generate_prose(rng, language=language) for language in labels]
    docs_df = documents(spark, [*texts, None, "1", "x"])
    return train_classifier(
        docs_df, make_labels_df(spark, [*labels, "dd", "dd"], "string")
    )


def test_quality_model_classifies_held_out_texts(spark, quality_model):
    rng = random.Random(1)
    texts = [
        generate_prose(rng) if i % 2 else generate_corrupted_text(rng)
        for i in range(100)
    ]
    scored = score_quality(documents(spark, texts), quality_model).collect()
    assert all(row.predicted == row.doc_id % 2 for row in scored)


def test_quality_score_is_length_weighted_mean_of_line_scores(spark, quality_model):
    rng = random.Random(2)
    text = "\n".join(
        [generate_prose(rng, 5), generate_corrupted_text(rng), generate_prose(rng, 4)]
    )
    [row] = score_quality(documents(spark, [text]), quality_model).collect()
    assert [round(score) for score in row.line_scores] == [1] * 5 + [0] * 3 + [1] * 4
    lengths = [len(line.replace(" ", "")) for line in text.split("\n")]
    assert row.score == pytest.approx(
        sum(length * score for length, score in zip(lengths, row.line_scores))
        / sum(lengths)
    )


def test_quality_scoring_uses_bounded_memory_per_line(quality_model):
    num_lines = 200_000
    tracemalloc.start()
    [result] = quality_model.assess(pa.array(["a\n" * num_lines]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(result["line_scores"]) == num_lines + 1
    assert peak < 300 * num_lines


def test_quality_training_uses_bounded_memory_per_line(spark):
    num_lines = 2000
    labels = [i % 2 for i in range(200)]
    texts = [
        ("Kalo mi nuta remi so lu.\n" if is_clean else "BUY!! NOW!! ### 12345 ###\n")
        * num_lines
        for is_clean in labels
    ]
    docs_df = documents(spark, texts)
    tracemalloc.start()
    model = train_quality_model(docs_df, make_labels_df(spark, labels))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [
        round(result["score"])
        for result in model.assess(pa.array(texts[:2])).to_pylist()
    ] == [0, 1]
    assert peak < 200 * num_lines * len(texts)


def test_training_counts_clean_tokens_far_from_toxic_spans(spark):
    def fit_baseline_log_odds(padding):
        texts = [f"{TOXIC_WORDS[0]} {'kalo ' * 40}", f"{'mi ' * (40 + padding)}"]
        spans_df = make_labels_df(
            spark,
            [[{"start": 0, "end": 7}], []],
            "array<struct<start: long, end: long>>",
        )
        tagger = train_from_spans(documents(spark, texts), spans_df).tagger
        (stay_clean, enter_toxic), (exit_toxic, _) = tagger.transitions
        return tagger.weights[-1] + enter_toxic + exit_toxic - 2 * stay_clean

    assert fit_baseline_log_odds(800) < fit_baseline_log_odds(0) - 1


def test_toxicity_model_classifies_held_out_texts(spark, toxicity_model):
    rng = random.Random(1)
    texts = [
        generate_toxic_text(rng) if i % 2 else f"{generate_prose(rng)} bystander"
        for i in range(100)
    ]
    scored = score_toxicity(documents(spark, texts), toxicity_model).collect()
    assert all(row.predicted == row.doc_id % 2 == bool(row.spans) for row in scored)


def test_training_on_few_toxic_examples_warns_and_returns_model(spark):
    rng, labels = random.Random(0), [1] * 3 + [0] * 15
    texts = [
        f"{generate_prose(rng)} {TOXIC_WORDS[0] * is_toxic}" for is_toxic in labels
    ]
    with pytest.warns(WeakLabelsWarning, match="3 toxic examples"):
        model = train_from_documents(
            documents(spark, texts), make_labels_df(spark, labels)
        )
    scored = collect_by_key(
        score_toxicity(
            documents(spark, ["ka lo mi", f"ka {TOXIC_WORDS[0]} mi"]), model
        ),
        "doc_id",
    )
    assert [scored[doc_id].predicted for doc_id in range(2)] == [0, 1]


def test_toxic_spans_use_code_point_offsets_and_cover_long_texts(spark, toxicity_model):
    long_text = generate_prose(random.Random(2), 15_000)
    texts = ["İȺ kalo «Grubnik😀, mi nu—zxyfod。", long_text, f"{long_text} zxyfod"]
    scored = collect_by_key(
        score_toxicity(documents(spark, texts), toxicity_model), "doc_id"
    )
    span_texts = [
        [text[start:end] for start, end in scored[doc_id].spans]
        for doc_id, text in enumerate(texts)
    ]
    assert span_texts == [["Grubnik", "zxyfod"], [], ["zxyfod"]]
    assert [scored[doc_id].predicted for doc_id in range(3)] == [1, 0, 1]


def test_span_training_learns_toxic_phrase_of_benign_words(spark):
    rng, texts, spans = random.Random(3), [], []
    for phrase in ["wet sock", "wet", "sock"] * 60:
        prefix = " ".join(words(rng, 6))
        texts.append(f"{prefix} {phrase} {' '.join(words(rng, 6))}")
        spans.append(
            [{"start": len(prefix) + 1, "end": len(prefix) + 9}]
            * (phrase == "wet sock")
        )
    model = train_from_spans(
        documents(spark, texts),
        make_labels_df(spark, spans, "array<struct<start: long, end: long>>"),
    )
    [row] = score_toxicity(
        documents(spark, ["ka wet lo sock mi wet sock nu"]), model
    ).collect()
    assert row.spans == [(18, 26)]


def test_identifies_known_languages_and_rejects_unknown_script(spark, language_model):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 30
    texts = [generate_prose(rng, 1, language).upper() for language in languages]
    mixed_text = generate_prose(rng, 500, "aa") + generate_prose(rng, 5000, "cc")
    result_df = identify_language(
        documents(spark, [*texts, mixed_text, "λόγος καὶ μῦθος", "12 → 34"]),
        language_model,
    )
    *known, mixed, unknown, non_alphabetic = result_df.sort("doc_id").collect()
    assert [(row.lang_pred, row.rejected) for row in known] == [
        (language, False) for language in languages
    ]
    assert mixed.lang_pred == "cc"
    assert unknown.rejected and unknown.lang_pred in SYLLABLES
    assert (
        non_alphabetic.lang_pred,
        non_alphabetic.score,
        non_alphabetic.rejected,
    ) == ("und", 0, True)
    assert language_model.labels == ("aa", "bb", "cc")


SCORERS = {
    "quality_model": score_quality,
    "toxicity_model": score_toxicity,
    "language_model": identify_language,
}


@pytest.mark.parametrize("model", SCORERS)
def test_edge_case_rows_get_valid_scores(model, spark, request):
    def collect_scores(docs_df):
        return SCORERS[model](docs_df, request.getfixturevalue(model)).collect()

    text = generate_prose(random.Random(4))
    rows = [*EDGE_CASE_TEXTS, "x" * 2_000_000, (None, text), (77, text), (77, text)]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "Score", "predicted", "spans", "label", "found"
    )
    results = collect_scores(docs_df)
    assert len(results) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.label == row["odd.name"] == "mine"
        for row in results
    )
    assert {row.score for row in results if not (row.text or "").strip()} == {0}
    duplicate_scores = [row.score for row in results if row.text == text]
    assert duplicate_scores == pytest.approx([duplicate_scores[0]] * 3)
    assert collect_scores(docs_df.limit(0)) == []


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_training_data_yields_neutral_predictions(texts, spark):
    docs_df = documents(spark, texts)
    labels_df = make_labels_df(spark, [1, None, 0])
    test_df = documents(spark, ["Kalo mi."])
    assert (
        score_quality(test_df, train_quality_model(docs_df, labels_df)).first().score
        == 0.5
    )
    assert (
        score_toxicity(test_df, train_from_documents(docs_df, labels_df)).first().score
        < 1e-9
    )
    assert (
        identify_language(test_df, train_classifier(docs_df, labels_df))
        .first()
        .lang_pred
        == "und"
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, ["w" * length for length in range(300)])
    labels_df = make_labels_df(spark, range(300))
    texts, labels = sample_labelled_texts(docs_df, labels_df, size=40, longest=200)
    assert 15 < len(texts) <= 40 and max(labels) <= 200
    assert texts.to_pylist() == ["w" * label for label in labels]
    assert (
        sample_labelled_texts(
            docs_df.repartition(5), labels_df.repartition(7), size=40, longest=200
        )[0]
        == texts
    )


def test_balanced_sample_keeps_all_minority_class_examples(spark):
    docs_df = documents(spark, ["w"] * 3000)
    labels_df = make_labels_df(spark, [int(i < 5) for i in range(3000)])
    _, labels = sample_labelled_texts(
        docs_df, labels_df, size=40, longest=9, evenly=True
    )
    assert (len(labels), labels.sum()) == (40, 5)
