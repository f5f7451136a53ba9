"""Test language mixture estimation on synthetic languages and held-out documents."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from cohortloom.llm.jobs import document_languages
from cohortloom.llm.language import (
    _select_mixtures,
    drop_unidentified,
    estimate_shares,
    fit_languages,
    identify_languages,
)
from cohortloom.sources.tables import create_literal_table
from tests.llm.corpus import edge_case_rows
from tests.support import assert_rows_equal

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": "ka ki mo na tu",
    "bb": "sch ein ung ber ka",
    "cc": "да нет ско ви ло",
}


def generate_language_text(seed: int = 0, **n_words: int) -> str:
    rng = random.Random(seed)
    syllable_pools = (
        SYLLABLES[lang].split() for lang, count in n_words.items() for _ in range(count)
    )
    return " ".join(
        "".join(rng.choices(syllables, k=3)) for syllables in syllable_pools
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(seed, **{lang: 300}), lang)
        for seed in range(1, 4)
        for lang in SYLLABLES
    ]
    return fit_languages(
        create_literal_table(
            spark,
            [*rows, (None, "aa"), (generate_language_text(cc=9_000), None)],
            LABELLED_SCHEMA,
        )
    )


def test_shares_maximise_likelihood():
    likelihoods = np.array([[0.9, 0.2, 0.5], [0.1, 0.8, 0.4]])
    counts = np.array([7e3, 3e3, 2e3])
    shares, log_likelihood = estimate_shares(
        likelihoods, counts, np.array([3]), np.ones((2, 1), bool)
    )
    grid = np.linspace(0, 1, 10_001)
    grid_log_likelihoods = (
        np.log(np.stack([grid, 1 - grid], axis=1) @ likelihoods) @ counts
    )
    assert shares[0, 0] == pytest.approx(grid[grid_log_likelihoods.argmax()], abs=1e-3)
    assert log_likelihood[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.02)


def test_selected_languages_match_exhaustive_subset_search():
    rng = np.random.default_rng(5)
    subsets = np.array(list(product([False, True], repeat=4))[1:]).T
    for _ in range(60):
        true_langs = rng.choice(4, 80, p=rng.dirichlet([0.3] * 4))
        log_probs = np.where(
            np.arange(4)[:, None] == true_langs, 0, -rng.uniform(3, 10, (4, 80))
        )
        subset_inputs = (
            np.tile(np.exp(log_probs), 15),
            np.ones(15 * 80),
            np.full(15, 80),
        )
        _, log_likelihoods = estimate_shares(*subset_inputs, subsets)
        best = (
            log_likelihoods - subsets.sum(axis=0) * (10 + 0.5 * np.log(80))
        ).argmax()
        shares, _ = _select_mixtures(log_probs, np.ones(80), np.array([80]), 10)
        assert (shares[:, 0] > 0).tolist() == subsets[:, best].tolist()


def test_text_without_spaces_is_weighted_by_length(table, corpus):
    def generate_unspaced_text(seed: int) -> str:
        return "".join(
            random.Random(seed).choices("的一是在不了有和人这中大为上个。", k=2_099)
        )

    labelled = table(
        LABELLED_SCHEMA,
        (generate_unspaced_text(1), "zh"),
        ("a home page has a contact form " * 50, "en"),
    )
    docs = corpus(
        [
            (1, f"{generate_unspaced_text(2)} home page contact"),
            (2, "home page contact 中"),
        ]
    )
    predictions = (
        identify_languages(docs, fit_languages(labelled)).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions] == ["zh", "en"] and predictions[
        0
    ].score > 0.99


def test_mixtures_have_expected_languages_and_shares(corpus, model):
    mixes = [
        {"aa": 100},
        {"bb": 2},
        {"cc": 70, "aa": 30},
        {"bb": 50, "aa": 30, "cc": 20},
    ]
    mixes += [{"aa": 500, "bb": 60_000}]
    docs = corpus(
        [(n, generate_language_text(**mix).upper()) for n, mix in enumerate(mixes)]
    )
    for row in identify_languages(docs, model).collect():
        mix = mixes[row.doc_id]
        assert [component.lang for component in row.mixture] == sorted(
            mix, key=mix.get, reverse=True
        )
        shares = {lang: count / sum(mix.values()) for lang, count in mix.items()}
        assert dict(row.mixture) == pytest.approx(shares, abs=0.02)
        assert (row.lang_pred, row.score) == (
            row.mixture[0].lang,
            pytest.approx(row.mixture[0].share),
        )


def test_penalty_prevents_single_word_from_adding_language(corpus, model):
    docs = corpus([(1, generate_language_text(aa=50, cc=1))])
    mixtures = [
        identify_languages(docs, model, penalty).first().mixture for penalty in (10, 0)
    ]
    assert list(map(len, mixtures)) == [1, 2]


def test_texts_without_letters_are_undetermined(corpus, model):
    docs = corpus([*edge_case_rows(), (1, "12 345"), (2, "– € \U0001f600"), (3, "7a")])
    rows = identify_languages(docs, model).collect()
    assert len(rows) == docs.count()
    for row in rows:
        has_letters = any(character.isalpha() for character in row.text or "")
        assert (
            row.lang_pred in SYLLABLES,
            0 < row.score <= 1,
            bool(row.mixture),
        ) == (has_letters,) * 3
        assert has_letters or (row.lang_pred, row.score) == ("und", 0)


def test_filter_keeps_documents_with_dominant_language(corpus, model):
    expected = [
        (1, generate_language_text(aa=5)),
        (None, generate_language_text(aa=30, bb=20)),
    ]
    docs = corpus(
        [
            *expected,
            (2, None),
            (3, "42"),
            (4, generate_language_text(aa=20, bb=20, cc=20)),
        ]
    )
    assert_rows_equal(drop_unidentified(docs, model), corpus(expected).collect())
    assert drop_unidentified(corpus([]), model).collect() == []


def test_model_fitted_without_labels_predicts_undetermined(table, corpus):
    row = identify_languages(
        corpus([(1, "words")]), fit_languages(table(LABELLED_SCHEMA))
    ).first()
    assert (row.lang_pred, row.score, row.mixture) == ("und", 0, [])


def test_tie_break_prefers_language_with_more_training_text(table, corpus):
    tied_model = fit_languages(
        table(LABELLED_SCHEMA, ("same", "aa"), ("same same", "bb"))
    )
    row = identify_languages(corpus([(1, "same")]), tied_model).first()
    assert (row.lang_pred, row.score) == ("bb", 0.5)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = (
        document_languages(spark, sample_dir)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.95
