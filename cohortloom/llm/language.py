"""Language identification for documents that may mix several languages.

Each word is assumed to come from one language, with a likelihood computed from its byte n-grams.
Long runs without spaces, as in Chinese or Thai, are split into short words, so they are weighted by
length. Expectation-maximisation (EM) estimates a document's language shares, and another language
is added only if it raises the log-likelihood by more than a penalty (based on Lui, Lau and Baldwin,
2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
)

from cohortloom.llm.batches import (
    Batches,
    binary_array,
    rebatch_by_bytes,
    sizes_to_offsets,
    list_array,
    parent_indices,
    concat_ranges,
    raw_bytes,
    slice_texts,
)
from cohortloom.llm.words import TokenizedTexts, count_pairs, cut_words, tokenize_texts
from cohortloom.sources.workspace import materialize

UNDETERMINED = "und"
# The model takes 1 MB per language and is broadcast to every executor.
MAX_LANGUAGES = 256

# Runs longer than _RUN_BYTES are split into words of about _UNIT_BYTES.
_RUN_BYTES, _UNIT_BYTES = 24, 8
_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
# Smoothing weight of the n-gram rates pooled across languages, so unseen n-grams favour none.
_POOLED_SHARE = 0.01
# Cap on one word's evidence against a language, and the EM convergence tolerance, both in nats.
_WORD_EVIDENCE = 10.0
_TOLERANCE = 0.002
# Batch size limit per task when scoring, as text bytes times the number of languages.
_WORKING_SIZE = 4 << 20
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-rates: one row per bucket, one column per language (most common first)."""

    languages: tuple[str, ...]
    log_rates: np.ndarray


def _split_word_units(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into words, then split long words at UTF-8 character boundaries."""
    words, counts = cut_words(data, bounds)
    word_bytes, offsets = raw_bytes(words)
    lengths = np.diff(offsets)
    if lengths.max(initial=0) <= _RUN_BYTES:
        return words, counts
    n_units = np.where(lengths > _RUN_BYTES, lengths // _UNIT_BYTES, 1)
    starts = np.repeat(offsets[:-1], n_units) + _UNIT_BYTES * concat_ranges(
        np.zeros_like(n_units), n_units
    )
    while (is_continuation_byte := word_bytes[starts] >> 6 == 0b10).any():
        starts -= is_continuation_byte
    units = binary_array(np.append(starts, len(word_bytes)), word_bytes)
    return units, np.diff(sizes_to_offsets(n_units)[sizes_to_offsets(counts)])


def _extract_alphabetic_words(texts: pa.Array) -> TokenizedTexts:
    """Return the words that contain a letter, with Unicode-aware lower-casing."""
    words = tokenize_texts(texts, _split_word_units)
    vocabulary = pc.utf8_lower(words.vocabulary.view(pa.string()))
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    indices = np.flatnonzero(has_letter[words.codes])
    return TokenizedTexts(
        vocabulary, words.codes[indices], np.searchsorted(indices, words.bounds)
    )


def _ngram_buckets(vocabulary: pa.Array) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return n-gram hash buckets for each order, and word offsets. Zero bytes delimit words."""
    data, bounds = raw_bytes(vocabulary)
    padded = np.insert(data, np.repeat(bounds, 3), 0)
    windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,)).copy()
    hashed = (((windows >> 8 * (4 - n)) + 0x3C6EF372 * n) * 0x9E3779B1 for n in _ORDERS)
    return (values >> 32 - _BUCKET_BITS for values in hashed), bounds + 3 * np.arange(
        len(bounds)
    )


def _count_ngrams(batches: Batches) -> Batches:
    totals = defaultdict(lambda: np.zeros(_BUCKETS))
    for batch in rebatch_by_bytes(batches, _WORKING_SIZE):
        for lang in batch["lang"].unique():
            words = _extract_alphabetic_words(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            bucket_arrays, bounds = _ngram_buckets(words.vocabulary)
            freqs = np.repeat(
                np.bincount(words.codes, minlength=len(bounds) - 1), np.diff(bounds)
            )
            totals[lang.as_py()] += sum(
                np.bincount(ids, freqs, _BUCKETS) for ids in bucket_arrays
            )
            _check_language_count(len(totals))
    for lang, counts in totals.items():
        # Always emit bucket 0, so a language with only empty texts still appears in the model.
        buckets = np.union1d([0], np.flatnonzero(counts))
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )


def _check_language_count(n_languages: int) -> None:
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")


def _valid_utf8_text() -> Column:
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def fit_languages(labelled_docs: DataFrame) -> LanguageModel:
    """Fit an n-gram model on each ``text`` with a ``lang``. Without labels, the model is empty."""
    examples = labelled_docs.select(
        _valid_utf8_text(), col("lang").cast("string").alias("lang")
    )
    counts = materialize(
        examples.filter(col("lang").isNotNull())
        .mapInArrow(_count_ngrams, "lang string, bucket long, n double")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    lang_totals = (
        counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(desc("n"), "lang")
    )
    languages = [row.lang for row in lang_totals.take(MAX_LANGUAGES + 1)]
    _check_language_count(len(languages))

    rates = np.zeros((_BUCKETS, len(languages)))
    by_lang = (
        counts.groupBy("lang")
        .agg(expr("collect_list(struct(int(bucket), n))"))
        .toArrow()
    )
    for lang, bucket_counts in zip(*by_lang.columns):
        buckets, freqs = (
            column.to_numpy() for column in bucket_counts.values.flatten()
        )
        rates[buckets, languages.index(lang.as_py())] = freqs
    rates /= np.maximum(rates.sum(axis=0), 1)
    pooled = (rates.sum(axis=1, keepdims=True) + 1 / _BUCKETS) / (len(languages) + 1)
    smoothed = (1 - _POOLED_SHARE) * rates + _POOLED_SHARE * pooled
    return LanguageModel(tuple(languages), np.log(smoothed).astype(np.float32))


def estimate_shares(
    likelihoods: np.ndarray, counts: np.ndarray, sizes: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of documents and return their language shares and log-likelihoods.

    ``likelihoods`` has one row per language, and ``sizes[d]`` columns for the distinct words of
    document ``d``. ``counts`` holds the word frequencies. Documents with no ``allowed`` language
    are skipped.
    """
    shares = allowed / np.maximum(allowed.sum(axis=0), 1)
    loglik = np.full(len(sizes), -np.inf)
    active = np.arange(len(sizes))
    unconverged = allowed.any(axis=0)
    while unconverged.any():
        if not unconverged.all():
            active_words = np.flatnonzero(np.repeat(unconverged, sizes))
            likelihoods = likelihoods.take(active_words, axis=1)
            counts = counts[active_words]
            active = active[unconverged]
            sizes = sizes[unconverged]
        starts = sizes_to_offsets(sizes)[:-1]
        priors = shares[:, active]
        marginals = np.einsum("lw,lw->w", likelihoods, np.repeat(priors, sizes, axis=1))
        soft_counts = priors * np.add.reduceat(
            likelihoods * (counts / marginals), starts, axis=1
        )
        new_loglik = np.add.reduceat(counts * np.log(marginals), starts)
        unconverged = new_loglik - loglik[active] > _TOLERANCE
        shares[:, active], loglik[active] = (
            soft_counts / soft_counts.sum(axis=0),
            new_loglik,
        )
    return shares, loglik


def _select_mixtures(
    evidence: np.ndarray, counts: np.ndarray, sizes: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each document's best language set and return its shares and confidence.

    Confidence is the posterior probability for a single language, or 1 for a mixture.
    """
    starts = sizes_to_offsets(sizes)[:-1]
    likelihoods = np.exp(evidence)
    mono_loglik = np.add.reduceat(evidence * counts, starts, axis=1)
    best_score = mono_loglik.max(axis=0)
    best_shares = np.eye(len(evidence))[:, mono_loglik.argmax(axis=0)]
    confidence = 1 / np.exp(mono_loglik - best_score).sum(axis=0)
    cost = penalty + 0.5 * np.log(np.add.reduceat(counts, starts))

    # Rank languages by their share in the full mixture, whose fit is an upper bound for any subset.
    shares, max_loglik = estimate_shares(
        likelihoods, counts, sizes, np.ones(mono_loglik.shape, bool)
    )
    rank = np.argsort(np.argsort(-shares, axis=0, kind="stable"), axis=0)
    for n_extra in range(1, len(evidence)):
        can_improve = max_loglik - n_extra * cost > best_score
        if not can_improve.any():
            break
        shares, loglik = estimate_shares(
            likelihoods, counts, sizes, (rank <= n_extra) & can_improve
        )
        improved = loglik - n_extra * cost > best_score
        best_score = np.where(improved, loglik - n_extra * cost, best_score)
        best_shares[:, improved], confidence[improved] = shares[:, improved], 1
    return best_shares, confidence


def _predict(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.StructArray:
    words = _extract_alphabetic_words(texts)
    shares = np.zeros((len(texts), len(model.languages)))
    score = np.zeros(len(texts))
    top_lang_idx = np.full(len(texts), len(model.languages))
    if len(words.codes) and model.languages:
        bucket_arrays, bounds = _ngram_buckets(words.vocabulary)
        log_rates = sum(
            model.log_rates.take(buckets, axis=0) for buckets in bucket_arrays
        )
        evidence = np.add.reduceat(log_rates, bounds[:-1]).T.astype(
            float, order="C"
        ) / len(_ORDERS)
        evidence = np.maximum(evidence - evidence.max(axis=0), -_WORD_EVIDENCE)
        text_idx, word_idx, counts = count_pairs(
            parent_indices(words.bounds), words.codes
        )
        sizes = np.bincount(text_idx, minlength=len(texts))
        has_words = sizes > 0
        best_shares, confidence = _select_mixtures(
            evidence.take(word_idx, axis=1),
            counts.astype(float),
            sizes[has_words],
            penalty,
        )
        shares[has_words], top_lang_idx[has_words] = best_shares.T, best_shares.argmax(
            axis=0
        )
        score[has_words] = best_shares.max(axis=0) * confidence

    labels = pa.array([*model.languages, UNDETERMINED])
    text_idx, lang_idx = np.nonzero(shares)
    lang_idx = lang_idx[np.lexsort((-shares[text_idx, lang_idx], text_idx))]
    fields = [labels.take(lang_idx), shares[text_idx, lang_idx].round(6)]
    components = pa.StructArray.from_arrays(fields, ["lang", "share"])
    mixture = list_array(sizes_to_offsets(np.count_nonzero(shares, axis=1)), components)
    return pa.StructArray.from_arrays(
        [labels.take(top_lang_idx), score.round(6), mixture],
        ["lang_pred", "score", "mixture"],
    )


def _prediction_column(
    spark: SparkSession, model: LanguageModel, penalty: float
) -> Column:
    languages = model.languages
    broadcast_log_rates = spark.sparkContext.broadcast(model.log_rates)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_languages(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(languages, broadcast_log_rates.value)
        chunks = slice_texts(texts, _WORKING_SIZE // max(len(languages), 4))
        return pa.concat_arrays(
            [_predict(chunk, local_model, penalty) for chunk in chunks]
        )

    return predict_languages(_valid_utf8_text())


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 10.0
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``mixture`` columns of ``docs``.

    ``mixture`` lists the selected languages with their shares of the words, largest first.
    ``lang_pred`` is the top language, with ties going to the one with more training text. ``score``
    is its share or, for a monolingual document, its posterior probability. Each additional language
    costs ``penalty`` nats plus half the logarithm of the word count.

    Predictions depend only on the full text, so duplicate rows get identical results. Text that is
    null or has no letters gets ``und``, score 0 and an empty mixture, as does all text if the model
    is empty. Empty input returns no rows.
    """
    prediction = _prediction_column(docs.sparkSession, model, penalty)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "mixture")}
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, penalty: float = 10.0
) -> DataFrame:
    """Filter ``docs`` to rows with an identified language scoring at least ``min_score``."""
    score = _prediction_column(docs.sparkSession, model, penalty)["score"]
    return docs.filter((score > 0) & (score >= min_score))
