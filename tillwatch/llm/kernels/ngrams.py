"""Byte n-gram counting and language mixture inference."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.kernels.batches import lengths_to_offsets, text_slices

_BUCKET_BITS = 17
BUCKETS = 2**_BUCKET_BITS

_LONGEST_NGRAM = 4
# All n-grams that start in the same segment are assumed to be in the same language.
_SEGMENT_BYTES = 32
_SEGMENTS_PER_BATCH = 2048
_EM_ITERATIONS = 8

# Fibonacci hashing multiplier: an odd number close to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams by ``lang`` and hash ``bucket`` across all of a task's rows."""
    counts = defaultdict(lambda: np.zeros(BUCKETS + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in text_slices(texts):
                for buckets in _ngram_buckets(_segment_texts(texts[rows])[0]):
                    counts[language.as_py()] += np.bincount(
                        buckets.ravel(), minlength=BUCKETS + 1
                    )
    for language, lang_counts in counts.items():
        if len(nonzero := np.flatnonzero(lang_counts[:BUCKETS])):
            langs = pa.repeat(language, len(nonzero))
            yield pa.record_batch(
                {"lang": langs, "bucket": nonzero, "count": lang_counts[nonzero]}
            )


def infer_mixtures(
    texts: pa.Array, log_probabilities: np.ndarray, penalty: float
) -> pa.StructArray:
    """Infer each text's ``main`` language, confidence ``score`` and per-language ``shares``.

    ``log_probabilities`` has one row per language plus a final row for unknown languages, and one
    column per bucket plus a final all-zero column for positions between words.
    """
    num_languages = len(log_probabilities) - 1
    shares = np.empty((len(texts), num_languages))
    main_lang = np.empty(len(texts), np.int32)
    scores = np.empty(len(texts))
    for rows in text_slices(texts):
        data, lengths = _segment_texts(texts[rows])
        loglik = np.hstack(
            [
                _segment_log_likelihoods(buckets, log_probabilities)
                for buckets in _ngram_buckets(data)
            ]
        )
        likelihoods = np.exp(np.maximum(loglik - loglik.max(axis=0), -60))
        mixture = _select_mixture(likelihoods, lengths, penalty + np.log(lengths) / 2)
        text_loglik = _sum_per_text(loglik, lengths)
        is_known = mixture[:-1].any(axis=0)
        main_lang[rows] = np.where(
            is_known, mixture[:-1].argmax(axis=0), text_loglik[:-1].argmax(axis=0)
        )
        confidence = _main_language_confidence(
            loglik, likelihoods, lengths, mixture, main_lang[rows]
        )
        scores[rows] = confidence * mixture[main_lang[rows], np.arange(len(lengths))]
        shares[rows] = mixture[:-1].T
    share_lists = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * num_languages, shares.ravel()
    )
    fields = {"main": main_lang, "score": scores.clip(0, 1), "shares": share_lists}
    return pa.record_batch(fields).to_struct_array()


def _segment_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise texts to lowercase letters and pad each to a whole number of segments.

    Returns the concatenated bytes and the segment count of each text.
    """
    padded = []
    for text in texts.to_pylist():
        data = (
            b" "
            + text.lower().encode().translate(_LETTERS_ONLY)
            + b" " * _LONGEST_NGRAM
        )
        padded.append(data + b" " * (-len(data) % _SEGMENT_BYTES))
    lengths = np.array([len(data) // _SEGMENT_BYTES for data in padded])
    return np.frombuffer(b"".join([*padded, b" " * _LONGEST_NGRAM]), np.uint8), lengths


def _ngram_buckets(data: np.ndarray) -> Iterator[np.ndarray]:
    """Yield hash buckets indexed by n-gram length and start byte, per batch of segments."""
    batch_bytes = _SEGMENTS_PER_BATCH * _SEGMENT_BYTES
    for start in range(0, len(data) - _LONGEST_NGRAM, batch_bytes):
        window = data[start : start + batch_bytes + _LONGEST_NGRAM]
        size = len(window) - _LONGEST_NGRAM
        is_blank = (window[:size] == ord(" ")) & (window[1 : size + 1] == ord(" "))
        codes = np.zeros(size, np.uint32)
        buckets = np.empty((_LONGEST_NGRAM, size), np.intp)
        for offset in range(_LONGEST_NGRAM):
            codes = codes << np.uint32(8) | window[offset : offset + size]
            buckets[offset] = codes * _HASH_MULTIPLIER >> np.uint32(32 - _BUCKET_BITS)
        buckets[:, np.flatnonzero(is_blank)] = BUCKETS
        yield buckets


def _segment_log_likelihoods(
    buckets: np.ndarray, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute log-likelihoods by language and segment, averaged over overlapping n-gram lengths."""
    weights = np.full(_SEGMENT_BYTES, 1 / _LONGEST_NGRAM, np.float32)
    byte_logliks = (
        log_probs.take(buckets).sum(axis=0) for log_probs in log_probabilities
    )
    return np.array(
        [loglik.reshape(-1, _SEGMENT_BYTES) @ weights for loglik in byte_logliks]
    )


def _sum_per_text(segment_values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(segment_values, lengths_to_offsets(lengths)[:-1], axis=-1)


def _select_mixture(
    likelihoods: np.ndarray, lengths: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by language and text using greedy forward selection.

    Languages are added as long as each improves the log-likelihood by more than the penalty.
    """
    text_idx = np.arange(len(lengths))
    monolingual_loglik = _sum_per_text(np.log(likelihoods), lengths)
    mixture = np.zeros_like(monolingual_loglik)
    loglik = monolingual_loglik.max(axis=0)
    mixture[monolingual_loglik.argmax(axis=0), text_idx] = 1
    # Each segment's best language has likelihood 1, so a mixture's log-likelihood is at most 0.
    active = -loglik > penalties
    for _ in range(len(likelihoods) - 1):
        if not active.any():
            break
        em_inputs = likelihoods[:, np.repeat(active, lengths)], lengths[active]
        allowed = mixture[:, active] > 0
        full_mixture, _ = _expectation_maximisation(*em_inputs, np.ones_like(allowed))
        candidate_langs = np.where(allowed, -1, full_mixture).argmax(axis=0)
        allowed[candidate_langs, np.arange(len(candidate_langs))] = True
        new_mixture, new_loglik = _expectation_maximisation(*em_inputs, allowed)
        improved = new_loglik - loglik[active] > penalties[active]
        active[text_idx[active][~improved]] = False
        mixture[:, active], loglik[active] = (
            new_mixture[:, improved],
            new_loglik[improved],
        )
    return mixture


def _expectation_maximisation(
    likelihoods: np.ndarray, lengths: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the EM-fitted weights of each text's ``allowed`` languages and the log-likelihood."""
    weights = allowed / allowed.sum(axis=0)
    for _ in range(_EM_ITERATIONS):
        weights = (
            _sum_per_text(_responsibilities(likelihoods, lengths, weights), lengths)
            / lengths
        )
    marginal = (likelihoods * np.repeat(weights, lengths, axis=1)).sum(axis=0)
    return weights, _sum_per_text(np.log(marginal), lengths)


def _responsibilities(
    likelihoods: np.ndarray, lengths: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    joint = likelihoods * np.repeat(weights, lengths, axis=1)
    return joint / joint.sum(axis=0)


def _main_language_confidence(
    loglik: np.ndarray,
    likelihoods: np.ndarray,
    lengths: np.ndarray,
    mixture: np.ndarray,
    main_lang: np.ndarray,
) -> np.ndarray:
    """Return the posterior probability of the main language given the segments assigned to it."""
    responsibilities = _responsibilities(likelihoods, lengths, mixture)
    segment_weights = responsibilities[
        np.repeat(main_lang, lengths), np.arange(lengths.sum())
    ]
    text_loglik = _sum_per_text(loglik * segment_weights, lengths)
    odds = np.exp(text_loglik - text_loglik.max(axis=0))
    return odds[main_lang, np.arange(len(main_lang))] / odds.sum(axis=0)
