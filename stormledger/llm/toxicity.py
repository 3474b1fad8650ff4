"""Toxicity scoring with a sentence-level SVM, using a subsequence string kernel and Nyström landmarks.

The kernel of two sentences is the sum of the kernels of their words, and the landmarks are single words. A
sentence's margin is therefore a sum over its words, so a task evaluates the kernel once per distinct word. A
text's score is determined by its most toxic sentences. Scoring takes one pass over the texts, with no shuffle.

A labelled text may contain one or more sentences. All sentences of a clean text are negative examples. Positive
examples are the sentences of toxic texts that contain an indicative word, i.e. one that is rare in clean texts.
"""

import random
import re
import string
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from stormledger.llm.subsequences import (
    kernel,
    kernel_product,
    iter_kernel_rows,
    subsequence_vectors,
)
from stormledger.llm.texts import WordCache, as_bytes, apply_text_udf, concat_ranges
from stormledger.llm.training import (
    sample_labelled_docs,
    minimize,
    nystrom_map,
    sigmoid,
)
from stormledger.sources.scratch import materialize

SENTENCE_WORDS = 12
MINING_PASSES = 4
MINED_SENTENCES = 3000
TOXIC_SENTENCES = 12_000
HOLDOUT_INTERVAL = 4
MAX_OBFUSCATION_LENGTH = 32
OBFUSCATION_WEIGHT = 10
MAX_SIMILAR_CLEAN_WORDS = 2
TOXIC_TEXTS_PER_OBFUSCATION = 32
# Fraction of the texts containing an indicative word that may still be clean, due to quotation or label noise.
CLEAN_USAGE_THRESHOLD = 0.1
SCORING_BYTES = 12 << 20

# Punctuation that separates words. All other punctuation is removed, so it can't be used to obfuscate an insult.
_SEPARATORS = b',;:/()[]{}<>"|='
_INSERTION_CHARS = string.ascii_lowercase + string.digits
_SENTENCE_BREAK = "\x01"
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_TO_PERIODS = bytes.maketrans(b"!?", b"..")
_DELETED_CHARS = bytes(set(string.punctuation.encode()) - set(_SEPARATORS))
_BETWEEN_SINGLE_LETTERS = re.compile(rb" (?=\w )(?<= \w )")


class ToxicityModel(NamedTuple):
    """Landmark words, their coefficients, the SVM bias, and the calibration weights that map margins to a score."""

    landmarks: list[str]
    coefficients: np.ndarray
    bias: float
    calibration: np.ndarray


class Sentences(NamedTuple):
    """The words of a batch of texts, with the index of each sentence's first word and each text's first sentence."""

    words: pa.Array
    starts: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split each text into at least one sentence. Long sentences are chunked and consecutive duplicate words
        are collapsed, so that harmless words can neither outweigh an insult nor add up to a false positive.
        """
        tokens = pc.ascii_split_whitespace(
            pa.array(map(_normalise, as_bytes(pc.utf8_lower(texts))), pa.string())
        )
        is_break = np.asarray(pc.equal(tokens.values, _SENTENCE_BREAK))
        keep_mask = (
            is_break
            | np.r_[
                True, np.asarray(pc.not_equal(tokens.values[1:], tokens.values[:-1]))
            ]
        )
        breaks = np.flatnonzero(is_break[keep_mask])
        text_offsets = np.cumsum(keep_mask)[tokens.offsets.to_numpy()[:-1]] - 1
        chunk_counts = -(-np.diff(breaks, append=keep_mask.sum()) // SENTENCE_WORDS)
        starts = np.repeat(breaks, chunk_counts) + SENTENCE_WORDS * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        return cls(
            tokens.values.filter(keep_mask),
            starts,
            np.searchsorted(starts, text_offsets),
        )

    def lengths(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.words))

    def text_of(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.text_starts)),
            np.diff(self.text_starts, append=len(self.starts)),
        )

    def margins(self, word_margins: np.ndarray, bias: float) -> np.ndarray:
        return np.add.reduceat(word_margins, self.starts) + bias


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 16 << 20,
    n_landmarks: int = 768,
    cost: float = 1.0,
) -> ToxicityModel:
    """Train on a roughly class-balanced sample of whole texts, capped at ``max_rows`` and ``max_bytes``.

    ``labels`` has ``doc_id`` and ``toxic``; null labels are ignored. The SVM is trained on at most
    ``TOXIC_SENTENCES`` of the sample's toxic sentences and as many clean ones. If either class is missing,
    the model has no landmarks and returns a constant score, which is 0.5 when the sample is empty.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("boolean").alias("label"))
    sample = sample_labelled_docs(docs, doc_labels, max_rows, balanced=True).filter(
        octet_length("text") <= max_bytes
    )
    deduplicated = materialize(
        sample.select("label", "text")
        .distinct()
        .withColumn("order", xxhash64("text", "label"))
    )
    sizes = sorted(deduplicated.select("order", octet_length("text")).collect())
    within_budget = sizes[
        : np.searchsorted(
            np.cumsum([size for _, size in sizes]), max_bytes, side="right"
        )
    ]
    examples = (
        deduplicated.filter(
            col("order") <= (within_budget[-1].order if within_budget else 0)
        )
        .toArrow()
        .sort_by("order")
    )
    return _train(
        examples["text"].combine_chunks(),
        examples["label"].to_numpy(),
        n_landmarks,
        cost,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability that the text is toxic.

    Each text is scored independently and without truncation, so identical texts and duplicate rows get the
    same score. Null text is treated as empty. Empty input gives empty output, and other columns pass through
    unchanged, including nulls.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"landmarks": subsequence_vectors(model.landmarks)}
    )

    def compute_word_margins(words: pa.Array) -> pa.Array:
        return pa.array(
            kernel_product(
                words.to_pylist(),
                broadcast_state.value["landmarks"],
                model.coefficients,
            )
        )

    def score_batch(texts: pa.Array) -> pa.Array:
        # Workers keep their copy of a broadcast value between tasks, so the word cache is reused as well.
        cache = broadcast_state.value.setdefault(
            "memo", WordCache(compute_word_margins)
        )
        sentences = Sentences.of(texts)
        margins = sentences.margins(cache(sentences.words).to_numpy(), model.bias)
        return pa.array(
            sigmoid(
                _calibration_features(margins, sentences.text_starts)
                @ model.calibration
            )
        )

    return docs.withColumn(
        "score", apply_text_udf(score_batch, "double", SCORING_BYTES, max_rows=1 << 16)
    )


def _calibration_features(margins: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return per-text features: tanh of the maximum margin, log1p of the summed positive margins, and an intercept."""
    max_margins = np.maximum.reduceat(margins, text_starts)
    positive_sums = np.add.reduceat(margins.clip(0), text_starts)
    return np.column_stack(
        [np.tanh(max_margins), np.log1p(positive_sums), np.ones(len(max_margins))]
    )


def _normalise(text: bytes) -> bytes:
    """Strip punctuation, join spaced-out letters, and insert a break marker before each sentence."""
    delimiter = f" {_SENTENCE_BREAK} ".encode()
    delimited = (
        delimiter
        + text.translate(_TO_PERIODS)
        .replace(b". ", delimiter)
        .replace(b"\n", delimiter)
        + b" "
    )
    return _BETWEEN_SINGLE_LETTERS.sub(
        b"", delimited.translate(_TO_SPACES, _DELETED_CHARS)
    ).strip()


class _Examples(NamedTuple):
    """The sample's sentences, with their words encoded as vocabulary indices."""

    sentences: Sentences
    vocabulary: np.ndarray
    codes: np.ndarray

    def words_of(self, sentence_ids: np.ndarray) -> np.ndarray:
        return self.codes[
            concat_ranges(
                self.sentences.starts[sentence_ids],
                self.sentences.lengths()[sentence_ids],
            )
        ]

    def features(
        self, sentence_ids: np.ndarray, landmarks: np.ndarray, feature_map: np.ndarray
    ) -> np.ndarray:
        features = []
        for batch in np.array_split(sentence_ids, len(sentence_ids) // 1024 + 1):
            word_ids, inverse = np.unique(self.words_of(batch), return_inverse=True)
            word_kernels = np.concatenate(
                list(iter_kernel_rows(self.vocabulary[word_ids].tolist(), landmarks))
            )
            indices_by_sentence = np.split(
                inverse, np.cumsum(self.sentences.lengths()[batch])[:-1]
            )
            features.append(
                np.stack(
                    [
                        word_kernels[indices].sum(axis=0)
                        for indices in indices_by_sentence
                    ]
                )
                @ feature_map
            )
        return np.concatenate(features)


class _IndicativeWords(NamedTuple):
    """Vocabulary indices of the indicative words. Only ``certain`` words are augmented with obfuscated variants."""

    picked: np.ndarray
    certain: np.ndarray


def _train(
    texts: pa.Array, is_toxic: np.ndarray, n_landmarks: int, cost: float
) -> ToxicityModel:
    """Fit the SVM, then calibrate its scores on toxic texts, held-out clean texts and a few obfuscated insults."""
    prior = np.array(
        [0, 0, np.log((is_toxic.sum() + 1) / (len(is_toxic) - is_toxic.sum() + 1))]
    )
    constant_model = ToxicityModel([], np.zeros(0, np.float32), 0.0, prior)
    if is_toxic.all() or not is_toxic.any():
        return constant_model
    sentences = Sentences.of(texts)
    dict_encoded = sentences.words.dictionary_encode()
    text_ids = sentences.text_of()
    examples = _Examples(
        sentences,
        dict_encoded.dictionary.to_numpy(zero_copy_only=False),
        dict_encoded.indices.to_numpy(),
    )
    indicative = _select_indicative_words(
        np.repeat(text_ids, sentences.lengths()),
        examples.codes,
        is_toxic,
        n_landmarks // 2,
    )
    if not len(indicative.picked):
        return constant_model

    is_holdout = ~is_toxic & (np.cumsum(~is_toxic) % HOLDOUT_INTERVAL == 0)
    has_indicative, has_certain = (
        np.logical_or.reduceat(np.isin(examples.codes, word_ids), sentences.starts)
        for word_ids in indicative
    )
    text_has_certain = np.logical_or.reduceat(has_certain, sentences.text_starts)
    is_positive = is_toxic[text_ids] & np.where(
        text_has_certain[text_ids], has_certain, has_indicative
    )
    svm_params, margins, obfuscation_margins = _fit_sentence_classifier(
        examples,
        np.flatnonzero(is_positive),
        np.flatnonzero(~(is_toxic | is_holdout)[text_ids]),
        indicative,
        n_landmarks,
        cost,
    )
    calibration_ids = np.repeat(
        np.arange(len(is_toxic)),
        np.where(is_holdout, HOLDOUT_INTERVAL, is_toxic | ~is_holdout.any()),
    )
    sampled_margins = obfuscation_margins[
        : is_toxic.sum() // TOXIC_TEXTS_PER_OBFUSCATION
    ]
    features = np.r_[
        _calibration_features(margins, sentences.text_starts)[calibration_ids],
        _calibration_features(sampled_margins, np.arange(len(sampled_margins))),
    ]
    return ToxicityModel(
        *svm_params,
        _calibrate(
            features,
            np.r_[is_toxic[calibration_ids], np.ones(len(sampled_margins), bool)],
        ),
    )


def _fit_sentence_classifier(
    examples: _Examples,
    positives: np.ndarray,
    negatives: np.ndarray,
    indicative: _IndicativeWords,
    n_landmarks: int,
    cost: float,
) -> tuple[tuple[list[str], np.ndarray, float], np.ndarray, np.ndarray]:
    """Return the fitted (landmarks, coefficients, bias), all sentence margins, and the obfuscated examples' margins.

    Each obfuscated insult is paired with a clean context sentence, which is a positive example with the insult
    and a negative one without it. Each hard negative mining pass adds the highest-margin clean sentences to
    the examples, and the highest-margin clean words to the landmarks.
    """
    rng = np.random.default_rng(0)
    vocabulary = examples.vocabulary
    clean_word_ids = np.unique(examples.words_of(negatives))
    benign_word_ids = np.setdiff1d(clean_word_ids, indicative.picked)
    obfuscations = _generate_obfuscations(
        vocabulary[indicative.certain].tolist(), vocabulary[benign_word_ids].tolist()
    )
    contexts = rng.choice(negatives, len(obfuscations))
    positives = rng.permutation(positives)[:TOXIC_SENTENCES]
    landmark_ids = indicative.picked
    mined_negatives = rng.permutation(negatives)[:MINED_SENTENCES]
    for _ in range(MINING_PASSES):
        landmarks = vocabulary[landmark_ids].tolist()
        vectors = subsequence_vectors(landmarks)
        feature_map = nystrom_map(kernel(vectors, vectors)).astype(np.float32)
        groups = [contexts, contexts, positives, mined_negatives]
        features = examples.features(np.concatenate(groups), vectors, feature_map)
        features[: len(obfuscations)] += kernel_product(
            obfuscations, vectors, feature_map
        )
        sizes = [len(group) for group in groups]
        costs = cost * np.repeat([OBFUSCATION_WEIGHT, OBFUSCATION_WEIGHT, 1, 1], sizes)
        weights, bias = _fit_svm(
            features, np.repeat([True, False, True, False], sizes), costs
        )

        coefficients = feature_map @ weights.astype(np.float32)
        word_margins = kernel_product(vocabulary.tolist(), vectors, coefficients)
        margins = examples.sentences.margins(word_margins[examples.codes], bias)
        mined_negatives = np.union1d(
            mined_negatives, _top_k(negatives, margins, MINED_SENTENCES)
        )
        landmarks_per_pass = (n_landmarks - len(indicative.picked)) // (
            MINING_PASSES - 1
        )
        landmark_ids = np.union1d(
            landmark_ids, _top_k(clean_word_ids, word_margins, landmarks_per_pass)
        )
    return (
        (landmarks, coefficients, bias),
        margins,
        rng.permutation(features[: len(obfuscations)] @ weights + bias),
    )


def _top_k(candidates: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


def _select_indicative_words(
    token_text_ids: np.ndarray, codes: np.ndarray, is_toxic: np.ndarray, limit: int
) -> _IndicativeWords:
    """Greedily select the words that best explain the toxic texts, by the log odds against chance occurrence.

    A word is selected if no vocabulary word would reach its log odds by chance, or if it exceeds a lower
    threshold on the texts not yet explained by earlier selections. In toxic texts, an occurrence counts only if
    both of its bigrams are new, so that near-duplicates don't make all their words look indicative.
    """
    codes, is_new_bigram = codes.astype(np.int64), np.zeros(len(codes) + 1, bool)
    is_new_bigram[
        np.unique(codes << 32 | np.roll(codes, -1), return_index=True)[1] + 1
    ] = True
    keep_mask = is_new_bigram[:-1] & is_new_bigram[1:] | ~is_toxic[token_text_ids]
    word_ids, text_ids = np.divmod(
        np.unique((codes * len(is_toxic) + token_text_ids)[keep_mask]), len(is_toxic)
    )
    text_weights = np.where(is_toxic, -np.log(is_toxic.mean()), 0)
    clean_penalty = np.bincount(word_ids, ~is_toxic[text_ids]) * np.log1p(
        (1 - is_toxic.mean()) / CLEAN_USAGE_THRESHOLD
    )
    log_odds = np.bincount(word_ids, text_weights[text_ids]) - clean_penalty
    chance_level = np.log(len(clean_penalty))
    is_certain = log_odds > chance_level + 1
    min_gain = chance_level / 3
    word_ids, text_ids, selected = (
        word_ids[log_odds[word_ids] > min_gain],
        text_ids[log_odds[word_ids] > min_gain],
        np.zeros(0, np.int64),
    )
    while len(selected) < limit:
        gain = (
            np.bincount(word_ids, text_weights[text_ids], len(clean_penalty))
            - clean_penalty
        )
        eligible = np.setdiff1d(
            np.flatnonzero(is_certain | (gain > min_gain)), selected
        )
        if not len(eligible):
            break
        selected = np.append(selected, eligible[gain[eligible].argmax()])
        text_weights[np.unique(token_text_ids[codes == selected[-1]])] /= 2
    return _IndicativeWords(selected, selected[is_certain[selected]])


def _generate_obfuscations(insults: list[str], clean_words: list[str]) -> list[str]:
    """Generate one-character insertion variants that are more similar to their insult than all but a few clean words.

    Those few clean words become landmarks themselves. An insult with many similar clean words gets no variants.
    """
    vectors = subsequence_vectors(insults)
    top_similarities = np.zeros((MAX_SIMILAR_CLEAN_WORDS, len(insults)), np.float32)
    for rows in iter_kernel_rows(clean_words, vectors):
        candidates = rows[(rows > top_similarities[0]).any(axis=1)]
        top_similarities = np.sort(
            np.concatenate([top_similarities, candidates]), axis=0
        )[-MAX_SIMILAR_CLEAN_WORDS:]
    obfuscations, rng = [], random.Random(0)
    for word, vector, threshold in zip(
        insults, vectors, top_similarities[0], strict=True
    ):
        positions = (
            range(1, len(word) + 1) if len(word) <= MAX_OBFUSCATION_LENGTH else ()
        )
        variants = [
            word[:pos] + char + word[pos:]
            for pos in positions
            for char in rng.sample(_INSERTION_CHARS, 4)
        ]
        obfuscations += compress(
            variants,
            kernel_product(variants, vector[None], np.ones(1, np.float32)) > threshold,
        )
    return obfuscations


def _fit_svm(
    features: np.ndarray, is_toxic: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the squared hinge loss, solved in the primal."""
    signs = np.where(is_toxic, 1.0, -1.0)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        slack = np.maximum(
            1 - signs * (features @ weights.astype(np.float32) + bias), 0
        )
        margin_gradient = -2 * costs * signs * slack
        gradient = np.r_[
            weights + margin_gradient.astype(np.float32) @ features,
            margin_gradient.sum(),
        ]
        return weights @ weights / 2 + costs @ slack**2, gradient

    solution = minimize(objective, np.zeros(features.shape[1] + 1))
    return solution[:-1], float(solution[-1])


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit logistic calibration weights, using smoothed labels to keep them finite (Platt, 1999).

    The slopes are parameterised by their square roots, so a larger feature value never lowers the score. The
    second slope is penalised, so one toxic sentence is enough unless the labels show that more are needed.
    """
    targets = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    penalty = np.array([0, 1, 0])

    def to_weights(params: np.ndarray) -> np.ndarray:
        return np.r_[params[:-1] ** 2, params[-1]]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ to_weights(params)
        loss = (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalty @ to_weights(params)
        gradient = ((sigmoid(logits) - targets) @ features + penalty) * np.r_[
            2 * params[:-1], 1
        ]
        return loss / len(is_toxic), gradient / len(is_toxic)

    return to_weights(minimize(objective, np.ones(features.shape[1])))
