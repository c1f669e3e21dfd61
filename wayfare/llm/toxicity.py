"""Toxic span detection with a linear-chain conditional random field (CRF).

The CRF is trained on token labels. When only document labels are available, token labels are
derived from *cues*: words or word prefixes that occur in many contexts in toxic documents and
rarely in clean ones. Tokens that match a cue in a toxic document are labelled toxic. Cues are
counted without shuffling the texts, over up to half a million labelled documents. The CRF is then
fitted on a smaller sample.

Scoring needs no shuffle. The forward-backward algorithm gives each token's probability of being in
a toxic span. Runs of likely toxic tokens form the spans, and the document score is a calibrated
summary of the probabilities.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    bit_count,
    bit_or,
    broadcast,
    col,
    make_valid_utf8,
)

from wayfare.llm.batches import limit_arrow_batch_size, slice_by_bytes, split_batches
from wayfare.llm.crf import SCORE_LIMIT, forward_backward
from wayfare.llm.screening import select_id_and_text, unique_column_name
from wayfare.llm.training import (
    SampleLimit,
    get_binary_labels,
    sample_labels,
    fit_logistic,
    sample_labelled_docs,
    minimize,
    sigmoid,
)
from wayfare.llm.words import WordBatch, hash_strings, to_list_array, mix64
from wayfare.scratch import Steps

DEFAULT_SAMPLE_LIMIT = SampleLimit(documents=1000, text_bytes=2 << 20)
MAX_CUE_DOCUMENTS = 500_000
FEATURE_BITS = 22

_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_OCCURRENCES = 3
_MIN_CUE_DOCUMENTS = 2
_MIN_CUE_CONTEXTS = 8
# Minimum ratio of a cue's frequency in toxic documents to its frequency in clean ones.
_MIN_CUE_LIFT = 20
_PREDICTION_SCHEMA = (
    "score double, spans array<struct<start: int, end: int, probability: double>>"
)


class _TokenFeatures:
    """Hashed features for each token: its word, stems and suffix, and the previous and next words."""

    def __init__(self, words: WordBatch):
        forms = _hash_word_forms(words)
        suffixes = hash_strings(
            pc.utf8_slice_codeunits(words.plain_vocabulary, -3), seed=1
        )
        hashes = [*forms, suffixes, *(mix64(forms[0] + salt) for salt in (2, 3))]
        self.ids = np.array(
            [(row >> 64 - FEATURE_BITS).astype(np.int32) for row in hashes]
        )
        self.is_first = words.positions == 0
        self._is_last = words.remaining == 1
        self._codes = words.codes

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each token, given one weight per entry of ``ids``."""
        word_weights = weights[:-2].sum(axis=0)
        prev_weights = weights[-2]
        next_weights = weights[-1]
        return (
            word_weights[self._codes]
            + np.roll(prev_weights[self._codes], 1) * ~self.is_first
            + np.roll(next_weights[self._codes], -1) * ~self._is_last
        )

    def totals(self, token_values: np.ndarray) -> np.ndarray:
        """Sum ``token_values`` for each entry of ``ids``. This is the transpose of :meth:`scores`."""
        context_values = np.roll(token_values * ~self.is_first, -1), np.roll(
            token_values * ~self._is_last, 1
        )
        word_totals, *context_totals = (
            np.bincount(self._codes, values)
            for values in (token_values, *context_values)
        )
        return np.array([*[word_totals] * (len(self.ids) - 2), *context_totals])


@dataclass(frozen=True)
class SpanTagger:
    """A linear-chain CRF with hashed feature ``weights`` and a per-token ``bias``.

    ``coupling`` is the transition weight between adjacent toxic tokens.
    """

    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        words: WordBatch,
        tags: np.ndarray,
        penalty: float = 0.1,
        iterations: int = 30,
    ) -> "SpanTagger":
        """Maximize the L2-regularized likelihood of ``tags``, the per-word toxicity labels."""
        features = _TokenFeatures(words)
        # Most features occur only once or twice, in clean text. Leave their weights at zero.
        active_ids = np.unique(
            features.ids[
                features.totals(1 + _MIN_OCCURRENCES * tags) >= _MIN_OCCURRENCES
            ]
        )
        weight_indices = (
            pc.index_in(features.ids.ravel(), pa.array(active_ids))
            .fill_null(len(active_ids))
            .to_numpy()
        )
        num_toxic_pairs = np.count_nonzero(tags & np.roll(tags, 1) & ~features.is_first)

        def sum_by_parameter(token_values: np.ndarray, pair_total: float) -> np.ndarray:
            feature_totals = np.bincount(
                weight_indices, features.totals(token_values).ravel()
            )[: len(active_ids)]
            return np.concatenate([[token_values.sum(), pair_total], feature_totals])

        # Precondition so that frequent features take smaller steps, which saves most iterations.
        toxic_rate = (tags.sum() + 0.1) / (len(tags) + 1)
        scale = (
            sum_by_parameter(toxic_rate + 0.02 * tags, 0.02 * num_toxic_pairs) + 1
        ) ** -0.5

        def objective(scaled_theta: np.ndarray) -> tuple[float, np.ndarray]:
            theta = scaled_theta * scale
            weights = np.append(theta[2:], 0)[weight_indices].reshape(
                features.ids.shape
            )
            scores = (theta[0] + features.scores(weights)).clip(max=SCORE_LIMIT)
            marginals = forward_backward(scores, features.is_first, theta[1])
            loss = (
                marginals.log_partition
                - scores[tags].sum()
                - theta[1] * num_toxic_pairs
            )
            gradient = sum_by_parameter(
                marginals.inside - tags, marginals.adjacent - num_toxic_pairs
            )
            return (
                loss + penalty * theta @ theta / 2,
                (gradient + penalty * theta) * scale,
            )

        initial_theta = np.zeros(len(scale))
        initial_theta[0] = np.log(toxic_rate / (1 - toxic_rate)) / scale[0]
        theta = minimize(objective, initial_theta, iterations) * scale
        weights = np.zeros(1 << FEATURE_BITS, np.float16)
        weights[active_ids] = theta[2:]
        return cls(weights, theta[0], theta[1])

    def marginals(self, words: WordBatch) -> np.ndarray:
        """Return each word's probability of being in a toxic span."""
        features = _TokenFeatures(words)
        scores = self.bias + features.scores(self.weights[features.ids].astype(float))
        return forward_backward(scores, features.is_first, self.coupling).inside


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic ``calibration`` that maps its marginals to a document score."""

    tagger: SpanTagger
    calibration: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score`` (0 to 1) and ``spans`` (end-exclusive code point ranges).

        Only ``text`` is read, so duplicate rows get the same score. Texts that are null or have no
        words score 0.
        """
        prediction_col = unique_column_name()
        fields = {name: col(prediction_col)[name] for name in ("score", "spans")}
        scored_df = docs.withColumn(prediction_col, self._verdict(docs.sparkSession))
        return scored_df.withColumns(fields).drop(prediction_col)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.filter(self._verdict(docs.sparkSession)["score"] < threshold)

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict the toxicity score and toxic spans for each text in a batch."""
        words = WordBatch(texts)
        marginals = self.tagger.marginals(words)
        scores = sigmoid(
            self.calibration[0]
            + _summarize_marginals(words, marginals) @ self.calibration[1:]
        )
        columns = [scores * (words.counts > 0), _extract_toxic_spans(words, marginals)]
        return pa.StructArray.from_arrays(columns, ["score", "spans"])

    def _verdict(self, spark: SparkSession) -> Column:
        limit_arrow_batch_size(spark)
        broadcast_params = spark.sparkContext.broadcast(
            (astuple(self.tagger), self.calibration)
        )

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            model = ToxicityModel(
                SpanTagger(*broadcast_params.value[0]), broadcast_params.value[1]
            )
            return pa.concat_arrays(
                [model.judge(texts[chunk]) for chunk in slice_by_bytes(texts)]
            )

        return predict(make_valid_utf8("text"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    max_cue_documents: int = MAX_CUE_DOCUMENTS,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a 0 or 1 in ``labels[label_col]``.

    At most ``max_cue_documents`` labels are broadcast for cue selection, and ``sample_limit`` caps
    the CRF training sample. Without toxic examples, the model flags nothing as toxic.
    """
    texts = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    with Steps(docs.sparkSession) as steps:
        labels = steps.keep(get_binary_labels(docs, labels, label_col))
        sample = sample_labelled_docs(texts, labels, sample_limit)
        words = WordBatch(sample["text"].combine_chunks())
        doc_labels = sample["label"].to_numpy()
        forms = _hash_word_forms(words)
        in_toxic_doc = doc_labels[words.owners] == 1
        cue_labels = broadcast(sample_labels(labels, max_cue_documents))
        cues = _select_cues(
            texts.join(cue_labels, "doc_id"),
            _find_candidate_cues(forms, words.codes, in_toxic_doc),
        )
    return _fit_on_sample(
        sample, words, np.isin(forms, cues).any(axis=0)[words.codes] & in_toxic_doc
    )


def fit_toxicity_model_from_spans(
    annotated_docs: DataFrame, sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT
) -> ToxicityModel:
    """Train a model on toxic ``spans`` in the format returned by :meth:`ToxicityModel.score`.

    A token is toxic if it overlaps a span. Documents with null ``spans`` are treated as unlabelled.
    """
    labels = annotated_docs.select("doc_id", (array_size("spans") > 0).alias("toxic"))
    texts = annotated_docs.select(
        "doc_id", make_valid_utf8("text").alias("text"), "spans"
    )
    with Steps(annotated_docs.sparkSession) as steps:
        sample = sample_labelled_docs(
            texts, steps.keep(get_binary_labels(labels, labels, "toxic")), sample_limit
        )
    words = WordBatch(sample["text"].combine_chunks())
    starts, ends = words.character_ranges(np.arange(len(words)))
    tags = np.zeros(len(words), bool)
    for doc_slice, spans in zip(
        map(slice, words.bounds, words.bounds[1:]), sample["spans"].to_pylist()
    ):
        for span in spans:
            tags[doc_slice] |= (starts[doc_slice] < span["end"]) & (
                ends[doc_slice] > span["start"]
            )
    return _fit_on_sample(sample, words, tags)


def _fit_on_sample(
    sample: pa.Table, words: WordBatch, tags: np.ndarray
) -> ToxicityModel:
    tagger = SpanTagger.fit(words, tags)
    # Add one synthetic clean document so that a text with no evidence of toxicity scores below 0.5.
    doc_features = np.vstack(
        [_summarize_marginals(words, tagger.marginals(words)), np.zeros(3)]
    )
    weights = np.append(sample["weight"].to_numpy(), 1)
    weights /= weights.mean()
    positive_weights = weights * np.append(sample["label"].to_numpy(), 0)
    return ToxicityModel(
        tagger, fit_logistic(doc_features, positive_weights, weights, penalty=0.1)
    )


def _hash_word_forms(words: WordBatch) -> np.ndarray:
    """Hash each distinct word and its stems, returning one row per form."""
    vocabulary = words.plain_vocabulary
    stems = [
        hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, length), length)
        for length in _STEM_LENGTHS
    ]
    return np.array([hash_strings(vocabulary), *stems])


def _find_candidate_cues(
    forms: np.ndarray, codes: np.ndarray, in_toxic_doc: np.ndarray
) -> np.ndarray:
    """Return the sorted word forms in the sample's toxic documents; only these can label a token."""
    return np.unique(forms[:, np.unique(codes[in_toxic_doc])])


def _select_cues(labelled_docs: DataFrame, candidates: np.ndarray) -> np.ndarray:
    """Return the candidates that meet the cue thresholds across all labelled documents.

    A context is the pair of neighbouring words, hashed to one bit of a 64-bit mask. Requiring
    distinct contexts stops duplicates of one toxic document from turning its rare words into cues.
    """
    limit_arrow_batch_size(labelled_docs.sparkSession)
    broadcast_candidates = labelled_docs.sparkSession.sparkContext.broadcast(candidates)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_hashes = pa.array(broadcast_candidates.value)
        term_counts = np.zeros((2, len(candidate_hashes) + 1), np.int64)
        doc_counts, context_masks = np.zeros_like(term_counts)
        for batch in split_batches(batches):
            words = WordBatch(batch["text"])
            in_toxic_doc = batch["label"].to_numpy()[words.owners] == 1
            context_hashes = (
                np.roll(words.hashes, 1) * np.uint64(3) + np.roll(words.hashes, -1)
            )[in_toxic_doc]
            context_bits = 1 << (context_hashes >> np.uint64(58)).astype(np.int64)
            row_indices = words.owners[in_toxic_doc]
            for forms in _hash_word_forms(words):
                candidate_ids = (
                    pc.index_in(forms, candidate_hashes)
                    .fill_null(len(candidate_hashes))
                    .to_numpy()[words.codes]
                )
                term_counts[0] += np.bincount(
                    candidate_ids[~in_toxic_doc], minlength=len(context_masks)
                )
                term_counts[1] += np.bincount(
                    candidate_ids[in_toxic_doc], minlength=len(context_masks)
                )
                np.bitwise_or.at(
                    context_masks, candidate_ids[in_toxic_doc], context_bits
                )
                doc_candidate_pairs = pc.unique(
                    row_indices * len(context_masks) + candidate_ids[in_toxic_doc]
                ).to_numpy()
                doc_counts += np.bincount(
                    doc_candidate_pairs % len(context_masks),
                    minlength=len(context_masks),
                )
        observed_ids = np.flatnonzero(term_counts.any(axis=0))
        columns = [
            observed_ids,
            *(
                column[observed_ids]
                for column in (*term_counts, doc_counts, context_masks)
            ),
        ]
        yield pa.record_batch(
            columns, ["suspect", "clean", "toxic", "documents", "settings"]
        )

    schema = "suspect long, clean long, toxic long, documents long, settings long"
    sum_exprs = [F.sum(name) for name in ("clean", "toxic", "documents")]
    by_candidate = labelled_docs.mapInArrow(count_candidates, schema).groupBy("suspect")
    stats = by_candidate.agg(*sum_exprs, bit_count(bit_or("settings"))).toArrow()
    candidate_ids, clean_counts, toxic_counts, doc_counts, context_counts = (
        column.to_numpy() for column in stats.columns
    )
    lift = (
        toxic_counts
        / max(toxic_counts.sum(), 1)
        * clean_counts.sum()
        / (clean_counts + 0.5)
    )
    has_min_support = (doc_counts >= _MIN_CUE_DOCUMENTS) & (
        context_counts >= _MIN_CUE_CONTEXTS
    )
    return candidates[
        candidate_ids[
            has_min_support
            & (lift >= _MIN_CUE_LIFT)
            & (candidate_ids < len(candidates))
        ]
    ]


def _summarize_marginals(words: WordBatch, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features from the maximum marginal and the soft toxic token count and density."""
    max_marginals = np.zeros(len(words.counts))
    max_marginals[words.counts > 0] = np.maximum.reduceat(
        marginals, words.bounds[:-1][words.counts > 0]
    )
    soft_counts = np.bincount(words.owners, marginals**2, len(max_marginals))
    density = 100 * soft_counts / (words.counts + 10)
    return np.column_stack(
        [np.sqrt(max_marginals), np.log1p(soft_counts), np.log1p(density)]
    )


def _extract_toxic_spans(words: WordBatch, marginals: np.ndarray) -> pa.Array:
    """Return each text's spans of consecutive tokens with a toxic probability of at least 0.5."""
    run_starts, run_ends = words.runs(marginals >= 0.5)
    (char_starts, _), (_, char_ends) = map(
        words.character_ranges, (run_starts, run_ends - 1)
    )
    columns = [
        char_starts.astype(np.int32),
        char_ends.astype(np.int32),
        np.maximum.reduceat(marginals, run_starts),
    ]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "probability"])
    return to_list_array(spans, words.owners[run_starts], len(words.counts))
