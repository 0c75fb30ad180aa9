"""Detect toxic passages and use them to score documents.

Each token's score is the log-odds of its occurrence in toxic versus clean documents. Dirichlet
priors shrink a word towards its stem and a stem towards the corpus, and all uninformative tokens
share one small negative background score. A linear scan finds every maximal scoring segment, so a
toxic passage is not diluted by long surrounding text.

Long clean texts also contain high-scoring segments by chance. A Gumbel distribution, fitted to the
clean documents, gives each segment's surprisal (negative log p-value) for its text's length, and a
logistic regression converts a document's total surprisal into a probability. Both are fitted on
out-of-fold scores.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    lit,
    octet_length,
    size,
    struct,
    xxhash64,
)

from termloom.llm.arrays import (
    bounded_slices,
    distinct,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    unpack_strings,
)
from termloom.llm.segments import GumbelDistribution, maximal_segments
from termloom.llm.texts import (
    WordBatch,
    iter_text_pieces,
    text_or_empty,
    with_computed_columns,
)
from termloom.workspace import materialize, scratch_scope

N_FOLDS = 5
STEM_CHARACTERS = 5
# Pseudo-counts for the corpus prior (all tokens) and the stem prior (words of informative stems).
CORPUS_PRIOR, STEM_PRIOR = 1.0, 8.0
# Minimum log-likelihood ratio and log-odds for a token to count as informative.
MIN_EVIDENCE, MIN_LOG_ODDS = 7.0, 1.5
# Maximum p-value of a reported passage: the chance that equally long clean text scores as high.
SIGNIFICANCE = 0.05
# Limits the token counts collected to the driver, and therefore the model sent to every task.
MAX_MODEL_BYTES = 128 << 20

_TOKEN_BYTES = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))
_TYPOGRAPHIC_MARKS = "¡«»¿‘’“”„…"
_BATCH_BYTES = 4 << 20
_POINTS = 1000  # fixed-point scale for log-odds; integer sums do not depend on position in a batch
_PASSAGES = "array<struct<start: long, end: long, log_odds: double, p_value: double>>"


class TokenScores(NamedTuple):
    """``points[i]`` is the score of ``tokens[i]``; ``points[-1]`` is the default for all others."""

    tokens: pa.Array
    points: np.ndarray


class ToxicityModel(NamedTuple):
    """The picklable model returned by ``train_toxicity``."""

    scores: TokenScores
    extremes: GumbelDistribution
    intercept: float
    slope: float


def _stem_words(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_CHARACTERS), "*", ""
    )


def _places(tokens: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()


def _stem_indices(tokens: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return _places(_stem_words(pc.utf8_rtrim(tokens, "*")), vocabulary)


def _tokenize(texts: pa.Array) -> tuple[WordBatch, pa.Array, np.ndarray]:
    """Return the token positions, the distinct lowercase terms, and each token's term id."""
    words = WordBatch(texts, _TOKEN_BYTES)
    raw_terms, raw_term_ids = distinct(words.array())
    lowercased = pc.utf8_lower(raw_terms.cast(pa.string()))
    terms, term_ids = distinct(pc.utf8_trim(lowercased, _TYPOGRAPHIC_MARKS))
    return words, terms, term_ids[raw_term_ids]


def _distinct_text_token_pairs(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, and the row index and term id of each distinct text-term pair."""
    if len(texts) == 1:
        terms = pc.unique(
            pa.chunked_array([_tokenize(chunk)[1] for chunk in iter_text_pieces(texts)])
        )
        return terms, np.zeros(len(terms), np.int64), np.arange(len(terms))
    words, terms, term_ids = _tokenize(texts)
    pair_keys = np.sort(parent_indices(words.bounds) << 32 | term_ids)
    pair_keys = pair_keys[run_start_mask(pair_keys)]
    return terms, pair_keys >> 32, pair_keys & 0xFFFFFFFF


def _count_tokens(batches):
    """Count each word once per document, and each stem once per distinct word in the document."""
    for batch in batches:
        for row_slice in bounded_slices(
            np.diff(unpack_strings(batch["text"])[1]), _BATCH_BYTES
        ):
            terms, row_indices, term_ids = _distinct_text_token_pairs(
                batch["text"][row_slice]
            )
            fold_label_ids = batch["cell"][row_slice].to_numpy()[row_indices]
            stems, stem_ids = distinct(_stem_words(terms))
            for tokens, token_ids in ((terms, term_ids), (stems, stem_ids[term_ids])):
                n_bins = 2 * N_FOLDS * len(tokens)
                counts = np.bincount(
                    fold_label_ids * len(tokens) + token_ids, minlength=n_bins
                )
                columns = {
                    f"n{i}": n for i, n in enumerate(np.split(counts, 2 * N_FOLDS))
                }
                yield pa.record_batch({"token": tokens, **columns})


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _estimate_token_toxicity(
    counts: np.ndarray, totals: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the corpus toxicity rate, smoothed per-token rates, and an informative-token mask."""
    (clean, toxic), base_rate = counts.T, (totals[1] + 1) / (totals.sum() + 2)
    rates = (toxic + CORPUS_PRIOR * base_rate) / (clean + toxic + CORPUS_PRIOR)
    evidence = toxic * np.log(rates / base_rate) + clean * np.log(
        (1 - rates) / (1 - base_rate)
    )
    is_informative = (evidence >= MIN_EVIDENCE) & (
        _logit(rates) - _logit(base_rate) >= MIN_LOG_ODDS
    )
    return base_rate, rates, is_informative


def _compute_token_scores(
    counts: np.ndarray, totals: np.ndarray, stem_ids: np.ndarray
) -> np.ndarray:
    """Compute ``TokenScores.points`` from clean and toxic counts. Unknown stems have id -1."""
    base_rate, rates, is_informative = _estimate_token_toxicity(counts, totals)
    toxic = counts[:, 1]
    n = counts.sum(axis=1)
    is_stem = stem_ids == np.arange(len(stem_ids))

    use_stem_prior = (stem_ids >= 0) & is_informative[stem_ids] & ~is_informative
    rates = np.where(
        use_stem_prior, (toxic + STEM_PRIOR * rates[stem_ids]) / (n + STEM_PRIOR), rates
    )
    log_odds = _logit(rates) - _logit(base_rate)
    is_informative |= use_stem_prior & (log_odds >= MIN_LOG_ODDS)

    background_mass = 1 - counts[is_informative & ~is_stem].sum(axis=0) / (totals + 1)
    background_score = min(math.log(background_mass[1] / background_mass[0]), -0.01)
    log_odds = np.append(
        np.where(is_informative, log_odds, background_score), background_score
    )
    return np.round(log_odds * _POINTS).astype(np.int64)


def _fit_token_scores(labelled: DataFrame) -> list[TokenScores]:
    """Fit one token score table per held-out fold, followed by one on all folds.

    Tokens are filtered on the executors. Only informative tokens and words with informative stems
    are collected, since all others share the background score.
    """
    count_cols = [f"n{i}" for i in range(2 * N_FOLDS)]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    schema = ", ".join(["token string", *(f"{name} long" for name in count_cols)])
    counts = materialize(
        labelled.mapInArrow(_count_tokens, schema).groupBy("token").agg(*sum_exprs)
    )
    totals = counts.filter(col("token").endswith("*")).agg(*sum_exprs).fillna(0).first()
    totals = np.reshape(totals, (N_FOLDS, 2))

    def iter_training_splits(batch):
        fold_counts = np.column_stack(
            [batch[name].to_numpy() for name in count_cols]
        ).reshape(-1, N_FOLDS, 2)
        for held_out_fold in range(N_FOLDS + 1):
            train_mask = np.arange(N_FOLDS) != held_out_fold
            yield fold_counts[:, train_mask].sum(axis=1), totals[train_mask].sum(axis=0)

    def is_informative(batch):
        return np.any(
            [
                _estimate_token_toxicity(*split)[2]
                for split in iter_training_splits(batch)
            ],
            axis=0,
        )

    def collect_counts(predicate):
        filtered = counts.mapInArrow(
            lambda batches: (b.filter(predicate(b)) for b in batches), schema
        )
        filtered = materialize(filtered)
        n_bytes = (
            filtered.agg(F.sum(octet_length("token") + 8 * len(count_cols))).first()[0]
            or 0
        )
        if n_bytes > MAX_MODEL_BYTES:
            raise ValueError(
                f"the telling tokens take {n_bytes} bytes; lower max_labels"
            )
        return filtered.toArrow().sort_by("token")

    informative_tokens = collect_counts(is_informative)["token"].combine_chunks()
    table = collect_counts(
        lambda batch: is_informative(batch)
        | (_stem_indices(batch["token"], informative_tokens) >= 0)
    )
    tokens = table["token"].combine_chunks()
    stem_ids = _stem_indices(tokens, tokens)

    score_tables = []
    for split in iter_training_splits(table):
        points = _compute_token_scores(*split, stem_ids)
        keep_mask = (points[:-1] > 0) | (points[stem_ids] > 0)
        score_tables.append(
            TokenScores(tokens.filter(keep_mask), points[np.append(keep_mask, True)])
        )
    return score_tables


def _find_positive_tokens(
    texts: pa.Array, scores: TokenScores
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's token count and a five-row array describing the positive-scoring tokens.

    The rows hold a token's text index, the cumulative scores before and after it, and its start and
    end in code points. Nothing else is retained between chunks of a long text.
    """
    chunk_results = []
    n_tokens = 0
    total_score = 0
    n_characters = 0
    for words, terms, term_ids in map(_tokenize, iter_text_pieces(texts)):
        score_indices = _places(terms, scores.tokens)
        score_indices = np.where(
            score_indices < 0, _places(_stem_words(terms), scores.tokens), score_indices
        )
        prefix_sums = total_score + lengths_to_offsets(
            scores.points[score_indices][term_ids]
        )
        positives = np.flatnonzero(np.diff(prefix_sums) > 0)
        row_indices = np.searchsorted(words.bounds, positives, "right") - 1
        continuation_offsets = np.flatnonzero(words.data >> 6 == 2)
        offsets = np.array(
            [words.offsets[row_indices], words.starts[positives], words.ends[positives]]
        )
        offsets -= np.searchsorted(continuation_offsets, offsets)
        chunk_results.append(
            [
                row_indices,
                prefix_sums[positives],
                prefix_sums[positives + 1],
                *(n_characters + offsets[1:] - offsets[0]),
            ]
        )
        n_tokens = n_tokens + np.diff(words.bounds)
        total_score = prefix_sums[-1]
        n_characters += len(words.data) - 1 - len(continuation_offsets)
    return n_tokens, np.hstack(chunk_results)


class _Segments:
    """The maximal scoring segments of a batch; those of text ``i`` start at ``bounds[i]``."""

    def __init__(self, texts: pa.Array, scores: TokenScores):
        self.n_tokens, (row_indices, sums_before, sums_after, starts, ends) = (
            _find_positive_tokens(texts, scores)
        )
        positive_tokens = np.column_stack(
            [np.arange(len(row_indices)), sums_before, sums_after]
        )
        text_ranges = pairwise(np.searchsorted(row_indices, np.arange(len(texts) + 1)))
        segments_by_text = [
            maximal_segments(positive_tokens[start:end].tolist())
            for start, end in text_ranges
        ]
        flat = np.array(
            [segment for segments in segments_by_text for segment in segments], np.int64
        ).reshape(-1, 3)
        self.bounds = lengths_to_offsets([*map(len, segments_by_text)])
        self.log_odds = flat[:, 2] / _POINTS
        self._starts = starts[flat[:, 0]]
        self._ends = ends[flat[:, 1]]

    def passages(self, surprisal: np.ndarray) -> pa.Array:
        """Return the significant segments of each text, with their offsets in code points."""
        significant = np.flatnonzero(surprisal >= -math.log(SIGNIFICANCE))
        columns = [self._starts, self._ends, self.log_odds, np.exp(-surprisal)]
        passages = pa.StructArray.from_arrays(
            columns, ["start", "end", "log_odds", "p_value"]
        )
        return to_list_array(
            passages.take(significant), np.searchsorted(significant, self.bounds)
        )


def _aggregate_evidence(surprisal: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return ``log1p`` of each text's total surprisal over its significant segments.

    Falls back to the maximum surprisal if no segment is significant.
    """
    row_indices = parent_indices(bounds)
    max_surprisal = np.zeros(len(bounds) - 1)
    np.maximum.at(max_surprisal, row_indices, surprisal)
    significant = surprisal * (surprisal >= -math.log(SIGNIFICANCE))
    return np.log1p(
        np.maximum(
            max_surprisal, np.bincount(row_indices, significant, len(max_surprisal))
        )
    )


def _scan_out_of_fold(
    labelled: DataFrame, score_tables: list[TokenScores]
) -> DataFrame:
    """Return ``toxic, n_tokens, log_odds`` per document, using out-of-fold token scores."""

    def scan_batches(batches):
        for batch in batches:
            for fold in range(N_FOLDS):
                fold_rows = batch.filter(batch["cell"].to_numpy() // 2 == fold)
                for row_slice in bounded_slices(
                    np.diff(unpack_strings(fold_rows["text"])[1]), _BATCH_BYTES
                ):
                    segments = _Segments(
                        fold_rows["text"][row_slice], score_tables[fold]
                    )
                    yield pa.record_batch(
                        {
                            "toxic": fold_rows["cell"][row_slice].to_numpy() % 2,
                            "n_tokens": segments.n_tokens,
                            "log_odds": to_list_array(
                                segments.log_odds, segments.bounds
                            ),
                        }
                    )

    return labelled.mapInArrow(
        scan_batches, "toxic long, n_tokens long, log_odds array<double>"
    )


def _fit_gumbel(segment_scores: DataFrame) -> GumbelDistribution:
    """Fit by maximum likelihood on clean documents, plus one theoretical pseudo-observation."""
    excess = aggregate(
        "log_odds", lit(0.0), lambda acc, score: acc + score - MIN_LOG_ODDS
    )
    sum_exprs = [
        F.sum("n_tokens"),
        F.sum(size("log_odds")),
        F.sum(F.round(excess * _POINTS)),
    ]
    n_tokens, n_segments, excess_points = (
        segment_scores.filter("toxic = 0").agg(*sum_exprs).first()
    )
    n_segments = (n_segments or 0) + 1
    decay = n_segments / ((excess_points or 0) / _POINTS + 1)
    return GumbelDistribution(
        n_segments / ((n_tokens or 0) + 1) * math.exp(decay * MIN_LOG_ODDS), decay
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_calibration(
    segment_scores: DataFrame, gumbel: GumbelDistribution
) -> tuple[float, float]:
    """Fit a logistic regression of the label on the evidence, using their joint histogram."""

    def compute_evidence(batches):
        for batch in batches:
            bounds = lengths_to_offsets(batch["log_odds"].value_lengths().to_numpy())
            n_tokens = batch["n_tokens"].to_numpy()[parent_indices(bounds)]
            surprisal = gumbel.surprise(
                batch["log_odds"].flatten().to_numpy(), n_tokens
            )
            evidence = _aggregate_evidence(surprisal, bounds).round(2)
            yield pa.record_batch({"evidence": evidence, "toxic": batch["toxic"]})

    evidence_df = segment_scores.mapInArrow(
        compute_evidence, "evidence double, toxic long"
    )
    histogram = sorted(evidence_df.groupBy("evidence", "toxic").count().collect())
    evidence, toxic, counts = np.reshape(histogram, (-1, 3)).T
    features = np.column_stack([np.ones(len(counts)), evidence])
    # A weak prior keeps the weights finite, and the slope positive when labels are uninformative.
    weights = prior = np.array([-4.0, 2.0])
    for _ in range(200):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - toxic)) + 0.1 * (weights - prior)
        hessian = (features.T * counts * probs * (1 - probs)) @ features + 0.1 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, 2 * np.abs(step).max())
    return float(weights[0]), float(weights[1])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, *, max_labels: int = 500_000
) -> ToxicityModel:
    """Train a model from ``doc_id, text`` rows and ``doc_id, toxic`` labels for a subset of them.

    At most ``max_labels`` labels are sampled, by a hash of the id, to bound the broadcast size.
    The model contains every informative word or stem, however rare, and every word with an
    informative stem. Its size is checked before collecting it to the driver, and ``ValueError`` is
    raised if it exceeds ``MAX_MODEL_BYTES``.

    Labels other than 0 and 1, null ids and labels without a matching document are ignored.
    Conflicting labels resolve to toxic. Without valid labels, no token is informative.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").cast("long").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
        .selectExpr("doc_id", f"pmod(hash(doc_id), {N_FOLDS}) * 2 + toxic AS cell")
    )
    with scratch_scope():
        labelled = docs.select("doc_id", "text").join(
            broadcast(materialize(sample)), "doc_id"
        )
        labelled = labelled.select(text_or_empty("text").alias("text"), "cell")
        score_tables = _fit_token_scores(labelled)
        segment_scores = materialize(_scan_out_of_fold(labelled, score_tables))
        gumbel = _fit_gumbel(segment_scores)
        return ToxicityModel(
            score_tables[-1], gumbel, *_fit_calibration(segment_scores, gumbel)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and its significant ``passages``.

    Each passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and ``p_value``.
    Scores depend only on the text. Null and empty texts score the same as any text without an
    informative token. A very long text is scanned in full, in chunks of bounded size, and a passage
    may span chunks. Other columns pass through, and existing ``score`` or ``passages`` columns are
    replaced. Empty input produces empty output.
    """

    def score_batches(batches):
        for texts in batches:
            segments = _Segments(texts, model.scores)
            surprisal = model.extremes.surprise(
                segments.log_odds, segments.n_tokens[parent_indices(segments.bounds)]
            )
            logits = model.intercept + model.slope * _aggregate_evidence(
                surprisal, segments.bounds
            )
            yield {"score": _sigmoid(logits), "passages": segments.passages(surprisal)}

    schema = f"score double, passages {_PASSAGES}"
    return with_computed_columns(
        docs, text_or_empty("text"), schema, score_batches, batch_size=_BATCH_BYTES
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")
