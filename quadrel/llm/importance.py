"""Selecting documents that resemble a target corpus, by importance resampling.

The method is that of Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
Two generative models, bags of hashed unigrams and bigrams, are counted over all target texts and over
all raw texts. A document's importance weight is the ratio of its likelihoods under them. Adding Gumbel
noise to the log weights and taking the top k draws k documents without replacement in proportion to
their weights.

Given examples of unwanted text, the target model gives no chance at all to the documents that their
:mod:`quadrel.llm.telltales` rule out, so these are never drawn.

Tokens are words and runs of punctuation, in their own case, since both tell good text from bad.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from quadrel.llm.batches import add_up, id_of, owners_of, sliced, text_of, with_computed
from quadrel.llm.hashing import WORDS_AND_PUNCTUATION, extend, mix, token_hashes
from quadrel.llm.telltales import NO_TELLTALES, Telltales, find_telltales
from quadrel.operators.ordering import number_rows, running_totals
from quadrel.workspace import materialize

_CAN_BE_DRAWN = "n_features > 0 AND NOT ruled_out"


@dataclass(frozen=True)
class ImportanceModel:
    """For each hash bucket, the logarithm of its chance in the target model over that in the raw model."""

    log_ratios: np.ndarray
    telltales: Telltales = NO_TELLTALES

    def weigh(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``n_features``, ``log_weight`` and ``ruled_out``: 0, 0 and false for a null or tokenless text."""
        columns = "n_features long, log_weight double, ruled_out boolean"
        return with_computed(docs, self._weigh, [text_of(text)], columns)

    def resample(self, docs: DataFrame, k: int, seed: int = 0, **options) -> DataFrame:
        """Draw ``k`` documents: :func:`draw_first` of :meth:`rank`, which takes the ``options``."""
        return draw_first(self.rank(docs, seed, **options), k)

    def rank(
        self,
        docs: DataFrame,
        seed: int = 0,
        common_length: int | None = None,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Per row: the id, the columns of :meth:`weigh`, and its ``rank`` in the order of drawing.

        Rows that have no tokens or are ruled out rank last. The noise is a hash of seed, id and text, so a draw
        repeats on any cluster and after any retry. Ties go to the smaller id, and repeated rows take
        neighbouring ranks.

        A log weight grows with the text, so a long doubtful document outweighs a short good one. With a
        ``common_length``, each is scaled to that many features for the draw, as if all texts were equally long.
        """
        bits = shiftrightunsigned(xxhash64(lit(seed), id_of(doc_id), text_of(text)), 12)
        noise = -log(-log((bits + 0.5) / (1 << 52)))
        rows = docs.select(
            id_of(doc_id).alias("id"), noise.alias("noise"), text_of(text).alias("text")
        )
        scale = common_length / col("n_features") if common_length else 1
        key = when(expr(_CAN_BE_DRAWN), col("log_weight") * scale + col("noise"))
        weights = ["n_features", "log_weight", "ruled_out"]
        weighed = materialize(self.weigh(rows).select("id", *weights, key.alias("key")))
        ranked = number_rows(
            weighed, [desc_nulls_last("key"), asc_nulls_last("id")], "rank"
        )
        return ranked.select(col("id").alias(doc_id), *weights, "rank")

    def _weigh(self, texts: pa.Array) -> tuple:
        tokens, bounds = token_hashes(texts, WORDS_AND_PUNCTUATION)
        buckets, rows = _buckets(tokens, bounds, len(self.log_ratios))
        log_weights = np.bincount(rows, self.log_ratios[buckets], len(texts))
        return (
            np.bincount(rows, minlength=len(texts)),
            log_weights,
            self.telltales.rule_out(tokens, bounds),
        )


def draw_first(ranked: DataFrame, k: int) -> DataFrame:
    """Add ``selected``, which holds for exactly ``k`` rows, or for all that can be drawn if they are fewer.

    A row that has no tokens or is ruled out is never selected.
    """
    return ranked.withColumn("selected", (col("rank") <= k) & expr(_CAN_BE_DRAWN))


def best_draw_size(
    ranked: DataFrame, gains: DataFrame, doc_id: str = "doc_id"
) -> int | None:
    """The largest k at which the documents drawn have the greatest total ``gain``.

    ``gains`` gives some ids a positive gain and others a negative one. None of these documents should be in
    the target, whose own texts rank too high. Unless rows of both signs can be drawn, the answer is None.
    """
    judged = ranked.filter(_CAN_BE_DRAWN).join(gains.filter("gain IS NOT NULL"), doc_id)
    running = running_totals(
        judged.groupBy("rank").agg(F.sum("gain").alias("gain")), [], ["rank"], ["gain"]
    )
    found = running.selectExpr(
        "max(struct(running_gain - gain AS gain, rank - 1 AS size)) AS cut",
        "sum(gain) AS uncut_gain",
        "min(gain) < 0 AND max(gain) > 0 AS has_both",
    ).first()
    if not found.has_both:
        return None
    return found.cut.size if found.cut.gain > found.uncut_gain else ranked.count()


def fit_importance_model(
    target: DataFrame,
    raw: DataFrame,
    text: str = "text",
    n_buckets: int = 1 << 20,
    smoothing: float = 10.0,
    unwanted: DataFrame | None = None,
) -> ImportanceModel:
    """Count both corpora in full. If either has no tokens, all documents weigh the same.

    Each bucket of the smaller corpus gets ``smoothing`` extra counts, and of the larger one proportionally
    more. So a bucket that is too rare to judge has a ratio near 1. Without ``unwanted`` examples, or with too
    few to tell them from the target, no document is ruled out.
    """
    target_counts, raw_counts = (
        count_features(docs, text, n_buckets) for docs in (target, raw)
    )
    smaller = min(target_counts.sum(), raw_counts.sum())
    if not smaller:
        return ImportanceModel(np.zeros(n_buckets))
    in_target, in_raw = (
        counts / counts.sum() + smoothing / smaller
        for counts in (target_counts, raw_counts)
    )
    telltales = (
        NO_TELLTALES if unwanted is None else find_telltales(unwanted, target, text)
    )
    return ImportanceModel(np.log(in_target / in_raw), telltales)


def count_features(docs: DataFrame, text: str, n_buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts. Every task adds up its own counts before the shuffle."""

    def tally(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for part in sliced([batch], "text"):
            np.add.at(counts, hashed_features(part["text"], n_buckets)[0], 1.0)

    return add_up(docs.select(text_of(text).alias("text")), tally, (n_buckets,))


def hashed_features(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every unigram and bigram, and the row of its text."""
    return _buckets(*token_hashes(texts, WORDS_AND_PUNCTUATION), n_buckets)


def _buckets(
    tokens: np.ndarray, bounds: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    rows = owners_of(bounds)
    within_text = rows[:-1] == rows[1:]
    hashes = np.concatenate([tokens, mix(extend(tokens[:-1], tokens[1:]))[within_text]])
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64), np.concatenate(
        [rows, rows[1:][within_text]]
    )
