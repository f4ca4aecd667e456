"""Score toxicity as the log-likelihood ratio of two Kneser-Ney bigram models, for toxic and for ordinary text.

Each class's model backs off from bigram counts to continuation counts (the number of distinct words that a word
follows), and then to continuation counts pooled over both classes. A word keeps per-class counts only if it is
discriminative (``telling``): its continuation count in one class is significantly higher than that class's size
explains. All other words, especially rare ones, are neutral (``plain``) and use the pooled counts in both models. This
keeps sampling noise and heavily duplicated texts, which add no new contexts, from making a word look toxic.

Given the previous word, the classes therefore differ in the probability of each discriminative word and in the total
probability of a neutral word. The distribution over neutral words comes from the pooled counts, and cancels out in
the log-likelihood ratio.

The models are unpruned tables that grow with the training data. The rows for the most frequent neutral words are
broadcast, so most of a text is scored map-side. The remaining bigrams are joined with the tables.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    crc32,
    explode,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    rint,
    shiftrightunsigned,
    struct,
    when,
)

from lanecast.llm.corpus import (
    DOCUMENTS,
    LABELS,
    broadcast_if_small,
    top_by_count,
    materialise,
)
from lanecast.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    HASH_MULTIPLIER,
    Batches,
    Words,
    sizes_to_offsets,
    iter_text_chunks,
    map_in_arrow,
    map_texts,
)

DISCOUNT = 0.75
TOXICITY_THRESHOLD = 0.7
# 16 MB at 16 bytes per word.
MAX_IN_MEMORY_WORDS = 1_000_000

_CLASSES = ("ordinary", "toxic")
_WORD_BITS = 32
_WORD_MASK = 2**_WORD_BITS - 1
_START_TOKEN = 0
# Critical value of the likelihood-ratio test at the 5% significance level.
_CHI_SQUARE_CRITICAL_VALUE = 3.84
# Log ratios are fixed-point integers at this scale, so their sum doesn't depend on partitioning or summation order.
_UNITS_PER_NAT = 2**24


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for fitting and scoring.

    A word is discriminative if it is significantly more than ``min_lift`` times as likely in one class. A text's
    log-likelihood ratio is divided by its word count plus ``damping_words``, then scaled by ``evidence_words``.
    """

    min_lift: float = 4.0
    damping_words: int = 50
    evidence_words: int = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted bigram probability tables for both classes.

    Per class, P(discriminative word | previous) = direct / total + backoff * lower, and
    P(neutral word | previous) = plain.

    ``telling_words`` has ``lower`` per ``word``, ``telling_pairs`` has ``direct`` per ``pair``, and ``contexts`` has
    the other terms per ``previous`` word. Column names are suffixed with the class. At the start of a text and after
    an unseen word only the lower-order model applies, and ``plain_shares`` is the probability mass of neutral words.
    """

    telling_words: DataFrame
    telling_pairs: DataFrame
    contexts: DataFrame
    plain_shares: dict[str, float]
    prior_log_odds: float
    settings: ToxicitySettings

    def price_pairs(self, bigrams: DataFrame) -> DataFrame:
        """Return the toxic-to-ordinary ``log_ratio`` of the second word's probability for each ``pair``."""

        def probability(name: str) -> Column:
            direct = coalesce(col(f"direct_{name}") / col(f"total_{name}"), lit(0))
            discriminative_prob = direct + coalesce(f"backoff_{name}", lit(1)) * col(
                f"lower_{name}"
            )
            return coalesce(
                discriminative_prob, f"plain_{name}", lit(self.plain_shares[name])
            )

        return (
            _unpack_bigrams(bigrams)
            .join(self.telling_pairs, "pair", "left")
            .join(self.telling_words, "word", "left")
            .join(self.contexts, "previous", "left")
            .select("pair", _log_ratio(probability("toxic"), probability("ordinary")))
        )

    def commonest_plain_words(self, limit: int) -> pd.Series:
        """Map up to ``limit`` of the most frequent neutral words to the log ratio of any neutral word that follows."""
        common_words = top_by_count(
            self.contexts.where("is_plain"), col("count"), limit
        )
        table = common_words.select(
            "previous", _log_ratio(col("plain_toxic"), col("plain_ordinary"))
        ).toArrow()
        return table.to_pandas().set_index("previous")["log_ratio"]


def _log_ratio(toxic_prob: Column, ordinary_prob: Column) -> Column:
    return (
        rint(log(toxic_prob / ordinary_prob) * _UNITS_PER_NAT)
        .cast("long")
        .alias("log_ratio")
    )


def _pack_bigrams(words: Words) -> np.ndarray:
    """Pack each bigram into an int64: the previous word's hash in the high bits, the current word's in the low bits."""
    current = words.hashes & np.uint64(_WORD_MASK)
    previous = np.roll(current, 1)
    previous[words.bounds[:-1][words.counts > 0]] = _START_TOKEN
    return (previous << np.uint64(_WORD_BITS) | current).view(np.int64)


def _unpack_bigrams(bigrams: DataFrame) -> DataFrame:
    pair = col("pair")
    return bigrams.withColumns(
        {
            "previous": shiftrightunsigned(pair, _WORD_BITS),
            "word": pair.bitwiseAND(_WORD_MASK),
        }
    )


def _count_bigrams(training_docs: DataFrame) -> DataFrame:
    """Return the document frequency of each bigram (``pair``) in each class."""

    def extract_bigrams(batches: Batches) -> Batches:
        for labels, texts in iter_text_chunks(batches):
            words = Words.split(texts, PUNCTUATION_SPLIT_TABLE)
            bigrams = _pack_bigrams(words)
            text_indices = np.repeat(np.arange(len(texts)), words.counts)
            is_first = (
                ~pd.Series(
                    bigrams.view(np.uint64)
                    + text_indices.view(np.uint64) * HASH_MULTIPLIER
                )
                .duplicated()
                .to_numpy()
            )
            yield pa.record_batch(
                [bigrams[is_first], labels["is_toxic"].take(text_indices[is_first])],
                ["pair", "is_toxic"],
            )

    counts = count_if(~col("is_toxic")).alias("ordinary"), count_if("is_toxic").alias(
        "toxic"
    )
    return (
        map_in_arrow(training_docs, extract_bigrams, "pair long, is_toxic boolean")
        .groupBy("pair")
        .agg(*counts)
    )


def _pooled_count() -> Column:
    return col("ordinary") + col("toxic")


def _sums(df: DataFrame, *column_sets: dict[str, Column]) -> list[dict[str, float]]:
    """Sum each set of per-class columns in a single pass."""
    totals = (
        struct(*(F.sum(column).alias(name) for name, column in columns.items()))
        for columns in column_sets
    )
    return [
        {name: total[name] or 0 for name in _CLASSES}
        for total in df.agg(*totals).first()
    ]


def _is_discriminative(totals: dict[str, float], min_lift: float) -> Column:
    """Test whether a word's lift in either class, relative to ``totals``, significantly exceeds ``min_lift`` (G-test)."""
    is_significant = lit(False)
    if all(totals.values()):
        for target, other in (_CLASSES, _CLASSES[::-1]):
            expected = _pooled_count() * (
                min_lift * totals[target] / (min_lift * totals[target] + totals[other])
            )
            cells = ((col(target), expected), (col(other), _pooled_count() - expected))
            g_statistic = 2 * sum(
                obs * log(greatest(obs, lit(1)) / exp) for obs, exp in cells
            )
            is_significant |= (col(target) > expected) & (
                g_statistic >= _CHI_SQUARE_CRITICAL_VALUE
            )
    return is_significant & (_pooled_count() > 1)


def _tied_counts(totals: dict[str, float]) -> dict[str, Column]:
    """Return per-class counts scaled to the corpus size for discriminative words, and pooled counts otherwise."""
    scales = {
        name: sum(totals.values()) / max(total, 1) for name, total in totals.items()
    }
    return {
        name: when(col("telling"), col(name) * scale).otherwise(_pooled_count())
        for name, scale in scales.items()
    }


def _discount_counts(counts: dict[str, Column]) -> dict[str, Column]:
    """Apply absolute discounting. As in modified Kneser-Ney, singletons have their own discount: here, the full count."""
    return {
        name: when(
            (_pooled_count() > 1) & (count > DISCOUNT), count - DISCOUNT
        ).otherwise(0.0)
        for name, count in counts.items()
    }


def _compute_continuation_probs(bigrams: DataFrame, min_lift: float) -> DataFrame:
    """Return each discriminative ``word`` with its lower-order (``lower``) probabilities, from continuation counts."""
    words = materialise(
        bigrams.groupBy("word").agg(
            *(count_if(col(name) > 0).alias(name) for name in _CLASSES)
        )
    )
    (class_sizes,) = _sums(words, {name: col(name) for name in _CLASSES})
    words = words.withColumn("telling", _is_discriminative(class_sizes, min_lift))
    counts = _tied_counts(class_sizes)
    discounted = _discount_counts(counts)
    discounts = {
        name: when(_pooled_count() > 1, counts[name] - discounted[name])
        for name in _CLASSES
    }
    totals, discount_mass = _sums(words, counts, discounts)

    def lower_order_prob(name: str) -> Column:
        # Singletons and unseen words are discounted together, as one unknown word with one extra count.
        backoff_count = (
            (discount_mass[name] + DISCOUNT)
            * _pooled_count()
            / (sum(class_sizes.values()) + 1)
        )
        return ((discounted[name] + backoff_count) / (totals[name] + 1)).alias(
            f"lower_{name}"
        )

    return words.where("telling").select(
        "word", "telling", *map(lower_order_prob, _CLASSES)
    )


def _compute_context_stats(
    flagged_bigrams: DataFrame,
    counts: dict[str, Column],
    neutral_mass: dict[str, float],
) -> DataFrame:
    """Return each ``previous`` word's ``count`` and per-class ``total``, ``backoff`` weight and ``plain`` probability."""
    aggregations = [F.sum(_pooled_count()).alias("count")]
    for name, discounted in _discount_counts(counts).items():
        total = greatest(F.sum(counts[name]), lit(1))
        backoff = 1 - F.sum(discounted) / total
        neutral_prob = (
            F.sum(when(col("telling"), 0).otherwise(discounted)) / total
            + backoff * neutral_mass[name]
        )
        aggregations += [
            total.alias(f"total_{name}"),
            backoff.alias(f"backoff_{name}"),
            neutral_prob.alias(f"plain_{name}"),
        ]
    return flagged_bigrams.groupBy("previous").agg(*aggregations)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit both models on all ``docs`` (``doc_id``, ``text``) labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null labels and ids are dropped, and a document with both labels counts as toxic. With fewer than two classes the
    models are identical, so every text's score is the smoothed fraction of toxic labels.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("is_toxic"))
    )
    doc_labels = broadcast_if_small(doc_labels)
    n_labels, n_toxic = doc_labels.agg(F.count("*"), count_if("is_toxic")).first()
    bigrams = _unpack_bigrams(
        materialise(
            _count_bigrams(
                docs.select("doc_id", "text").join(doc_labels, "doc_id").drop("doc_id")
            )
        )
    )

    discriminative_words = materialise(
        _compute_continuation_probs(bigrams, settings.min_lift)
    )
    (discriminative_mass,) = _sums(
        discriminative_words, {name: col(f"lower_{name}") for name in _CLASSES}
    )
    neutral_mass = {name: 1 - mass for name, mass in discriminative_mass.items()}

    (class_sizes,) = _sums(bigrams, {name: col(name) for name in _CLASSES})
    counts = _tied_counts(class_sizes)
    flags = discriminative_words.select("word", "telling")
    flagged_bigrams = bigrams.where(col("previous") != _START_TOKEN).join(
        flags, "word", "left"
    )
    discounted_counts = [
        count.alias(f"direct_{name}")
        for name, count in _discount_counts(counts).items()
    ]
    contexts = _compute_context_stats(flagged_bigrams, counts, neutral_mass).join(
        flags.toDF("previous", "telling"), "previous", "left"
    )
    return ToxicityModel(
        telling_words=discriminative_words,
        telling_pairs=materialise(
            flagged_bigrams.where("telling").select("pair", *discounted_counts)
        ),
        contexts=materialise(
            contexts.withColumn("is_plain", col("telling").isNull()).drop("telling")
        ),
        plain_shares=neutral_mass,
        prior_log_odds=math.log((n_toxic + 1) / (n_labels - n_toxic + 1)),
        settings=settings,
    )


def _score_common_bigrams(docs: DataFrame, common_words: pd.Series) -> DataFrame:
    """Return each text's ``n_words``, ``common_ratio`` over bigrams of two common words, and unscored ``other_pairs``."""
    broadcast_words = docs.sparkSession.sparkContext.broadcast(common_words)

    def score_batch(texts: Sequence[bytes]) -> list:
        words = Words.split(texts, PUNCTUATION_SPLIT_TABLE)
        bigrams = _pack_bigrams(words)
        current = broadcast_words.value.index.get_indexer(bigrams & _WORD_MASK)
        previous = np.roll(current, 1)
        is_common = (
            (current >= 0) & (previous >= 0) & (bigrams >> _WORD_BITS != _START_TOKEN)
        )
        unscored_indices = np.flatnonzero(~is_common)
        unscored_offsets = np.searchsorted(unscored_indices, words.bounds)
        prefix_sums = sizes_to_offsets(
            broadcast_words.value.to_numpy()[previous[is_common]]
        )
        unscored_bigrams = pa.ListArray.from_arrays(
            unscored_offsets.astype(np.int32), bigrams[unscored_indices]
        )
        return [
            words.counts,
            np.diff(prefix_sums[words.bounds - unscored_offsets]),
            unscored_bigrams,
        ]

    added_schema = "n_words long, common_ratio long, other_pairs array<long>"
    return map_texts(docs.select("doc_id", "text"), score_batch, added_schema)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, resident_words: int = MAX_IN_MEMORY_WORDS
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the per-word log-likelihood ratio (``log_ratio``) for each row.

    The score depends only on the text, which is not truncated. ``resident_words`` limits the size of the broadcast
    lookup table and does not affect the result.

    Null texts and texts without words get the prior, the fraction of toxic labels. Null ids and duplicate rows are
    scored like any other row, extra columns are ignored, and empty input gives empty output.
    """
    partial_scores = _score_common_bigrams(
        docs, model.commonest_plain_words(resident_words)
    )
    partial_scores = materialise(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    unscored_bigrams = partial_scores.select(
        "row", explode("other_pairs").alias("pair")
    )
    bigram_scores = materialise(
        model.price_pairs(unscored_bigrams.select("pair").distinct())
    )
    remaining_scores = materialise(
        unscored_bigrams.join(bigram_scores, "pair")
        .groupBy("row")
        .agg(F.sum("log_ratio").alias("other_ratio"))
    )

    damped_length = greatest(col("n_words") + model.settings.damping_words, lit(1))
    log_ratio = (
        (col("common_ratio") + coalesce("other_ratio", lit(0)))
        / _UNITS_PER_NAT
        / damped_length
    )
    log_odds = model.prior_log_odds + model.settings.evidence_words * log_ratio
    score = 1 / (1 + F.exp(-log_odds))
    return partial_scores.join(remaining_scores, "row", "left").select(
        "doc_id", score.alias("score"), log_ratio.alias("log_ratio")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the ids are held out, and their labels are not used for training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = DOCUMENTS.read(spark, data_dir)
    model = fit_toxicity(docs, LABELS.read(spark, data_dir).where(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "log_ratio",
    )
