"""Toxicity scoring with a convolutional classifier and per-language decision thresholds.

The model is trained on a bounded sample of labelled documents, using only their words as features.
It is less confident in languages with fewer examples, so each language's threshold is calibrated
on its held-out set: all of its labelled documents that were not used for training.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    octet_length,
    struct,
)

from foldsmith.functions.draws import random_key
from foldsmith.llm import frames
from foldsmith.llm.arrays import rebatch_by_text_size
from foldsmith.llm.text_cnn import TextCnn, hash_words
from foldsmith.operators.grouping import aggregate, join_lookup
from foldsmith.runtime import materialize

THRESHOLD_STEPS = 100
DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and calibration settings for the toxicity classifier.

    Training uses at most ``max_fit_rows`` documents and ``max_fit_bytes`` of text, with toxic examples
    capped at a quarter of ``max_fit_rows``. One in ``calibrate_one_in`` labelled documents is always held
    out. Languages with fewer than ``min_examples`` calibration examples of either class fall back to the
    global threshold, computed across all languages.
    """

    max_fit_rows: int = 8000
    max_fit_bytes: int = 32 * 2**20
    calibrate_one_in: int = 8
    min_examples: int = 5
    seed: int = 0


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, the language's ``threshold`` and ``flagged`` for each row of ``docs``.

    ``labels`` must have ``doc_id`` and ``toxic``. Labels that are not 0 or 1 or have a null id are ignored,
    and conflicting labels resolve to toxic. If either class is missing, every score is the smoothed fraction
    of toxic labels. Empty and null texts score the same as a text that activates no convolutional filter.
    A null language is treated as a separate language. Duplicate rows and null ids are scored normally.
    """
    valid_labels = labels.select(frames.doc_id(), col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    matched_labels = valid_labels.join(docs.select(frames.doc_id()), "doc_id", "semi")
    doc_labels = aggregate(matched_labels, ["doc_id"], "max(toxic) AS toxic")
    doc_labels = materialize(
        doc_labels.withColumn("draw", random_key("toxicity", settings.seed, "doc_id"))
    )

    train_labels = _sample_training_labels(doc_labels, settings)
    model = _fit_model(docs, doc_labels, train_labels, settings)
    score = frames.build_text_score_column(docs, model.score_texts).alias("score")
    scored = frames.assign_unique_ids(
        docs.select(frames.doc_id(), col("lang").cast("string"), score), "row_no"
    )

    holdout = scored.join(
        doc_labels.join(broadcast(train_labels), "doc_id", "anti"), "doc_id"
    )
    thresholds, global_threshold = calibrate_thresholds(holdout, settings.min_examples)
    threshold_lookup = thresholds.selectExpr("struct(lang) AS language", "threshold")
    return (
        join_lookup(
            scored.withColumn("language", struct("lang")),
            threshold_lookup,
            ["language"],
            ["row_no"],
            "left",
        )
        .select(
            "doc_id",
            "lang",
            "score",
            coalesce("threshold", lit(global_threshold)).alias("threshold"),
        )
        .withColumn("flagged", expr("score >= threshold"))
    )


def calibrate_thresholds(
    scored: DataFrame, min_examples: int
) -> tuple[DataFrame, float]:
    """Return the ``threshold`` for each ``lang`` with enough examples, and the global threshold.

    ``scored`` must have ``lang``, ``score`` and ``toxic``.
    """
    score_bin = least(floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1))
    counts = aggregate(
        scored.withColumn("step", score_bin),
        ["lang", "step"],
        "sum(toxic) AS n_toxic",
        "count(*) AS n",
    )
    counts = materialize(counts)
    global_counts = aggregate(
        counts, ["step"], "sum(n_toxic) AS n_toxic", "sum(n) AS n"
    ).withColumn("lang", lit(""))
    global_row = _best_thresholds(global_counts, min_examples).first()
    return _best_thresholds(counts, min_examples), (
        global_row.threshold if global_row else DEFAULT_THRESHOLD
    )


def _best_thresholds(counts: DataFrame, min_examples: int) -> DataFrame:
    """Return the highest threshold that maximizes F1 per language, placed midway between adjacent scores."""
    desc_window = "OVER (PARTITION BY lang ORDER BY step DESC)"
    candidates = counts.selectExpr(
        "lang",
        f"(step + lead(step + 1, 1, 0) {desc_window}) / {2 * THRESHOLD_STEPS} AS threshold",
        f"sum(n_toxic) {desc_window} AS caught",
        f"sum(n) {desc_window} AS flagged",
        "sum(n_toxic) OVER (PARTITION BY lang) AS all_toxic",
        "sum(n - n_toxic) OVER (PARTITION BY lang) AS all_clean",
    ).filter(f"least(all_toxic, all_clean) >= {min_examples}")
    return aggregate(
        candidates,
        ["lang"],
        "max(struct(caught / (flagged + all_toxic), threshold)).threshold AS threshold",
    )


def _sample_training_labels(
    doc_labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    eligible = doc_labels.filter(f"pmod(draw, {settings.calibrate_one_in}) > 0")
    max_toxic = settings.max_fit_rows // 4
    toxic = eligible.filter("toxic = 1").orderBy("draw").limit(max_toxic)
    non_toxic = (
        eligible.filter("toxic = 0")
        .orderBy("draw")
        .limit(settings.max_fit_rows - max_toxic)
    )
    return materialize(toxic.unionByName(non_toxic).drop("draw"))


def _fit_model(
    docs: DataFrame,
    doc_labels: DataFrame,
    train_labels: DataFrame,
    settings: ToxicitySettings,
) -> TextCnn:
    examples = (
        docs.select(frames.doc_id(), frames.text())
        .join(broadcast(train_labels), "doc_id")
        .distinct()
    )
    examples = examples.select(
        "text",
        "toxic",
        random_key("examples", settings.seed, "doc_id", "text").alias("draw"),
    )
    sample = frames.collect_sample(
        examples, octet_length("text"), settings.max_fit_rows, settings.max_fit_bytes
    )
    hashed_texts = []
    for batch in rebatch_by_text_size(sample.to_batches()):
        words, word_hashes = hash_words(batch["text"])
        hashed_texts += [
            word_hashes[:, words.codes[start:end]]
            for start, end in pairwise(words.offsets)
        ]
    (toxic_prior,) = doc_labels.selectExpr(
        "(count_if(toxic = 1) + 0.5D) / (count(*) + 2)"
    ).first()
    return TextCnn.fit(
        hashed_texts, sample["toxic"].to_numpy(), toxic_prior, settings.seed
    )
