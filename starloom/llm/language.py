"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled texts. The weights are fitted by FTRL with an
elastic-net penalty on a bounded sample of each language. A tenth of that sample is held out to
calibrate the predicted probabilities by temperature scaling (Guo et al., 2017). Inference is a
single pass over whole texts, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import HASH_BASE, sizes_to_offsets
from starloom.llm.execution import (
    ColumnBatch,
    map_batches,
    slice_batches,
    store,
    distribute_library,
)
from starloom.llm.ftrl import (
    FtrlConfig,
    LinearModel,
    SparseRows,
    in_hash_sample,
    softmax,
)
from starloom.llm.units import Units, decode_texts
from starloom.storage.scratch import scratch_scope

UNDETERMINED = "und"
DEFAULT_TRAINING_CONFIG = FtrlConfig(
    alpha=2.0, beta=0.1, l1=0.01, l2=0.01, epochs=2, shard_bytes=4 << 20
)
MAX_LANGUAGES = 1000
_FEATURE_BITS = 19
_MULTIPLIER = np.uint32(HASH_BASE >> 32)
_CALIBRATION_FRACTION = 0.1
_TEMPERATURES = np.geomspace(0.05, 20, 121)
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """A calibrated language identification model.

    Its size is bounded by the hash space and the number of weights, regardless of corpus size.
    """

    languages: tuple[str, ...]
    inverse_frequencies: np.ndarray
    classifier: LinearModel
    temperature: float = 1.0

    def logits(self, characters: Units) -> np.ndarray:
        return self.classifier.logits(_tf_idf(characters, self.inverse_frequencies))

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its calibrated probability."""
        characters = _normalize_characters(texts)
        probs = softmax(self.logits(characters) / self.temperature)
        letter_cumsum = sizes_to_offsets(np.strings.isalpha(characters.data.view("U1")))
        is_determined = (np.diff(letter_cumsum[characters.offsets]) > 0) & bool(
            self.languages
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        predictions = labels.take(
            np.where(is_determined, probs.argmax(axis=1), len(self.languages))
        )
        scores = np.where(is_determined, probs.max(axis=1), 0.0)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame,
    texts_per_language: int = 10_000,
    training: FtrlConfig = DEFAULT_TRAINING_CONFIG,
) -> LanguageModel:
    """Train a model on the rows where both ``text`` and ``lang`` are non-null.

    Each language is downsampled to roughly ``texts_per_language`` texts at most, and the sample is
    deduplicated. Without labelled rows, the model has no languages. Raises ``ValueError`` if there
    are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = docs.select(
        docs["text"].cast("string"), docs["lang"].cast("string")
    ).dropna()
    lang_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )
    languages = tuple(sorted(lang_counts))
    idf = _compute_idf(labelled, sum(lang_counts.values()))

    label = (
        F.array_position(F.lit(list(languages)).cast("array<string>"), F.col("lang"))
        - 1
    )
    fractions = F.lit(
        [texts_per_language / lang_counts[lang] for lang in languages]
    ).cast("array<double>")
    indexed = labelled.select("text", label.cast("int").alias("label"))
    sampled = indexed.where(in_hash_sample("text", F.get(fractions, "label"), "sample"))
    is_holdout = in_hash_sample("text", _CALIBRATION_FRACTION, "calibration")
    with scratch_scope():
        examples = store(sampled.distinct())
        classifier = training.fit(
            examples.where(~is_holdout),
            lambda texts: _tf_idf(_normalize_characters(texts), idf),
            outputs=max(len(languages), 1),
        )
        model = LanguageModel(languages, idf, classifier)
        return replace(
            model, temperature=_fit_temperature(model, examples.where(is_holdout))
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the calibrated probability) for each row.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if
    the model has no languages.
    """
    prediction = _predict_language(docs.sparkSession, model, docs["text"])
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, preserving all columns.

    Texts without letters are always dropped. A model with no languages keeps all other rows.
    """
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    prediction = _predict_language(docs.sparkSession, model, docs["text"])
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, text: Column
) -> Column:
    distribute_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language_udf(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [broadcast_model.value.predict(batch["text"]) for batch in batches]
        )

    return predict_language_udf(text.cast("string"))


def _normalize_characters(texts: pa.Array) -> Units:
    """Return space-padded, lowercase code points, with ASCII non-letters replaced by spaces."""
    padded = [f" {text.lower()} " for text in decode_texts(texts)]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    keep_mask = (codes > 127) | ((codes >= ord("a")) & (codes <= ord("z")))
    return Units(
        np.where(keep_mask, codes, _SPACE),
        sizes_to_offsets(np.fromiter(map(len, padded), int)),
    )


def _count_ngrams(characters: Units) -> SparseRows:
    """Count the hashed character unigrams, bigrams and trigrams of each text.

    Every text starts and ends with a space, so an n-gram that crosses a text boundary only picks up
    a space. Batch slices are small enough to pack the row and feature indices into 32 bits.
    """
    codes = np.pad(characters.data, 1, constant_values=_SPACE)
    text_count = len(characters.sizes)
    row_bits = np.repeat(
        np.arange(text_count, dtype=np.uint32) << _FEATURE_BITS, characters.sizes
    )
    hashes, keys = np.uint32(0), []
    for shifted_codes in (codes[1:-1], codes[:-2], codes[2:]):
        hashes = (hashes + shifted_codes) * _MULTIPLIER
        keys.append(row_bits | hashes >> (32 - _FEATURE_BITS))
    return SparseRows.counting(text_count, np.concatenate(keys), _FEATURE_BITS)


def _tf_idf(characters: Units, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized TF-IDF vectors with sublinear term frequency scaling."""
    ngrams = _count_ngrams(characters)
    values = (1 + np.log(ngrams.values)) * idf[ngrams.features]
    norms = np.sqrt(ngrams.sum_by_row(values**2)).astype(np.float32)
    return ngrams._replace(values=values / np.repeat(norms, np.diff(ngrams.offsets)))


def _compute_idf(labelled: DataFrame, text_count: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        totals = np.zeros(1 << _FEATURE_BITS, np.int64)
        for batch in slice_batches(batches):
            np.add.at(
                totals, _count_ngrams(_normalize_characters(batch["text"])).features, 1
            )
        feature_ids = np.flatnonzero(totals)
        yield {"feature": feature_ids, "texts": totals[feature_ids]}

    counts = map_batches(
        labelled.select("text"), count_doc_frequencies, "feature int, texts bigint"
    )
    table = counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    doc_frequencies = np.zeros(1 << _FEATURE_BITS)
    doc_frequencies[table["feature"].to_numpy()] = table["texts"].to_numpy()
    return (1 + np.log((1 + text_count) / (1 + doc_frequencies))).astype(np.float32)


def _fit_temperature(model: LanguageModel, examples: DataFrame) -> float:
    """Return the temperature that minimizes log loss, or 1 if there is nothing to calibrate.

    As in Platt scaling, the targets are smoothed to allow for one more error than was observed.
    Otherwise a model with no holdout errors would become overconfident.
    """
    example_count = examples.count()
    if len(model.languages) < 2 or not example_count:
        return 1.0
    compute_losses = partial(
        _compute_log_losses, model=model, doubt=1 / (example_count + 2)
    )
    losses = map_batches(examples, compute_losses, "temperature double, loss double")
    totals = losses.groupBy("temperature").agg(F.sum("loss").alias("loss"))
    return totals.orderBy("loss", "temperature").first().temperature


def _compute_log_losses(
    batches: Iterator[pa.RecordBatch], model: LanguageModel, doubt: float
) -> Iterator[ColumnBatch]:
    smoothed_targets = (1 - doubt) * np.eye(len(model.languages)) + doubt / len(
        model.languages
    )
    for batch in slice_batches(batches):
        scaled_logits = (
            model.logits(_normalize_characters(batch["text"]))
            / _TEMPERATURES[:, None, None]
        )
        neg_log_probs = (
            np.logaddexp.reduce(scaled_logits, axis=2, keepdims=True) - scaled_logits
        )
        losses = (neg_log_probs * smoothed_targets[batch["label"].to_numpy()]).sum(
            axis=(1, 2)
        )
        yield {"temperature": _TEMPERATURES, "loss": losses}
