"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share their slots, and a slot holds one
bit per language, so two lookups and an AND give all languages that contain an n-gram. The predicted language
is the one with the highest hit rate after correcting for expected false positives.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from medtally.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_byte_buffer,
    mix64,
    to_struct_array,
    iter_text_slices,
)
from medtally.llm.frames import (
    Workspace,
    cache_per_worker,
    map_text_batches,
    sanitized_text,
    with_struct_fields,
)

UNDETERMINED = "und"

_BLOCK_LETTERS = 1 << 16
_BITS_OF_MASK = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters for ``languages``. Bit b of ``planes[p, slot]`` belongs to language 8 * p + b."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    planes: np.ndarray

    @property
    def slot_bits(self) -> int:
        return self.planes.shape[1].bit_length() - 1

    def false_positive_rates(self) -> np.ndarray:
        """Return, per language, the probability that both slots are set for an n-gram that was never added."""
        set_bit_counts = [
            np.count_nonzero(self.planes[i // 8] & (1 << i % 8))
            for i in range(len(self.languages))
        ]
        return (np.array(set_bit_counts) / self.planes.shape[1]) ** 2


def train_language_model(
    docs: DataFrame,
    docs_per_language: int = 1000,
    orders: tuple[int, ...] = (2, 3, 4, 5),
    slot_bits: int = 21,
    min_frequency_ratio: float = 0.125,
) -> LanguageModel:
    """Build the filters from the ``text`` and ``lang`` of at most ``docs_per_language`` documents per language.

    An n-gram is added to a language's filter if its relative frequency there is at least ``min_frequency_ratio``
    times its highest in any language. This removes noise from quotations and mislabelled documents. Rows without
    a ``lang`` or a text contribute no n-grams, and without labelled rows the model has no languages. The model
    uses ``2 ** slot_bits`` bits per language.
    """
    labelled = docs.filter(col("lang").isNotNull())
    doc_counts = dict(sorted(labelled.groupBy("lang").count().collect()))
    planes = np.zeros((-(-len(doc_counts) // 8), 1 << slot_bits), np.uint8)
    if doc_counts:
        with Workspace(docs.sparkSession) as workspace:
            ngram_counts = workspace.save(
                _count_ngrams(
                    _sample_per_language(labelled, doc_counts, docs_per_language),
                    orders,
                )
            )
            filter_words = _build_bloom_filter_words(
                _filter_frequent_ngrams(ngram_counts, min_frequency_ratio), slot_bits
            ).toArrow()
        planes.reshape(-1).view("<i8")[filter_words["word"].to_numpy()] = filter_words[
            "bits"
        ].to_numpy()
    return LanguageModel(tuple(doc_counts), orders, planes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from each full text independently, and ``score``, its corrected n-gram hit rate.

    A text without letters gets ``und`` with score 0, as does every text if the model has no languages. Ties are
    broken alphabetically.
    """
    return with_struct_fields(docs, _predict_language(docs.sparkSession, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Keep rows predicted to be in a ``wanted`` language (default: any in the model) with at least ``min_score``.

    Texts without letters are dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    wanted = list(model.languages if wanted is None else wanted)
    prediction = _predict_language(docs.sparkSession, model)
    return docs.filter(
        prediction.lang_pred.isin(wanted) & (prediction.score >= min_score)
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    get_lookup_tables = cache_per_worker(
        spark, lambda: (_build_letter_table(), model.false_positive_rates())
    )
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> pa.Array:
        is_letter, false_positive_rates = get_lookup_tables()
        code_points, offsets = _to_normalized_code_points(texts, is_letter)
        scores = (
            _compute_hit_rates(code_points, offsets, model) - false_positive_rates
        ) / np.maximum(1 - false_positive_rates, 1e-9)
        # A text without letters normalizes to one space. The extra "und" column is the argmax only for those texts.
        scores = np.column_stack(
            [scores, np.where(np.diff(offsets) > 1, -np.inf, np.inf)]
        )
        best_scores = np.nan_to_num(scores.max(axis=1), posinf=0).clip(0, 1)
        return to_struct_array(
            lang_pred=labels.take(scores.argmax(axis=1)), score=best_scores
        )

    return map_text_batches(
        predict_batch, "struct<lang_pred: string, score: double>", sanitized_text()
    )


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` texts per language by hash. Only about twice that many are shuffled."""
    language_index = array_position(lit(list(doc_counts)), col("lang")).cast("int") - 1
    sample_key = pmod(xxhash64("doc_id", "text"), lit(1 << 53)) / (1 << 53)
    sampled = labelled.select(
        language_index.alias("language"),
        sample_key.alias("draw"),
        sanitized_text().alias("text"),
    )
    sampled = sampled.filter(
        col("draw")
        < lit([2 * limit / count for count in doc_counts.values()])[col("language")]
    )
    rank = row_number().over(Window.partitionBy("language").orderBy("draw"))
    num_partitions = labelled.sparkSession.sparkContext.defaultParallelism
    return (
        sampled.withColumn("place", rank)
        .filter(col("place") <= limit)
        .repartition(num_partitions, "place")
    )


def _count_ngrams(sample: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    get_letter_table = cache_per_worker(sample.sparkSession, _build_letter_table)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["language"]):
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["language"], language))
                ):
                    for hashes, _, within_text in _iter_ngram_hashes(
                        *_to_normalized_code_points(texts, get_letter_table()), orders
                    ):
                        ngrams, counts = np.unique(
                            hashes[within_text].view(np.int64), return_counts=True
                        )
                        languages = pa.repeat(language, len(ngrams))
                        yield pa.record_batch(
                            {"language": languages, "gram": ngrams, "uses": counts}
                        )

    partial_counts = sample.select("language", "text").mapInArrow(
        count_partition, "language int, gram bigint, uses bigint"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))


def _filter_frequent_ngrams(
    ngram_counts: DataFrame, min_frequency_ratio: float
) -> DataFrame:
    totals = ngram_counts.groupBy("language").agg(F.sum("uses").alias("total"))
    rates = ngram_counts.join(broadcast(totals), "language").withColumn(
        "rate", col("uses") / col("total")
    )
    rates = rates.withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
    return rates.filter(col("rate") >= min_frequency_ratio * col("highest"))


def _build_bloom_filter_words(ngrams: DataFrame, slot_bits: int) -> DataFrame:
    """Return the index and ``bits`` of the filters' nonzero 64-bit words. Each word holds eight slots of one plane."""
    slots = [
        shiftrightunsigned("gram", shift) % (1 << slot_bits)
        for shift in _slot_shifts(slot_bits)
    ]
    word_bits = ngrams.select(
        "language", explode(array(*slots)).alias("slot")
    ).selectExpr(
        f"((language DIV 8) * {1 << slot_bits} + slot) DIV 8 AS word",
        "shiftleft(1L, CAST(slot % 8 * 8 + language % 8 AS int)) AS bit",
    )
    return word_bits.groupBy("word").agg(bit_or("bit").alias("bits"))


def _slot_shifts(slot_bits: int) -> tuple[int, int]:
    """Return the shifts that extract an n-gram's two slots: the top ``slot_bits`` bits of its hash, then the next."""
    return 64 - slot_bits, 64 - 2 * slot_bits


def _compute_hit_rates(
    code_points: np.ndarray, offsets: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Return, per text and language, the fraction of n-grams found in the language's filter."""
    mask_counts = np.zeros((len(model.planes), (len(offsets) - 1) * 256))
    for hashes, text_ids, within_text in _iter_ngram_hashes(
        code_points, offsets, model.orders
    ):
        slot_mask = (1 << model.slot_bits) - 1
        first_slots, second_slots = (
            (hashes.view(np.int64) >> shift) & slot_mask
            for shift in _slot_shifts(model.slot_bits)
        )
        for plane, plane_counts in zip(model.planes, mask_counts):
            block_counts = np.bincount(
                (
                    (text_ids - text_ids[0]) * 256
                    + (plane.take(first_slots) & plane.take(second_slots))
                )[within_text]
            )
            plane_counts[text_ids[0] * 256 :][: len(block_counts)] += block_counts
    mask_counts = mask_counts.reshape(len(model.planes), len(offsets) - 1, 256)
    rates = (mask_counts @ _BITS_OF_MASK) / np.maximum(
        mask_counts.sum(axis=2, keepdims=True), 1
    )
    return rates.transpose(1, 0, 2).reshape(len(offsets) - 1, -1)[
        :, : len(model.languages)
    ]


def _build_letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))


def _to_normalized_code_points(
    texts: pa.Array, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words surrounded by spaces; return the concatenated code points and text offsets."""
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(
        space, pc.utf8_lower(texts), space, pa.scalar("", texts.type)
    )
    code_points = np.frombuffer(
        str(to_byte_buffer(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    starts = lengths_to_offsets(pc.utf8_length(padded).to_numpy())[:-1]
    letter_mask = is_letter.take(code_points)
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask[starts] = True
    return np.where(letter_mask, code_points, ord(" "))[keep_mask], lengths_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )


def _iter_ngram_hashes(
    code_points: np.ndarray, offsets: np.ndarray, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per block and order, the n-gram hashes, their text indices and a mask of those within a single text."""
    all_text_ids = offsets_to_segment_ids(offsets)
    for start in range(0, len(code_points), _BLOCK_LETTERS):
        block = slice(start, start + _BLOCK_LETTERS + max(orders) - 1)
        block_points = code_points[block].astype(np.uint64)
        text_ids = all_text_ids[block]
        hashes = np.zeros(_BLOCK_LETTERS, np.uint64)
        for order in range(1, min(max(orders), len(block_points)) + 1):
            ngram_ends = slice(order - 1, order - 1 + _BLOCK_LETTERS)
            count = len(block_points[ngram_ends])
            hashes = mix64(hashes[:count] + block_points[ngram_ends])
            if order in orders:
                yield hashes * GOLDEN_RATIO_64, text_ids[:count], text_ids[
                    :count
                ] == text_ids[ngram_ends]
