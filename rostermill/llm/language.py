"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalised TF-IDF vector of hashed character n-grams. Each language
is modelled by a few spherical k-means centroids, so it can cover dissimilar spellings or
registers. A text is rejected when its similarity to the nearest centroid is well below the
baseline for that language and text size. The threshold depends on size because short texts have
low similarity to every centroid.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostermill.core.literals import create_literal_df
from rostermill.core.scratch import materialize
from rostermill.llm.tasks import map_groups, map_texts

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 16
NUM_FEATURES = 2**FEATURE_BITS

# Each centroid takes 256 KB, so this limits how much data is collected and broadcast.
MAX_CENTROIDS = 1024

_CHARACTERS_AT_ONCE = 1_000_000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_CENTROID = 10
_KMEANS_ITERATIONS = 8
# Fraction of training texts that fall below their language's baseline similarity.
_OUTLIER_QUANTILE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model returned by ``fit_languages``.

    Attributes:
        idf: the inverse document frequency of each feature.
        languages: the language of each centroid, in ascending order.
        centroids: a matrix with one unit-length column per centroid.
        floors: the minimum accepted cosine similarity, indexed by centroid and by the bit length
            of the text's distinct feature count.
    """

    idf: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    floors: np.ndarray


def fit_languages(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_per_language: int = 500,
    centroids_per_language: int = 4,
    strictness: float = 0.7,
) -> LanguageModel:
    """Fit a model on the full text of up to ``sample_per_language`` rows per language.

    Rows with a null label or no letters are ignored, and texts are deduplicated. Sampling is
    based on a hash of the text, so it does not depend on partitioning or on other columns.
    If there are no valid rows, the model has no languages.

    Args:
        strictness: the rejection threshold, as a fraction of the baseline similarity for texts
            of the same size.
    """
    rows = labelled.select(
        F.col(label).cast("string").alias("label"), F.col(text).alias("text")
    )
    valid_rows = rows.filter(F.isnotnull("label") & F.col("text").rlike(r"\p{L}"))
    sample = _sample_texts(
        valid_rows, sample_per_language, MAX_CENTROIDS // centroids_per_language
    )

    features = map_texts(
        "text", lambda texts: (_count_ngrams(t)[0] for t in texts), "array<int>"
    )
    counts = (
        sample.select(F.explode(features).alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
    )
    doc_frequency = np.zeros(NUM_FEATURES)
    doc_frequency[counts["feature"].to_numpy()] = counts["count"].to_numpy()
    idf = (np.log((1 + sample.count()) / (1 + doc_frequency)) + 1).astype(np.float32)

    fit = partial(_fit_language, idf, centroids_per_language)
    schema = (
        "label string, number int, centroid binary, mean binary, usual array<double>"
    )
    fitted = sorted(
        map_groups(sample, ["label"], fit, schema, [F.xxhash64("text")]).collect()
    )
    fitted = _drop_mislabelled_centroids(fitted)
    centroids = np.array(
        [np.frombuffer(row.centroid, np.float32) for row in fitted], np.float32
    )
    thresholds = strictness * np.array([row.usual for row in fitted])
    languages = tuple(row.label for row in fitted)
    return LanguageModel(
        idf, languages, centroids.reshape(-1, NUM_FEATURES).T.copy(), thresholds
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity ``score`` and a ``rejected`` flag to each row.

    Each row is classified independently on its full text, without a shuffle. ``lang_pred`` is the
    nearest language even for a rejected text, with ties going to the first in sort order.
    A text that is null or has no letters gets ``und``, scores 0 and is rejected. A model with no
    languages also predicts ``und``, but does not reject texts that contain letters. All rows are
    preserved, including duplicates. Existing columns with the three output names are overwritten;
    all others are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: Iterator[str]) -> Iterator[tuple[str, float, bool]]:
        return map(partial(_predict, LanguageModel(**broadcast_model.value)), texts)

    output_cols = ("lang_pred", "score", "rejected")
    prediction = map_texts(
        text, predict, "lang_pred string, score double, rejected boolean"
    )
    scored = docs.withColumn("lang_pred", prediction)
    return scored.withColumns({name: F.col("lang_pred")[name] for name in output_cols})


def _sample_texts(rows: DataFrame, size: int, max_languages: int) -> DataFrame:
    """Sample the lowest-hash distinct texts per label, prefiltering before any text is shuffled."""
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    counts = (
        hashed.groupBy("label")
        .agg(F.approx_count_distinct("hash"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")
    rates = [(label, 2 * size / count) for label, count in counts]
    rates = create_literal_df(rows.sparkSession, rates, "label string, share double")
    sampled = hashed.join(F.broadcast(rates), "label").filter(
        "hash / pow(2, 64) + 0.5 <= share"
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    ranked = (
        sampled.select("label", "hash", "text").distinct().withColumn("place", rank)
    )
    return materialize(ranked.filter(F.col("place") <= size).select("label", "text"))


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-gram indices and counts. Each run of non-letters is treated as one space."""
    counts = np.zeros(NUM_FEATURES, np.int32)
    for start in range(0, len(text), _CHARACTERS_AT_ONCE):
        padded = f" {text[start : start + _CHARACTERS_AT_ONCE].lower()} "
        codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        is_letter = np.char.isalpha(codes.view("<U1"))
        if not is_letter.any():
            continue
        codes = np.where(is_letter, codes, ord(" "))[
            is_letter | np.append(True, is_letter[:-1])
        ]
        hashes = np.zeros(len(codes) + 1, np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ codes[offset:]) * _HASH_MULTIPLIER
            np.add.at(
                counts, (hashes >> (32 - FEATURE_BITS)).astype(np.intp), np.int32(1)
            )
    features = np.flatnonzero(counts > 0)
    return features, counts[features]


def _compute_tfidf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and L2-normalised TF-IDF weights."""
    features, counts = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / (np.linalg.norm(weights) or 1)


def _predict(model: LanguageModel, text: str) -> tuple[str, float, bool]:
    features, weights = _compute_tfidf(text, model.idf)
    if not (len(features) and model.languages):
        return UNDETERMINED, 0.0, not len(features)
    similarities = weights @ model.centroids.take(features, axis=0)
    best = similarities.argmax()
    rejected = similarities[best] < model.floors[best, len(features).bit_length()]
    return model.languages[best], min(1.0, float(similarities[best])), bool(rejected)


def _fit_language(
    idf: np.ndarray, most_centroids: int, label: tuple[str], rows: Iterator[tuple]
) -> Iterator[tuple]:
    texts = [text for [text] in rows]
    vectors = [_compute_tfidf(text, idf) for text in texts]
    thresholds = _compute_similarity_thresholds(texts, vectors, idf)
    mean = _l2_normalize(_sum(vectors))
    num_centroids = min(most_centroids, max(1, len(texts) // _TEXTS_PER_CENTROID))
    for index, centroid in enumerate(_fit_spherical_kmeans(vectors, num_centroids)):
        yield *label, index, centroid.tobytes(), mean.tobytes(), thresholds


def _fit_spherical_kmeans(vectors: list[tuple], count: int) -> list[np.ndarray]:
    """Run spherical k-means, initialising clusters by ranking texts on similarity to the mean."""
    mean = _sum(vectors)
    ranks = np.argsort(
        [-weights @ mean[features] for features, weights in vectors]
    ).argsort()
    labels = ranks * count // len(vectors)
    for _ in range(_KMEANS_ITERATIONS):
        clusters = (
            [vectors[i] for i in np.flatnonzero(labels == c)] for c in np.unique(labels)
        )
        centroids = np.stack(
            [_l2_normalize(_sum(cluster)) for cluster in clusters], axis=1
        )
        labels = np.array(
            [(w @ centroids.take(f, axis=0)).argmax() for f, w in vectors]
        )
    sizes = np.bincount(labels, minlength=centroids.shape[1])
    # Drop small clusters: a centroid of a few outliers would make the model accept similar texts.
    return list(centroids.T[sizes >= min(_TEXTS_PER_CENTROID, sizes.max())])


def _compute_similarity_thresholds(
    texts: list[str], vectors: list[tuple], idf: np.ndarray
) -> list[float]:
    """Return a low quantile of text prefixes' similarity to the leave-one-out mean, by size."""
    total = _sum(vectors)
    similarities = [[] for _ in range(FEATURE_BITS + 2)]
    for text, vector in zip(texts, vectors):
        leave_one_out_mean = _l2_normalize(total - _sum([vector]))
        prefix_lengths = (2**power for power in range(1, len(text).bit_length()))
        for features, weights in [
            vector,
            *(_compute_tfidf(text[:n], idf) for n in prefix_lengths),
        ]:
            similarities[len(features).bit_length()].append(
                weights @ leave_one_out_mean[features]
            )
    thresholds = [0.0]
    for bucket in similarities[1:]:
        thresholds.append(
            float(np.quantile(bucket, _OUTLIER_QUANTILE)) if bucket else thresholds[-1]
        )
    return np.minimum.accumulate(thresholds[::-1])[::-1].tolist()


def _drop_mislabelled_centroids(fitted: list) -> list:
    """Drop centroids nearest to another language's mean, unless that leaves their language none."""
    means = {row.label: np.frombuffer(row.mean, np.float32) for row in fitted}

    def matches_label(row: tuple) -> bool:
        centroid = np.frombuffer(row.centroid, np.float32)
        return max(means, key=lambda label: means[label] @ centroid) == row.label

    matches = list(map(matches_label, fitted))
    valid_labels = {row.label for row, valid in zip(fitted, matches) if valid}
    return [
        row
        for row, valid in zip(fitted, matches)
        if valid or row.label not in valid_labels
    ]


def _sum(vectors: list[tuple]) -> np.ndarray:
    total = np.zeros(NUM_FEATURES, np.float32)
    for features, weights in vectors:
        total[features] += weights
    return total


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or 1)
