"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear SVMs trained on hashed character n-grams. The
classifier for two closely related languages is trained on only those two, so its weights focus on
the features that distinguish them. Each classifier is fitted in its own task, on a bounded sample.

A binary classifier must pick one of its classes even if a text resembles neither. The model
therefore also learns which scripts its languages use, and letters in other scripts lower the score.
"""

import math
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.errors import DataQualityError
from outlay.llm.columns import PassthroughColumns, document_id, document_text
from outlay.llm.sampling import sampling_threshold, lot
from outlay.llm.scripts import script_shares
from outlay.llm.svm import SparseVector, fit_svm
from outlay.llm.tasks import ship_library, with_computed_columns
from outlay.session import run_concurrently
from outlay.sources.scratch import materialize

UNDETERMINED = "und"
# Just above 0.25, the score when both stages are at chance (0.5 * 0.5).
MIN_SCORE = 0.3
MAX_LANGUAGES = 300
MAX_MODEL_BYTES = 256 << 20
# ISO 639-1 codes by language family. Unlisted languages share one fallback family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms su tl",
}
_LETTER = r"\p{L}"
_OTHER_FAMILY = "other"
_MAX_NGRAM_LENGTH = 4
_CHARS_PER_BATCH = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Short texts are the hardest to classify, so augment each sample with fragments of this many words.
_FRAGMENT_WORDS = (2, 8)
# Maps a margin of 1 to a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training a language identification model.

    ``rows_per_class`` caps the training documents for each class of a binary classifier. A text
    counts as one row per ``bytes_per_row``, rounded up, which also bounds the sample size in bytes.
    Longer texts are sampled last so they cannot displace shorter ones, and are never truncated.

    A language uses a script if that script averages at least ``min_script_share`` of the letters in
    its sampled texts. This keeps a few quotations or mislabelled rows from adding a script.
    """

    rows_per_class: int = 1500
    feature_bits: int = 14
    cost: float = 4.0
    families: Mapping[str, str] = field(default_factory=lambda: FAMILIES)
    min_script_share: float = 0.05
    bytes_per_row: int = 32 << 10


@dataclass(frozen=True)
class OneVsOneGroup:
    """A set of classes, each a group of languages, with one binary classifier per pair."""

    classes: Sequence[Sequence[str]]
    first_machine: int

    @property
    def pairs(self) -> list[tuple[int, int]]:
        return list(combinations(range(len(self.classes)), 2))

    def winner(self, weights: np.ndarray, vector: SparseVector) -> tuple[int, float]:
        """Return the index and confidence of the class with the most votes.

        A class's minimum pairwise margin determines its confidence and breaks ties.
        """
        num_classes, (indices, values) = len(self.classes), vector
        group_weights = weights[
            self.first_machine : self.first_machine + math.comb(num_classes, 2)
        ]
        votes = [0] * num_classes
        min_margins = [math.inf] * num_classes
        for (pos_class, neg_class), margin in zip(
            self.pairs, (group_weights[:, indices] @ values).tolist()
        ):
            votes[pos_class if margin >= 0 else neg_class] += 1
            min_margins[pos_class] = min(min_margins[pos_class], margin)
            min_margins[neg_class] = min(min_margins[neg_class], -margin)
        best_class = max(range(num_classes), key=lambda i: (votes[i], min_margins[i]))
        return (
            best_class,
            (1 + math.tanh(_CONFIDENCE_SLOPE * min_margins[best_class] / 2)) / 2,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Family-level and within-family classifiers, with their weights and the known scripts."""

    families: OneVsOneGroup
    relatives: Sequence[OneVsOneGroup]
    weights: np.ndarray
    scripts: frozenset[str]

    @property
    def languages(self) -> list[str]:
        return sorted(
            language for family in self.families.classes for language in family
        )

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, skipping rows with no label or no letters.

        ``doc_id`` is used only for sampling. If no rows are usable, the model has no languages.
        """
        ship_library(docs.sparkSession)
        labelled_docs = docs.select(
            document_id().alias("doc_id"),
            document_text().alias("text"),
            F.col("lang").cast("string"),
        ).filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
        lang_counts = dict(
            labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        groups = _build_one_vs_one_groups(sorted(lang_counts), config.families)
        num_classifiers = sum(len(group.pairs) for group in groups)
        if (
            len(lang_counts) > MAX_LANGUAGES
            or 4 * num_classifiers << config.feature_bits > MAX_MODEL_BYTES
        ):
            raise DataQualityError(
                "Too many languages for one model, or too many in one family"
            )
        weights = np.zeros((num_classifiers, 1 << config.feature_bits), np.float32)
        if not lang_counts:
            return cls(groups[0], [], weights, frozenset())
        sample_df = materialize(
            draw_sample(labelled_docs, lang_counts, config), "sample"
        )
        classifiers, scripts = run_concurrently(
            docs.sparkSession,
            lambda: (
                _fit_classifiers(sample_df, groups, config).collect()
                if num_classifiers
                else []
            ),
            lambda: _find_used_scripts(sample_df, config.min_script_share),
        )
        for classifier_id, weight_bytes in classifiers:
            weights[classifier_id] = np.frombuffer(weight_bytes, np.float32)
        return cls(groups[0], groups[1:], weights, scripts)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` columns, using the full ``text`` as the only input.

        The score is the product of both stages' confidences (0.5 each at chance) and the fraction
        of letters in a known script. Null text, text with no letters, and any text scored by a
        model with no languages get ``und`` and 0. All rows and columns are preserved, except that
        existing ``lang_pred`` and ``score`` columns are replaced.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> list[pa.Array]:
            languages, scores = zip(
                *map(broadcast_model.value.identify, texts.to_pylist())
            )
            return [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]

        return with_computed_columns(
            docs, document_text(), predict_batch, "lang_pred string, score double"
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Keep documents with a positive score of at least ``min_score``, preserving all columns.

        A model with no languages drops only texts that contain no letters.
        """
        if not self.relatives:
            return docs.filter(document_text().rlike(_LETTER))
        passthrough = PassthroughColumns(docs)
        predictions = self.predict(passthrough.set_aside(text=F.col("text")))
        is_identified = (F.col("score") > 0) & (F.col("score") >= min_score)
        return passthrough.restore(predictions.filter(is_identified))

    def identify(self, text: str) -> tuple[str, float]:
        """Return the predicted language and score for a single text."""
        shares = script_shares(text)
        if not self.relatives or not shares:
            return UNDETERMINED, 0.0
        known_script_share = min(
            math.fsum(shares[script] for script in shares.keys() & self.scripts), 1.0
        )
        vector = ngram_vector(text, self.weights.shape[1].bit_length() - 1)
        family_index, family_confidence = self.families.winner(self.weights, vector)
        lang_index, lang_confidence = self.relatives[family_index].winner(
            self.weights, vector
        )
        return (
            self.families.classes[family_index][lang_index],
            known_script_share * family_confidence * lang_confidence,
        )


def draw_sample(
    labelled_docs: DataFrame, lang_counts: Mapping[str, int], config: TrainingConfig
) -> DataFrame:
    """Draw a training sample stratified by language, given the row count of each language.

    A row uses one or more slots of its language's quota, and ``rank`` is the first of those slots.
    """
    threshold = [
        sampling_threshold(config.rows_per_class, count)
        for count in lang_counts.values()
    ]
    threshold = F.map_from_arrays(F.lit(list(lang_counts)), F.lit(threshold))[
        F.col("lang")
    ]
    slots = F.ceil(F.octet_length("text") / config.bytes_per_row)
    lang_window = Window.partitionBy("lang").orderBy(slots, lot())
    cumulative_slots = F.sum(slots).over(
        lang_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked_docs = labelled_docs.filter(lot() < threshold).withColumn(
        "rank", cumulative_slots - slots + 1
    )
    return ranked_docs.filter(F.col("rank") <= config.rows_per_class)


def ngram_vector(text: str, feature_bits: int) -> SparseVector:
    """Return the square roots of a text's relative n-gram frequencies as a hashed unit vector.

    Case is ignored, and any character other than a letter or combining mark is a word separator.
    """
    counts = np.zeros(1 << feature_bits, np.int64)
    for start in range(0, len(text), _CHARS_PER_BATCH):
        chunk = f" {text[start : start + _CHARS_PER_BATCH]} "
        code_points = _build_lowercase_table().take(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        )
        code_points = code_points[
            np.append(True, code_points[1:] | code_points[:-1] > 0)
        ]
        ngram_hashes = [code_points * _HASH_MULTIPLIER]
        for length in range(1, _MAX_NGRAM_LENGTH):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] + code_points[length:] + length)
                * _HASH_MULTIPLIER
            )
        ngram_hashes[0] = ngram_hashes[0][code_points > 0]
        counts += np.bincount(
            np.concatenate(ngram_hashes) >> (32 - feature_bits), minlength=len(counts)
        )
    indices = np.flatnonzero(counts > 0)
    frequencies = counts[indices] / max(counts.sum(), 1)
    return indices.astype(np.min_scalar_type(len(counts) - 1)), np.sqrt(
        frequencies, dtype=np.float32
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table mapping letters and marks to lowercase, and the rest to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for character in map(chr, range(len(table))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


def _build_one_vs_one_groups(
    languages: Sequence[str], families: Mapping[str, str]
) -> list[OneVsOneGroup]:
    family_by_language = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in languages:
        languages_by_family.setdefault(
            family_by_language.get(language, _OTHER_FAMILY), []
        ).append(language)
    groups = [OneVsOneGroup(list(languages_by_family.values()), 0)]
    for family_languages in languages_by_family.values():
        classifier_offset = groups[-1].first_machine + len(groups[-1].pairs)
        groups.append(
            OneVsOneGroup(
                [[language] for language in family_languages], classifier_offset
            )
        )
    return groups


def _entries(groups: Sequence[OneVsOneGroup], rows_per_class: int) -> Iterator[tuple]:
    """Yield (language, classifier id, label sign, row quota) for each classifier's languages."""
    for group in groups:
        for classifier_id, pair in enumerate(group.pairs, group.first_machine):
            for sign, class_index in zip((1, -1), pair):
                for language in group.classes[class_index]:
                    quota = math.ceil(rows_per_class / len(group.classes[class_index]))
                    yield language, classifier_id, sign, quota


def _find_used_scripts(sample_df: DataFrame, min_share: float) -> frozenset[str]:
    def find_language_scripts(sample: pa.Table) -> pa.Table:
        share_totals = Counter()
        for text in sample["text"]:
            share_totals.update(script_shares(text.as_py()))
        used_scripts = [
            script
            for script, total in share_totals.items()
            if total >= min_share * len(sample)
        ]
        return pa.table({"script": pa.array(used_scripts, pa.string())})

    scripts_df = sample_df.groupBy("lang").applyInArrow(
        find_language_scripts, "script string"
    )
    return frozenset(row.script for row in scripts_df.collect())


def _fit_classifiers(
    sample_df: DataFrame, groups: Sequence[OneVsOneGroup], config: TrainingConfig
) -> DataFrame:
    column_names = ["lang", "machine", "sign", "quota"]
    assignments = pa.table(
        list(zip(*_entries(groups, config.rows_per_class))), column_names
    )
    training_df = sample_df.join(
        sample_df.sparkSession.createDataFrame(assignments), "lang"
    ).filter("rank <= quota")

    def fit_classifier(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("lang", "ascending"), ("rank", "ascending")])
        vectors, labels = [], []
        for text, label in zip(sample["text"], sample["sign"].to_pylist()):
            for example in _augment_with_fragments(text.as_py()):
                vectors.append(ngram_vector(example, config.feature_bits))
                labels.append(label)
        weights = fit_svm(
            vectors, np.array(labels), 1 << config.feature_bits, config.cost
        )
        weight_bytes = [weights.astype(np.float32).tobytes()]
        return pa.table({"machine": sample["machine"][:1], "weights": weight_bytes})

    num_classifiers = sum(len(group.pairs) for group in groups)
    by_classifier = training_df.withColumn("machine", F.col("machine").cast("int"))
    by_classifier = by_classifier.repartitionById(num_classifiers, "machine").groupBy(
        "machine"
    )
    return by_classifier.applyInArrow(fit_classifier, "machine int, weights binary")


def _augment_with_fragments(text: str) -> Iterator[str]:
    yield text
    words = text.split()
    for length in _FRAGMENT_WORDS:
        if len(words) > length:
            start = len(text) * length % (len(words) - length)
            yield " ".join(words[start : start + length])
