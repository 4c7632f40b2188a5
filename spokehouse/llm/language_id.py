"""Identify languages in two steps: first the family, then the language within that family.

Families are easy to separate, but closely related languages differ in only a few features. Each
pair within a family therefore gets a dedicated linear support vector machine (SVM). In the second
step, a text is only scored by the classifiers of its predicted family.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from spokehouse.llm import tasks
from spokehouse.llm.language_model import (
    UNDETERMINED,
    SparseFeatures,
    LanguageModel,
    OneVsOneClassifier,
    features_of,
    fit_linear_svm,
)
from spokehouse.sources.tables import ScratchCopy, materialize

# Groups of easily confused languages, by ISO 639-1 code.
_LANGUAGES_BY_FAMILY = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "turkic": "az kk ky tk tr tt uz",
    "indo-iranian": "bn fa hi mr ne ps ur",
    "malayic": "id ms",
}
FAMILY_BY_LANGUAGE = {
    code: family
    for family, codes in _LANGUAGES_BY_FAMILY.items()
    for code in codes.split()
}

# Training data is augmented with snippets of these lengths, in characters, from each full text.
_SNIPPET_LENGTHS = (12, 40, 160)
# Limits the broadcast size: every task receives all classifiers, at 128 KB each.
_MAX_CLASSIFIERS = 2000
_EXAMPLES_SCHEMA = "examples array<struct<indices: binary, values: binary>>"


def has_letter(text_col: str) -> Column:
    """Check whether the text contains a Unicode letter, which language identification requires."""
    return tasks.column(text_col).rlike(r"\p{L}")


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    families: Mapping[str, str] = FAMILY_BY_LANGUAGE,
    texts_per_language: int = 800,
) -> LanguageModel:
    """Train a language identifier on labelled rows, fitting each classifier in a separate task.

    Args:
        docs: Training data. Rows without a label or without a letter are ignored, and texts are
            deduplicated. If no rows remain, the model always predicts ``und``.
        text_col: Name of the text column.
        lang_col: Name of the language label column.
        families: Mapping from language to family. An unlisted language forms its own family.
        texts_per_language: Maximum sample size per language. Texts with the lowest hashes are
            selected, so the sample is independent of row order and partitioning.

    Raises:
        ValueError: If the labels require over 2,000 classifiers (roughly 60 unrelated languages).
            Several hundred languages are supported when grouped into families.
    """
    labelled_df = docs.select(
        tasks.column(lang_col).cast("string").alias("lang"),
        tasks.sanitize_text(text_col).alias("text"),
    ).filter((col("lang") != UNDETERMINED) & has_letter("text"))
    sample_df = _sample_per_language(labelled_df, texts_per_language)
    examples_df = tasks.map_values(
        sample_df,
        col("text"),
        ["lang", "lot"],
        _EXAMPLES_SCHEMA,
        lambda: _build_training_examples,
    )
    scratch_copy = ScratchCopy(examples_df, "examples")

    languages_by_family: dict[str, list[str]] = {}
    for (language,) in scratch_copy.rows.select("lang").distinct().collect():
        languages_by_family.setdefault(families.get(language, language), []).append(
            language
        )
    class_groups = {None: languages_by_family} | {
        family: {language: [language] for language in languages}
        for family, languages in languages_by_family.items()
    }
    classifiers = _fit_one_vs_one_classifiers(scratch_copy.rows, class_groups)
    scratch_copy.release()
    return LanguageModel(classifiers.pop(None), classifiers)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``lang_family``, ``lang_pred`` and ``score`` for each input row.

    Predictions use the full text and no other column. ``score`` ranges from 0 to 1; a zero margin
    at either step halves it. Text that is null or has no letters yields ``und`` with score 0.
    Duplicate rows get the same prediction, and nulls in ``keep`` columns are preserved. Output
    columns replace ``keep`` columns of the same name.
    """
    broadcast_model = tasks.broadcast_model(docs.sparkSession, model)

    def predict_batch(texts: pa.Array) -> list:
        return list(zip(*map(broadcast_model.value.predict, texts.to_pylist())))

    output_schema = "lang_family string, lang_pred string, score double"
    return tasks.map_values(
        docs, tasks.sanitize_text(text_col), keep, output_schema, lambda: predict_batch
    )


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Select the ``sample_size`` distinct texts per language with the lowest hashes (``lot``).

    Hashes are uniformly distributed, so an approximate distinct count gives a hash cutoff for each
    language. Only about twice the sample size is ranked, regardless of the language's row count.
    """
    hashed_df = labelled_df.withColumn("lot", shiftrightunsigned(xxhash64("text"), 1))
    hash_cutoff = 2.0**63 * 2 * sample_size / approx_count_distinct("lot")
    cutoffs_df = materialize(
        hashed_df.groupBy("lang").agg(hash_cutoff.alias("highest_lot")), "limits"
    )
    candidates_df = hashed_df.join(tasks.broadcast_if_small(cutoffs_df), "lang").filter(
        "lot <= highest_lot"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    ranked_df = candidates_df.dropDuplicates(["lang", "lot"]).withColumn("place", rank)
    n_partitions = labelled_df.sparkSession.sparkContext.defaultParallelism
    return ranked_df.filter(col("place") <= sample_size).repartition(n_partitions)


def _build_training_examples(texts: pa.Array) -> list:
    def generate_examples(text: str) -> Iterator[tuple[bytes, bytes]]:
        n_intervals = len(_SNIPPET_LENGTHS) + 1
        starts = (len(text) * i // n_intervals for i in range(1, n_intervals))
        snippets = (
            text[start : start + length]
            for start, length in zip(starts, _SNIPPET_LENGTHS)
        )
        for indices, values in map(features_of, [text, *snippets]):
            yield indices.astype(np.uint16).tobytes(), values.tobytes()

    return [[list(generate_examples(text)) for text in texts.to_pylist()]]


def _fit_one_vs_one_classifiers(
    examples_df: DataFrame,
    class_groups: Mapping[str | None, Mapping[str, Sequence[str]]],
) -> dict[str | None, OneVsOneClassifier]:
    """Fit a binary SVM for every pair of classes in each group. A class is a list of languages."""
    n_classifiers = sum(math.comb(len(classes), 2) for classes in class_groups.values())
    if n_classifiers > _MAX_CLASSIFIERS:
        raise ValueError(
            f"these languages need {n_classifiers} machines; sort them into families"
        )
    class_pairs = [
        (group, pair)
        for group, classes in class_groups.items()
        for pair in combinations(sorted(classes), 2)
    ]
    label_rows = [
        (pair_id, language, class_name == pair[0])
        for pair_id, (group, pair) in enumerate(class_pairs)
        for class_name in pair
        for language in class_groups[group][class_name]
    ]
    weights_by_group: dict[str | None, dict] = {group: {} for group in class_groups}
    if class_pairs:
        label_table = pa.table(
            list(zip(*label_rows)), names=["duel", "lang", "is_first"]
        )
        training_df = examples_df.join(
            broadcast(examples_df.sparkSession.createDataFrame(label_table)), "lang"
        )
        weights_df = tasks.map_groups(
            training_df, "duel", "duel long, weights binary", _fit_binary_classifier
        )
        for pair_id, weights in weights_df.collect():
            group, pair = class_pairs[pair_id]
            weights_by_group[group][pair] = np.frombuffer(weights, np.float32)
    return {
        group: OneVsOneClassifier(list(classes), weights_by_group[group])
        for group, classes in class_groups.items()
    }


def _fit_binary_classifier(entrants: pa.Table) -> Iterator[list]:
    rows = entrants.sort_by([("lot", "ascending"), ("lang", "ascending")]).to_pylist()
    examples = [
        SparseFeatures(
            np.frombuffer(indices, np.uint16), np.frombuffer(values, np.float32)
        )
        for row in rows
        for indices, values in map(dict.values, row["examples"])
    ]
    is_positive = np.array([row["is_first"] for row in rows for _ in row["examples"]])
    yield [[rows[0]["duel"]], [fit_linear_svm(examples, is_positive).tobytes()]]
