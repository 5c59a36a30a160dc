"""Language identification from character trigram profiles (Cavnar and Trenkle, 1994)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, explode, row_number

from threshmill.functions.batches import slice_batches, lowercase_texts
from threshmill.functions.text import extract_letter_tokens, padded_trigrams

LANGUAGES = ("de", "en", "es", "fr")

_PREDICTION_COLUMNS = ["predicted_lang", "coverage"]


def build_profiles(
    docs: DataFrame, languages: Sequence[str] = LANGUAGES, size: int = 300
) -> DataFrame:
    """Return the `size` most frequent trigrams for each declared ``lang`` in `languages`."""
    frequency_window = Window.partitionBy("lang").orderBy(
        desc("n_occurrences"), "trigram"
    )
    return (
        docs.where(col("lang").isin(*languages))
        .select("lang", explode(extract_letter_tokens(col("text"))).alias("run"))
        .groupBy("lang", "run")
        .count()
        .select("lang", "count", explode(padded_trigrams(col("run"))).alias("trigram"))
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("n_occurrences"))
        .withColumn("position", row_number().over(frequency_window))
        .where(col("position") <= size)
    )


def identify(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the language whose profile covers the most trigrams of a text, and the fraction covered.

    ``predicted_lang`` and ``coverage`` are null if no trigram matches a profile. Ties are broken
    alphabetically by language code. There is no shuffle, so `docs` may be a streaming DataFrame:
    `build_profiles` keeps a fixed number of trigrams for a fixed list of languages, so the
    profiles are small enough to ship in the UDF closure.
    """
    profile_table = profiles.select("lang", "trigram").toArrow()
    languages, language_idx = np.unique(
        profile_table["lang"].to_pylist(), return_inverse=True
    )
    profile_codes = _trigram_codes(
        _code_points("".join(profile_table["trigram"].to_pylist()))
    )[::3]
    vocabulary, trigram_idx = np.unique(profile_codes, return_inverse=True)
    # The last column represents out-of-vocabulary trigrams, and the first row means no language.
    profile_masks = np.zeros((len(languages) + 1, len(vocabulary) + 1), bool)
    profile_masks[language_idx + 1, trigram_idx] = True

    def predict_slice(texts: pa.Array) -> pa.Array:
        row_idx, codes = _extract_trigrams(texts)
        vocab_idx = (
            pc.index_in(codes, pa.array(vocabulary))
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        scores = np.array(
            [
                np.bincount(row_idx[mask[vocab_idx]], minlength=len(texts))
                for mask in profile_masks
            ]
        )
        max_scores = scores.max(axis=0)
        coverage = max_scores / np.bincount(row_idx, minlength=len(texts)).clip(min=1)
        predicted_langs = pa.array([None, *languages], texts.type).take(
            scores.argmax(axis=0)
        )
        return pa.StructArray.from_arrays(
            [predicted_langs, pa.array(coverage, mask=max_scores == 0)],
            _PREDICTION_COLUMNS,
        )

    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [predict_slice(chunk) for chunk in slice_batches([texts], 1 << 18)]
        )

    prediction = arrow_udf(predict, "predicted_lang string, coverage double")("text")
    return docs.withColumn("_guess", prediction).select(*docs.columns, "_guess.*")


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and integer code of each trigram, consistent with `padded_trigrams`."""
    lowercased = lowercase_texts(texts)
    code_points = _code_points("_".join(["", *lowercased, ""]))
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    codes = _trigram_codes(np.where(is_letter, code_points, ord("_")))
    row_idx = np.arange(len(lowercased)).repeat([len(text) + 1 for text in lowercased])
    letter_centered_idx = np.flatnonzero(is_letter[1:-1])
    return row_idx[letter_centered_idx], codes[letter_centered_idx]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _trigram_codes(code_points: np.ndarray) -> np.ndarray:
    """Pack each sliding window of three 21-bit code points into one integer."""
    code_points = code_points.astype(np.int64)
    return code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
