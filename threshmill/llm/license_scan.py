"""Recognise license notices by MinHash over overlapping windows, with built-in functions only.

Templates are classed by length. For each class a text is cut into windows that overlap by half and
are long enough that any quotation lies within one. A window's set keeps only shingles that some
template of the class has, which loses no containment and leaves most windows empty. The MinHash
bands of the others retrieve templates, and exact containment in the window decides.

A window of w shingles that holds k of a template's q has a Jaccard similarity s of at least
k / (q + w - k) with it. With b bands of r values the pair is missed with probability
(1 - s ** r) ** b, and each class gets the b that keeps this under the allowed rate.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from threshmill.llm.license_templates import TEMPLATES
from threshmill.llm.rows import content, select_id_and_text, create_literal_df
from threshmill.operators.joins import lookup
from threshmill.scratch import measure, materialize

# Insertions may make a quotation this many times as long as its template.
_WINDOW_SCALE_FACTOR = 1.25


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    n: int = 3,
    threshold: float = 0.8,
    rows_per_band: int = 2,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Per row ``doc_id``, its sorted ``licenses`` and the ``containments`` that prove them.

    `templates` has ``license`` and ``text``, and defaults to common notices. One matches where a
    window holds the share `threshold` of its `n`-word shingles, whatever their case and
    punctuation. A match that another explains better is dropped, so the notice of one version does
    not also count for its sibling; two that tie both count.

    Null texts and those under `n` words match nothing, on either side, and neither does a template
    without a license. Each row is judged by its own text, also if it is repeated or has a null id.
    Other columns play no part, and no rows give no rows.
    """
    if min(n, rows_per_band) < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "Counts must be positive, and threshold and miss_rate between 0 and 1."
        )
    if templates is None:
        templates = create_literal_df(
            docs.sparkSession, TEMPLATES, "license string, text string"
        )
    sets = measure(_build_template_shingle_sets(templates, n, threshold))
    similarity = col("needed") / (size("wanted") + 2 * col("stride") - col("needed"))
    n_bands = ceil(math.log(miss_rate) / log1p(-(similarity**rows_per_band)))
    classes = measure(
        sets.rows.groupBy("stride").agg(
            F.max(n_bands).alias("n_bands"), F.min("needed").alias("least_needed")
        )
    )

    def bands(rows: DataFrame, key: str, shingles: str) -> DataFrame:
        signed = lookup(rows, classes, ["stride"]).where(
            size(shingles) >= col("least_needed")
        )
        return signed.select(
            key, explode(_band_keys(shingles, rows_per_band)).alias("band")
        )

    windows = materialize(_windows(select_id_and_text(docs), sets.rows, n))
    # The same notice gives the same set in every text, and is signed and verified only once.
    distinct = materialize(windows.drop("content").distinct())
    template_bands = bands(sets.rows, "template", "wanted")
    retrieved = lookup(bands(distinct, "window", "held"), template_bands, ["band"])
    candidates = (
        retrieved.drop("band").distinct().join(distinct.drop("stride"), "window")
    )
    verified = (
        lookup(candidates, sets, ["template"])
        .withColumn("shared", array_intersect("wanted", "held"))
        .where(size("shared") >= col("needed"))
        .withColumn("containment", size("shared") / size("wanted"))
        .select(
            "window",
            "template",
            struct("containment", "license", "shared").alias("match"),
        )
    )
    found = (
        lookup(windows.select("content", "window"), verified, ["window"])
        .groupBy("content", "template")
        .agg(F.max("match").alias("match"))
        .groupBy("content")
        .agg(collect_list("match").alias("matches"))
        .withColumn("matches", _drop_subsumed_matches(col("matches")))
        .withColumn("matches", _best_match_per_license(col("matches")))
    )
    rows = select_id_and_text(docs).select("doc_id", content())
    return lookup(rows, found, ["content"], "left").select(
        "doc_id",
        coalesce("matches.license", array()).alias("licenses"),
        coalesce("matches.containment", array()).alias("containments"),
    )


def _explode_shingles(texts: DataFrame, keys: list[str], n: int) -> DataFrame:
    """A row for each run of `n` words, with its ``position`` and its hash, the ``shingle``."""
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    n_runs = greatest(size("words") - n + 1, lit(0))
    runs = arrays_zip(*(F.slice("words", k + 1, n_runs) for k in range(n)))
    # An inner explode would make Catalyst add a filter that splits every text a second time.
    return (
        texts.select(*keys, words.alias("words"))
        .select(*keys, posexplode_outer(runs).alias("position", "run"))
        .where("position IS NOT NULL")
        .select(*keys, "position", xxhash64("run").alias("shingle"))
    )


def _build_template_shingle_sets(
    templates: DataFrame, n: int, threshold: float
) -> DataFrame:
    """Each template's ``wanted`` shingles, how many are ``needed``, and its windows' ``stride``."""
    named = templates.where("license IS NOT NULL").select(
        xxhash64("license", "text").alias("template"), "license", "text"
    )
    length = (F.max("position") + 1) * _WINDOW_SCALE_FACTOR
    return (
        _explode_shingles(named, ["template", "license"], n)
        .groupBy("template", "license")
        .agg(
            sort_array(collect_set("shingle")).alias("wanted"),
            F.pow(2, ceil(log2(length))).cast("int").alias("stride"),
        )
        .withColumn("needed", ceil(F.round(size("wanted") * threshold, 9)))
    )


def _windows(docs: DataFrame, sets: DataFrame, n: int) -> DataFrame:
    """The template shingles ``held`` in each window of two strides, and a name for that set."""
    known = sets.select("stride", explode("wanted").alias("shingle")).distinct()
    step = floor(col("position") / col("stride"))
    return (
        lookup(
            _explode_shingles(docs.select("text", content()), ["content"], n),
            known,
            ["shingle"],
        )
        .withColumn("first_step", explode(array(step - 1, step)))
        .groupBy("content", "stride", "first_step")
        .agg(sort_array(collect_set("shingle")).alias("held"))
        .select("content", "stride", "held", xxhash64("stride", "held").alias("window"))
    )


def _band_keys(shingles: str, rows_per_band: int) -> Column:
    def lowest(band: Column, row: int) -> Column:
        return array_min(transform(shingles, lambda one: xxhash64(band, lit(row), one)))

    return transform(
        sequence(lit(1), "n_bands"),
        lambda band: xxhash64(
            "stride", *(lowest(band, row) for row in range(rows_per_band))
        ),
    )


def _drop_subsumed_matches(matches: Column) -> Column:
    """Drop each match whose shingles all belong to a longer or more complete one."""

    def strength(match: Column) -> Column:
        return struct(
            size(match.shared).alias("size"), match.containment.alias("share")
        )

    def explains(other: Column, match: Column) -> Column:
        is_within = size(array_except(match.shared, other.shared)) == 0
        return (strength(other) > strength(match)) & is_within

    return F.filter(
        matches, lambda match: ~exists(matches, lambda other: explains(other, match))
    )


def _best_match_per_license(matches: Column) -> Column:
    def beats(other: Column, match: Column) -> Column:
        return (other.license == match.license) & (
            other.containment > match.containment
        )

    best = F.filter(
        matches, lambda match: ~exists(matches, lambda other: beats(other, match))
    )
    named = transform(
        best,
        lambda m: struct(
            m.license.alias("license"), m.containment.alias("containment")
        ),
    )
    return sort_array(array_distinct(named))
