"""Resumable end-to-end pipeline from a raw crawl to packed token shards.

Each stage writes one table under ``stages``, where ``outcome`` is null for pages that pass and
holds the rejection reason otherwise. A rerun with the same output directory skips completed stages.
"""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64

from threshmill.functions.hashing import assign_shard
from threshmill.functions.sensitive import mask_sensitive
from threshmill.functions.text import normalize
from threshmill.functions.tokens import get_session_vocabulary
from threshmill.operators import (
    classifier,
    crawl,
    language,
    lines,
    perplexity,
    sampling,
)
from threshmill.operators.contamination import with_contaminated
from threshmill.operators.joins import adaptive_join
from threshmill.operators.near_copies.clusters import cluster_documents
from threshmill.operators.packing import SEQUENCE_LENGTH
from threshmill.operators.quality import apply_rules
from threshmill.operators.token_shards import write_token_shards
from threshmill.scratch import materialize
from threshmill.sources.catalog import read_spread, read_table
from threshmill.sources.outputs import Outputs


@dataclass(frozen=True)
class Recipe:
    """Settings for building the dataset. `language_rates` apply to the training split only."""

    min_language_coverage: float = 0.4
    usual_percent: int = 90
    min_quality: float = 0.5
    language_rates: Mapping[str, float] = field(
        default_factory=lambda: {"de": 1.5, "es": 1.5, "fr": 1.5}
    )
    n_shards: int = 8
    sequence_length: int = SEQUENCE_LENGTH


def crawl_to_packed_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recipe: Recipe | Mapping[str, object] = Recipe(),
) -> DataFrame:
    """Build packed token shards from the crawl, using models trained on the stored corpus.

    Returns one row per page with its ``outcome``. Kept pages also have their language, split, copy
    count after resampling and total token count. `recipe` may be a mapping of config fields.
    """
    if isinstance(recipe, Mapping):
        recipe = Recipe(**recipe)
    out = Outputs(spark, out_dir)
    out.pin("recipe", {"data_dir": data_dir, **asdict(recipe)})
    stages = _PipelineStages(spark, data_dir, recipe)
    pages = read_spread(spark, data_dir, "crawl_pages")
    rejected_dfs = []
    for stage in stages.in_order():
        table = out.table(f"stages/{stage.__name__}")
        stage_df = table.read() if table.exists() else table.overwrite(stage(pages))
        rejected_dfs.append(
            stage_df.where(col("outcome").isNotNull()).select("doc_id", "outcome")
        )
        pages = stage_df.where(col("outcome").isNull()).drop("outcome")

    if not out.table("totals").exists():
        sort_keys = ["draw", "doc_id", "copy_no"]
        resampled = _resample_and_shuffle(pages, recipe)
        write_token_shards(
            resampled,
            out,
            get_session_vocabulary(spark),
            sort_keys,
            recipe.sequence_length,
        )
    packed_counts = (
        out.table("index")
        .read()
        .groupBy("doc_id")
        .agg(count("*").alias("n_copies"), F.sum("n_tokens").alias("n_tokens"))
    )
    outcome = when(col("n_copies").isNull(), "sampled_out").otherwise("kept")
    return (
        pages.join(packed_counts, "doc_id", "left")
        .select(
            "doc_id", outcome.alias("outcome"), "lang", "split", "n_copies", "n_tokens"
        )
        .unionByName(reduce(DataFrame.union, rejected_dfs), allowMissingColumns=True)
        .withColumnRenamed("doc_id", "page_id")
    )


@dataclass(frozen=True)
class _PipelineStages:
    """Pipeline stages. Each takes the pages that passed earlier stages and adds an ``outcome``."""

    spark: SparkSession
    data_dir: str
    recipe: Recipe

    def in_order(self) -> list[Callable[[DataFrame], DataFrame]]:
        """Return the stages in run order, cheap filters first. Tables are named after stages."""
        return [
            self.extraction,
            self.language_and_rules,
            self.perplexity_and_classifier,
            self.near_copies,
            self.release,
        ]

    def extraction(self, fetches: DataFrame) -> DataFrame:
        """Extract and clean the text of the latest successful fetch of each allowed URL."""
        pages = crawl.extract_eligible_pages(fetches, self._table("blocked_hosts"))
        pages = materialize(pages.withColumn("text", normalize(col("text"))))
        cleaned = lines.dedup_lines_within(lines.remove_site_boilerplate(pages))
        return cleaned.select(
            col("page_id").alias("doc_id"), "canonical_url", "text", "outcome"
        )

    def language_and_rules(self, pages: DataFrame) -> DataFrame:
        """Reject pages that are in an unknown language or fail a quality rule."""
        predictions = language.identify(pages, language.build_profiles(self._corpus()))
        is_confident = col("coverage") >= self.recipe.min_language_coverage
        checked = apply_rules(
            predictions.withColumn("lang", when(is_confident, col("predicted_lang")))
        )
        outcome = _first_matching_outcome(
            unknown_language=col("lang").isNull(), failed_rules=~col("keep")
        )
        return checked.select(*pages.columns, "lang", outcome)

    def perplexity_and_classifier(self, pages: DataFrame) -> DataFrame:
        """Reject pages with high perplexity or a low quality score, based on the rated corpus."""
        corpus = self._corpus()
        ratings = self._table("doc_ratings")
        bigram_model = perplexity.train_bigram_model(
            perplexity.filter_well_rated(corpus, ratings)
        )
        quantile = Fraction(self.recipe.usual_percent, 100)
        flagged = perplexity.apply_perplexity_cutoff(
            perplexity.score(pages, bigram_model), quantile
        )
        labelled = classifier.with_train_test_split(
            corpus, classifier.majority_labels(ratings, "quality")
        )
        scores = classifier.score_texts(
            classifier.fit_on_training_subset(labelled), pages
        )
        outcome = _first_matching_outcome(
            high_perplexity=~col("keep"),
            low_score=col("probability") < self.recipe.min_quality,
        )
        rejections = flagged.join(scores, "doc_id").select("doc_id", outcome).dropna()
        return adaptive_join(pages, rejections, ["doc_id"], "left")

    def near_copies(self, pages: DataFrame) -> DataFrame:
        """Reject exact and near-duplicates, keeping the lowest id in each cluster."""
        duplicates = cluster_documents(pages, exact=False).where("doc_id <> cluster_id")
        rejections = duplicates.select("doc_id", lit("duplicate").alias("outcome"))
        return adaptive_join(pages, rejections, ["doc_id"], "left")

    def release(self, pages: DataFrame) -> DataFrame:
        """Reject pages contaminated with evaluation data; mask the rest and assign splits by URL."""
        # Check for contamination before masking, which could hide a match with an evaluation item.
        checked = with_contaminated(pages, self._table("eval_passages"))
        masked = checked.withColumn("text", mask_sensitive(col("text")))
        outcome = _first_matching_outcome(contaminated=col("contaminated"))
        return sampling.with_split(masked, "canonical_url").select(
            *pages.columns, "split", outcome
        )

    def _corpus(self) -> DataFrame:
        return read_spread(self.spark, self.data_dir, "corpus_docs")

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


def _first_matching_outcome(**conditions: Column) -> Column:
    """Return an ``outcome`` column with the name of the first true condition, or null."""
    return coalesce(*(when(cond, name) for name, cond in conditions.items())).alias(
        "outcome"
    )


def _resample_and_shuffle(pages: DataFrame, recipe: Recipe) -> DataFrame:
    """Resample training pages by language, then assign every row a shuffle key and a shard.

    Each copy gets its own key (``draw``), so copies of a page do not end up adjacent.
    """
    with_mix_group = pages.withColumn(
        "mix_group", when(col("split") == "train", col("lang"))
    )
    shuffle_key = xxhash64("doc_id", "copy_no")
    return sampling.resample_by_rate(
        with_mix_group, "doc_id", "mix_group", recipe.language_rates
    ).select(
        "doc_id",
        "copy_no",
        "split",
        "text",
        shuffle_key.alias("draw"),
        assign_shard(shuffle_key, recipe.n_shards).alias("shard"),
    )
