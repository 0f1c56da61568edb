"""News article pipelines: cleaning, summary statistics and fake news classification."""

from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    zeroifnull,
)

from fitloom.functions.columns import named
from fitloom.functions.numbers import parse_number
from fitloom.functions.scores import decide
from fitloom.functions.text import UNKNOWN_DOMAIN, extract_domain
from fitloom.models.base import FittedModel
from fitloom.models.encoders import OrdinalEncoder, Standardiser, StandardiserModel
from fitloom.models.frozen import TextEncoder, TokenSumEncoder
from fitloom.models.networks import Branch, Dense, Dropout, Network
from fitloom.models.neural import NetworkModel, NetworkTrainer
from fitloom.models.schedules import Stage, history_frame
from fitloom.operators.cleaning import drop_duplicate_rows
from fitloom.operators.layout import ensure_parallelism
from fitloom.operators.metrics import classification_report, roc_auc
from fitloom.operators.sampling import (
    SPLIT,
    TRAIN,
    VALIDATION,
    has_train_and_validation,
    assign_epoch_batches,
    stratified_split,
)
from fitloom.operators.statistics import top_values
from fitloom.plans.outputs import JobResult, write_reports
from fitloom.plans.tabular import VALIDATION_FRACTION
from fitloom.runtime.workspace import checkpoint, scratch_folder
from fitloom.sources.delimited import read_delimited, with_row_numbers
from fitloom.sources.tables import read_table

ARTICLE_COLUMNS = (
    "row_no",
    "title",
    "news_url",
    "source_domain",
    "tweet_num",
    "is_real",
)
# Default values for nulls in string columns.
FILL_VALUES = {"title": "", "news_url": "", "source_domain": UNKNOWN_DOMAIN}
CLASS_NAMES = ("Fake", "Real")
N_TOP_SOURCES = 5
BATCH_SIZE = 32

DOMAIN_BRANCH = Branch("clean_domain", [8], [Dense(16)], is_category=True)
CREDIBILITY_STAGE = Stage(1, range(30), rate=2e-4, stop_after=5)
# Stage 2 fine-tunes only the embeddings, against the classifier merged across shards in stage 1.
DOMAIN_STAGES = (
    Stage(1, range(2), rate=0.01, passes=30),
    Stage(2, range(2, 3), rate=0.01, passes=100, vectors_only=True),
)
DOMAIN_BATCH_SIZE = 512


def read_news_csv(
    spark: SparkSession, path: str, line_breaks_in_fields: bool = True
) -> DataFrame:
    """Read articles from CSV files with a header row.

    The label column may be named ``real`` or ``is_real``. The label and ``news_url`` are optional.
    """
    csv_df = read_delimited(
        spark, path, infer_types=False, line_breaks_in_fields=line_breaks_in_fields
    )
    raw_df = with_row_numbers(csv_df, "row_no").withColumnRenamed("real", "is_real")
    for name in {"news_url", "is_real"} - set(raw_df.columns):
        raw_df = raw_df.withColumn(name, lit(None).cast("string"))
    numeric_cols = {
        "tweet_num": parse_number(col("tweet_num")).try_cast("long"),
        "is_real": parse_number(col("is_real")).try_cast("int"),
    }
    return raw_df.withColumns(numeric_cols).select(*ARTICLE_COLUMNS)


def deduplicate_articles(articles: DataFrame) -> DataFrame:
    """Fill null strings, then deduplicate on all columns but ``row_no``, keeping the first row."""
    return drop_duplicate_rows(
        articles.select(*ARTICLE_COLUMNS).fillna(FILL_VALUES), "row_no"
    )


def clean_articles(articles: DataFrame) -> DataFrame:
    """Drop unlabelled articles and deduplicate the rest. Supports streaming DataFrames."""
    return deduplicate_articles(articles.where(isnotnull("is_real")))


def with_domain(articles: DataFrame) -> DataFrame:
    """Add a ``clean_domain`` column extracted from ``source_domain``."""
    return articles.withColumn("clean_domain", extract_domain(col("source_domain")))


def summarise_articles(articles: DataFrame) -> DataFrame:
    """Count articles, fakes and distinct domains, and compute the fraction of real articles.

    Expects cleaned articles with a ``clean_domain`` column.
    """
    return articles.agg(
        count("*").alias("n_articles"),
        count_if(col("is_real") == 0).alias("n_fake"),
        avg("is_real").alias("real_share"),
        count_distinct("clean_domain").alias("n_domains"),
    )


def top_sources(articles: DataFrame) -> DataFrame:
    """Return the most frequent raw ``source_domain`` values after deduplicating articles."""
    return top_values(deduplicate_articles(articles), "source_domain", N_TOP_SOURCES)


def build_credibility_network(embedding_dim: int) -> Network:
    """Build a network with separate title, domain and tweet count branches and a shared head."""
    branches = [
        Branch("embedding", [embedding_dim], [Dense(128), Dropout(0.3)]),
        DOMAIN_BRANCH,
        Branch("tweets", [1], [Dense(8)]),
    ]
    return Network(branches, head=[Dense(64), Dropout(0.4), Dense(32)], outputs=1)


@dataclass(eq=False)
class ArticlePreprocessor(FittedModel):
    """Adds network inputs to raw articles: domain, title embedding and scaled tweet count."""

    encoder: TextEncoder
    scaler: StandardiserModel

    def _transform(self, articles: DataFrame) -> DataFrame:
        embedded_df = self.encoder.embed(
            self.scaler.transform(with_domain(articles)), "title"
        )
        return embedded_df.withColumn("tweets", array(zeroifnull("tweets")))


@dataclass(eq=False)
class CredibilityModel(FittedModel):
    """Classifies raw articles using ``title``, ``source_domain`` and ``tweet_num``.

    Adds ``clean_domain``, ``known_domain`` (whether the domain was seen in training), the
    ``probability`` that the article is real and a binary ``prediction``.
    """

    inputs: ArticlePreprocessor
    network: NetworkModel

    def _transform(self, articles: DataFrame) -> DataFrame:
        probability = col("probs")[1]
        output_cols = {
            "clean_domain": col("clean_domain"),
            "known_domain": isnotnull("vector"),
            "probability": probability,
            "prediction": decide(probability),
        }
        scored_df = self.network.transform(self.inputs.transform(articles)).withColumns(
            output_cols
        )
        return scored_df.select(
            *map(named, articles.drop(*output_cols).columns), *output_cols
        )


def _fit_network(
    examples: DataFrame, encoder: TextEncoder, stage: Stage
) -> NetworkModel:
    network = build_credibility_network(encoder.width)
    title_branch, *other_branches = network.branches
    if isinstance(encoder, TokenSumEncoder):
        examples, title_branch = encoder.deferred(examples, "title", title_branch)
    train_network = replace(network, branches=[title_branch, *other_branches])
    trainer = NetworkTrainer(
        train_network,
        [stage],
        BATCH_SIZE,
        "target",
        ["row_no"],
        validation="is_val",
        monitor="val_auc",
    )
    return replace(trainer.fit(examples), network=network)


def train_credibility(
    articles: DataFrame,
    encoder: TextEncoder,
    output_dir: str,
    stage: Stage = CREDIBILITY_STAGE,
) -> JobResult:
    """Train the fake news classifier and score the cleaned articles with the best epoch's weights.

    The returned model includes preprocessing, so it can score raw articles directly.
    """
    spark = articles.sparkSession
    cleaned_df = checkpoint(with_domain(clean_articles(articles)))
    split_df = stratified_split(
        cleaned_df, "is_real", "row_no", {VALIDATION: VALIDATION_FRACTION}
    )
    scaler = Standardiser("tweet_num", "tweets").fit(
        split_df.where(col(SPLIT) == TRAIN)
    )
    preprocessor = ArticlePreprocessor(encoder, scaler)
    labelled_df = ensure_parallelism(split_df).withColumns(
        {
            "target": (col("is_real") == 1).cast("int"),
            "is_val": col(SPLIT) == VALIDATION,
        }
    )
    network_model = _fit_network(preprocessor.transform(labelled_df), encoder, stage)

    model = CredibilityModel(preprocessor, network_model)
    columns = ["row_no", "is_real", SPLIT, "probability", "prediction", "target"]
    scored_df = checkpoint(model.transform(labelled_df).select(*columns))
    validation_df = scored_df.where(col(SPLIT) == VALIDATION)
    decoded_df = validation_df.select(
        *[
            lit(list(CLASS_NAMES))[col(name)].alias(name)
            for name in ("target", "prediction")
        ]
    )
    reports = write_reports(
        spark,
        output_dir,
        top_sources=lambda: top_sources(articles),
        corpus=lambda: summarise_articles(cleaned_df),
        history=lambda: history_frame(spark, network_model.history),
        validation_auc=lambda: roc_auc(validation_df, [], "target", "probability"),
        validation_classes=lambda: classification_report(
            decoded_df, [], "target", "prediction"
        ),
    )
    return JobResult(scored_df.drop("target"), reports, PipelineModel([model]))


def score_articles(articles: DataFrame, model_path: str) -> DataFrame:
    """Score raw articles with the classifier saved at ``model_path``."""
    return PipelineModel.load(model_path).transform(ensure_parallelism(articles))


def embed_domains(articles: DataFrame, output_dir: str) -> DataFrame:
    """Train a domain-only classifier and write the learned embedding of each domain to Parquet.

    Articles from the same domain differ only in their label, so they are pre-aggregated into one
    row with the article count and the fraction of real articles. This gives the same cross-entropy
    and avoids data skew from hot keys.
    """
    labelled_df = with_domain(clean_articles(articles.where(col("is_real").isin(0, 1))))
    domains = checkpoint(
        labelled_df.groupBy("clean_domain").agg(
            count("*").alias("n_articles"), avg("is_real").alias("real_share")
        )
    )
    model = NetworkTrainer(
        Network([DOMAIN_BRANCH], head=[], outputs=1),
        DOMAIN_STAGES,
        DOMAIN_BATCH_SIZE,
        label="real_share",
        row_id=["clean_domain"],
        weight="n_articles",
        monitor="loss",
    ).fit(domains)
    embeddings = (
        model.transform(domains)
        .withColumn("probability", col("probs")[1])
        .drop("probs")
    )
    embeddings.write.parquet(f"{output_dir}/domain_vectors")
    return articles.sparkSession.read.schema(embeddings.schema).parquet(
        f"{output_dir}/domain_vectors"
    )


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``news_articles`` table."""
    return read_table(spark, data_dir, "news_articles")


def _load_encoder(spark: SparkSession, data_dir: str) -> TokenSumEncoder:
    return TokenSumEncoder.load(read_table(spark, data_dir, "frozen_weights"))


def news_credibility_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on title, domain and tweet count, and predict whether each cleaned article is real."""
    articles = read_articles(spark, data_dir)
    encoder = _load_encoder(spark, data_dir)
    return train_credibility(articles, encoder, scratch_folder(spark, "news")).rows


def news_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all raw articles, including duplicate and unlabelled ones, with a reloaded model."""
    articles = read_articles(spark, data_dir)
    output_dir = scratch_folder(spark, "news")
    result = train_credibility(articles, _load_encoder(spark, data_dir), output_dir)
    result.model.save(f"{output_dir}/model")
    scored_df = score_articles(articles.drop("news_url"), f"{output_dir}/model")
    predictions = scored_df.join(
        result.rows.select("row_no", SPLIT), "row_no", "left"
    ).select(
        "row_no",
        "is_real",
        "clean_domain",
        SPLIT,
        "known_domain",
        "probability",
        "prediction",
    )
    return (
        predictions if has_train_and_validation(result.rows) else predictions.limit(0)
    )


def news_domain_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's 8-dimensional embedding and predicted probability of real news."""
    return embed_domains(
        read_articles(spark, data_dir), scratch_folder(spark, "news-domains")
    )


def news_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled articles with null strings filled and duplicates removed."""
    return clean_articles(read_articles(spark, data_dir))


def news_extract_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lowercase domain from each raw article's source."""
    return with_domain(read_articles(spark, data_dir)).select("row_no", "clean_domain")


def news_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned articles with ordinal-encoded domains and standardised tweet counts."""
    articles = with_domain(news_clean(spark, data_dir))
    articles = checkpoint(
        articles.select("row_no", "clean_domain", "tweet_num", "is_real")
    )
    articles = articles.withColumn("domain_code", col("clean_domain"))
    encoder = OrdinalEncoder(["domain_code"]).fit(articles)
    scaler = Standardiser("tweet_num", "tweet_scaled").fit(articles)
    features_df = scaler.transform(encoder.transform(articles))
    return features_df.select(
        "row_no", "clean_domain", "domain_code", "tweet_scaled", "is_real"
    )


def news_corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article, fake and domain counts and the fraction of real articles after cleaning."""
    return summarise_articles(with_domain(news_clean(spark, data_dir)))


def news_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent sources after deduplicating articles."""
    return top_sources(read_articles(spark, data_dir))


def news_title_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each raw title as a 512-dimensional embedding with the saved text encoder."""
    titles = ensure_parallelism(
        read_articles(spark, data_dir).select("row_no", "title")
    )
    return _load_encoder(spark, data_dir).embed(titles, "title").drop("title")


def news_epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign articles to batches of 32 for evaluation and for three reshuffled training epochs."""
    row_ids = read_articles(spark, data_dir).select("row_no")
    batches = assign_epoch_batches(row_ids, "row_no", BATCH_SIZE, epochs=3)
    return batches.select("epoch", "row_no", "eval_batch", "position", "train_batch")
