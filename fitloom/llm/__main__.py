"""``python -m fitloom.llm <job> ...`` applies one corpus operator to a Parquet table."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.decontamination import LeakMatchConfig, with_leaks
from fitloom.llm.exact_dedup import drop_exact_duplicates
from fitloom.llm.html_text import with_page_text
from fitloom.llm.line_dedup import drop_duplicate_lines
from fitloom.llm.mixing import MixConfig, apply_mix_plan, plan_mix, word_count
from fitloom.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from fitloom.llm.personal_data import redact, with_pii_spans
from fitloom.llm.quality import QualityLearner
from fitloom.llm.token_counts import with_token_counts
from fitloom.llm.toxicity import ToxicityLearner
from fitloom.runtime.session import build_session

Args = argparse.Namespace


def _extract_text(pages: DataFrame, args: Args) -> DataFrame:
    """Extract the visible text from each page's HTML."""
    return with_page_text(pages)


def _score_quality(documents: DataFrame, args: Args) -> DataFrame:
    """Fit a quality model on the input documents and add a quality score to each."""
    return QualityLearner(max_rows=args.max_rows).fit(documents).transform(documents)


def _score_toxicity(documents: DataFrame, args: Args) -> DataFrame:
    """Fit a toxicity model on labelled texts and add each document's score and most toxic word."""
    labelled_df = documents.sparkSession.read.parquet(args.labelled)
    return ToxicityLearner(max_rows=args.max_rows).fit(labelled_df).transform(documents)


def _redact(documents: DataFrame, args: Args) -> DataFrame:
    """Replace PII with its entity type and record the redacted spans."""
    return redact(with_pii_spans(documents, min_score=args.min_score))


def _drop_exact_duplicates(documents: DataFrame, args: Args) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace differences."""
    return drop_exact_duplicates(documents)


def _drop_duplicate_lines(documents: DataFrame, args: Args) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping the first occurrence."""
    return drop_duplicate_lines(documents, args.max_edits)


def _drop_near_duplicates(documents: DataFrame, args: Args) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(
        documents, SimilarityConfig(args.threshold, args.shingle_words)
    )


def _find_leaks(documents: DataFrame, args: Args) -> DataFrame:
    """List the benchmark items that share a passage with each document."""
    benchmark = documents.sparkSession.read.parquet(args.benchmark)
    return with_leaks(
        documents, benchmark, LeakMatchConfig(args.passage_chars, args.error_rate)
    )


def _count_tokens(documents: DataFrame, args: Args) -> DataFrame:
    """Add a token count to each document."""
    return with_token_counts(documents, args.tokenizer)


def _mix_sources(documents: DataFrame, args: Args) -> DataFrame:
    """Sample each source so that its word count is proportional to its weight."""
    weights = documents.sparkSession.read.parquet(args.weights)
    config = MixConfig(args.scale, args.max_repeats, seed=args.seed)
    return apply_mix_plan(
        plan_mix(documents.withColumn("size", word_count("text")), weights, config)
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m fitloom.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable, path_options: dict[str, str], **defaults: float
    ) -> None:
        job = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job.set_defaults(run=handler)
        path_options = {
            "input": "Parquet table to read",
            "output": "new folder for the result",
            **path_options,
        }
        for option, help_text in path_options.items():
            job.add_argument(f"--{option}", required=True, help=help_text)
        for option, value in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            job.add_argument(
                flag, type=type(value), default=value, help=f"default: {value}"
            )

    add_job("extract-text", _extract_text, {})
    add_job("score-quality", _score_quality, {}, max_rows=QualityLearner.max_rows)
    add_job(
        "score-toxicity",
        _score_toxicity,
        {"labelled": "Parquet table of text and toxic (0 or 1)"},
        max_rows=ToxicityLearner.max_rows,
    )
    add_job("redact", _redact, {}, min_score=0.5)
    add_job("drop-copies", _drop_exact_duplicates, {})
    add_job("drop-lines", _drop_duplicate_lines, {}, max_edits=1)
    add_job(
        "drop-near-copies",
        _drop_near_duplicates,
        {},
        threshold=SimilarityConfig.threshold,
        shingle_words=SimilarityConfig.shingle_words,
    )
    add_job(
        "find-leaks",
        _find_leaks,
        {"benchmark": "Parquet table of item_id and text"},
        passage_chars=LeakMatchConfig.passage_chars,
        error_rate=LeakMatchConfig.error_rate,
    )
    add_job("count-tokens", _count_tokens, {"tokenizer": "a .json or .model file"})
    add_job(
        "mix",
        _mix_sources,
        {"weights": "Parquet table of source and weight"},
        scale=MixConfig.scale,
        max_repeats=MixConfig.max_repeats,
        seed=MixConfig.seed,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write the result as Parquet. Existing output is never overwritten."""
    args = _parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.run(spark.read.parquet(args.input), args).write.parquet(args.output)


if __name__ == "__main__":
    main()
