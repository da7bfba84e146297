"""Five-stage pipeline that turns raw documents into a shuffled, tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``. All stages but the last preserve the input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from reelwright.llm.language_id import fit_language_model, filter_by_language_score
from reelwright.llm.mixing import mix_sources
from reelwright.llm.queries import read_documents, tokenize_with_checksums
from reelwright.llm.repeats import remove_repeated_spans
from reelwright.llm.simhash import drop_near_duplicates
from reelwright.session import build_session
from reelwright.sources.folders import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts in unknown languages.

    Null texts and texts with no letters are dropped. A missing label does not exclude a document.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50+ bytes that occur in a lower-id document; drop documents left empty."""
    return remove_repeated_spans(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Null counts as a source. Upsampled copies of a document keep its id.
    """
    # Temporarily rename the other columns by position so columns added by the mix cannot collide.
    required_cols = ("doc_id", "text", "source")
    temp_cols = [
        name if name in required_cols else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return mix_sources(docs.toDF(*temp_cols)).select(*temp_cols).toDF(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, plus checksums of the ids and the decoded text.

    A null text has no tokens.
    """
    return tokenize_with_checksums(docs).drop("text")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run each stage on the documents, materializing its output as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline over a data folder and write the tokens to a new Parquet folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="where the tokenized mix goes")
    args = parser.parse_args(argv)
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
