"""Turn raw documents into packed training sequences: spark-submit corpus_pipeline.py FOLDER OUTPUT

Each stage takes the session, the previous stage's output, and the corpus directory containing the
labels and benchmark tables. All but the last stage preserve the input columns, including extra
ones. Empty input produces empty output, and null text is treated as an empty string.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cutbook.llm.corpus import read_table, repartition_if_small
from cutbook.llm.decontamination import drop_contaminated
from cutbook.llm.line_dedup import drop_repeated_lines
from cutbook.llm.near_duplicates import drop_near_duplicates
from cutbook.llm.packing import explode_pieces, pack_sequences
from cutbook.llm.queries import build_packer, fit_toxicity_model
from cutbook.llm.toxicity import drop_toxic
from cutbook.scratch import write_through
from cutbook.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows, scoring each independently with a model fit on the labelled documents."""
    return drop_toxic(repartition_if_small(docs), fit_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long runs of lines and drop documents that become empty as a result.

    The first occurrence is kept, ordered by document id with nulls last.
    """
    return drop_repeated_lines(repartition_if_small(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle similarity).

    Duplicate rows are kept once. Documents without words are not clustered and are retained.
    """
    return drop_near_duplicates(repartition_if_small(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, one row per piece with its position and ids.

    An empty document becomes a single separator token, and duplicate rows are packed once.
    """
    return explode_pieces(pack_sequences(docs, build_packer()))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing the intermediate results."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = write_through(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Parse the command-line arguments, run the pipeline and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "folder", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
