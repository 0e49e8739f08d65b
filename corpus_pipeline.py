"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the labels and
the benchmark, and processes all of ``docs``. Null text is treated as empty, a null id is a valid
id, and empty input produces empty output. Extra columns are passed through regardless of name.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.exact_duplicates import drop_exact_duplicates
from shoptrail.llm.mixing import mix_documents
from shoptrail.llm.near_duplicates import drop_near_duplicates
from shoptrail.llm.quality import drop_low_quality
from shoptrail.llm.queries import MIXTURE, domain_examples, quality_model
from shoptrail.llm.tables import read_table
from shoptrail.session import build_session
from shoptrail.sources.scratch import leaves_only_its_result
from shoptrail.sources.sinks import validate_target, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. Duplicate rows are all kept or all dropped."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id, even if that row is duplicated."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (80% shingle overlap).

    Texts without words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing 80% of a benchmark item. Duplicates are all kept or all dropped."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each domain reaches its target share of tokens.

    Texts without words are dropped. Any ``domain``, ``rate`` and ``copy`` columns are overwritten.
    """
    return mix_documents(docs, domain_examples(spark, sf_dir), MIXTURE)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix_domains),
]


@leaves_only_its_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = leaves_only_its_result(stage)(spark, docs, sf_dir)
    return docs


def main() -> None:
    """Prepare the corpus in a folder of tables, and write the mixture as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="the folder to write to")
    args = parser.parse_args()
    spark = build_session()
    validate_target(spark, args.output, args.data)
    write_table(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
