"""Apply a corpus operator to a Parquet table and write the result to a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vesselflow.llm import (
    decontamination,
    html_text,
    licenses,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
    tokens,
    toxicity,
)
from vesselflow.session import build_session
from vesselflow.storage.folders import Folder


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, failing fast if the output folder already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = spark or build_session("vesselflow-corpus")
    if Folder(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    args.command(spark.read.parquet(args.input), args)


def _extract(pages: DataFrame, args: argparse.Namespace) -> None:
    """Replace each page's HTML with its extracted article text."""
    html_text.extract(pages).write.parquet(args.output)


def _quality(docs: DataFrame, args: argparse.Namespace) -> None:
    """Filter documents using the base quality rules and a tree model trained on the labels."""
    model = quality.train(
        docs, docs.sparkSession.read.parquet(args.labels), args.training_rows
    )
    quality.filter_by_quality(docs, model).write.parquet(args.output)


def _near_dedup(docs: DataFrame, args: argparse.Namespace) -> None:
    """Remove near-duplicates, keeping one document per cluster."""
    simhash.drop_near_duplicates(
        docs, args.shingle_words, args.max_distance
    ).write.parquet(args.output)


def _substring_dedup(docs: DataFrame, args: argparse.Namespace) -> None:
    """Remove substrings duplicated from an earlier document."""
    substring_dedup.remove_duplicate_substrings(docs).write.parquet(args.output)


def _decontaminate(docs: DataFrame, args: argparse.Namespace) -> None:
    """Drop documents that contain a benchmark item."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    decontamination.drop_contaminated(
        docs, benchmark, min_coverage=args.min_coverage
    ).write.parquet(args.output)


def _find_secrets(versions: DataFrame, args: argparse.Namespace) -> None:
    """List the secrets in each row, scanning only texts not already recorded in the ledger."""
    secret_scan.SecretLedger(versions.sparkSession, args.ledger).scan(
        versions, args.keys
    ).write.parquet(args.output)


def _redact(docs: DataFrame, args: argparse.Namespace) -> None:
    """Redact the secrets in each document."""
    secret_scan.redact(
        docs, secret_scan.SecretLedger(docs.sparkSession, args.ledger)
    ).write.parquet(args.output)


def _licenses(docs: DataFrame, args: argparse.Namespace) -> None:
    """Detect the licences that match all or part of each document."""
    catalogue = (
        licenses.read_catalogue(docs.sparkSession, args.catalogue)
        if args.catalogue
        else None
    )
    licenses.scan(docs, catalogue).write.parquet(args.output)


def _toxicity(docs: DataFrame, args: argparse.Namespace) -> None:
    """Score each document's toxicity with a model trained on the labels."""
    model = toxicity.train(
        docs, docs.sparkSession.read.parquet(args.labels), args.training_rows
    )
    toxicity.score(docs, model).write.parquet(args.output)


def _shard(docs: DataFrame, args: argparse.Namespace) -> None:
    """Shuffle the documents into shards with equal row counts."""
    sharding.write_shards(docs, args.output, args.shards, args.seed)


def _pack(docs: DataFrame, args: argparse.Namespace) -> None:
    """Tokenise the documents and pack them into training sequences."""
    packed_df = packing.pack_documents(
        docs, args.tokenizer or tokens.default_tokenizer_path(), args.capacity
    )
    packing.assemble_sequences(packed_df).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m vesselflow.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[DataFrame, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help="Parquet table to read")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(command=handler)
        return subparser

    add_command("extract", _extract)
    for name, handler, operator in (
        ("quality", _quality, quality),
        ("toxicity", _toxicity, toxicity),
    ):
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--labels",
            required=True,
            help="Parquet table with doc_id, quality and toxic",
        )
        subparser.add_argument(
            "--training-rows",
            type=int,
            default=operator.TRAINING_ROWS,
            help="limit per class",
        )

    subparser = add_command("near-dedup", _near_dedup)
    subparser.add_argument("--shingle-words", type=int, default=simhash.SHINGLE_WORDS)
    subparser.add_argument(
        "--max-distance",
        type=int,
        default=simhash.MAX_DISTANCE,
        help="in differing bits",
    )
    add_command("substring-dedup", _substring_dedup)

    subparser = add_command("decontaminate", _decontaminate)
    subparser.add_argument(
        "--benchmark", required=True, help="Parquet table with item_id and text"
    )
    subparser.add_argument(
        "--min-coverage", type=float, default=decontamination.MIN_COVERAGE
    )

    ledger_kwargs = {
        "required": True,
        "help": "folder that remembers, between runs, what has been scanned",
    }
    subparser = add_command("find-secrets", _find_secrets)
    subparser.add_argument("--ledger", **ledger_kwargs)
    subparser.add_argument(
        "--keys",
        nargs="+",
        default=["doc_id"],
        help="columns that name a row, such as path commit",
    )
    add_command("redact", _redact).add_argument("--ledger", **ledger_kwargs)
    add_command("licenses", _licenses).add_argument(
        "--catalogue", help="folder of licence texts to use instead"
    )

    subparser = add_command("shard", _shard)
    subparser.add_argument("--shards", type=int, required=True)
    subparser.add_argument("--seed", type=int, default=0)

    subparser = add_command("pack", _pack)
    subparser.add_argument(
        "--tokenizer",
        help="a tokenizers file; by default the byte-level BPE in TOKENIZER_DIR",
    )
    subparser.add_argument(
        "--capacity",
        type=int,
        default=packing.SEQUENCE_LENGTH,
        help="tokens per sequence",
    )
    return parser
