"""``python -m weirline.llm``: apply one corpus operator to a Parquet table and store the result."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from weirline.llm import (
    bpe,
    chat,
    chat_layouts,
    exact_dedup,
    language_id,
    line_dedup,
    mixing,
    quality,
    secret_scan,
    simhash,
    token_counts,
)
from weirline.llm.bpe_vocabulary import BpeVocabulary
from weirline.session import build_session


def identify_languages(docs: DataFrame, **training: int) -> DataFrame:
    """Train on documents with a ``lang`` label and predict the language of every document."""
    return language_id.predict_languages(
        docs, language_id.fit_languages(docs, **training)
    )


def format_turns(conversations: DataFrame, **options: int | str) -> DataFrame:
    """Format a table with one row per turn as training texts with loss masks."""
    return chat.format_conversations(chat.turns_to_records(conversations), **options)


_NEAR_DEDUP_OPTIONS = {"shingle_words": int, "max_distance": int}
_CHAT_OPTIONS = {"trained_role": str, "positions_per_part": int}
_MIX_OPTIONS = {
    "budget": int,
    "target_entropy": float,
    "max_epochs": float,
    "tokens": str,
    "seed": int,
}

# Maps each operator to its CLI options and their value parsers.
COMMANDS: dict[Callable[..., DataFrame], dict[str, Callable[[str], object]]] = {
    secret_scan.scan_secrets: {},
    quality.build_ledger: {},
    quality.apply_policy: {"version": int},
    quality.ablations: {"version": int},
    quality.drop_low_quality: {"version": int},
    exact_dedup.exact_duplicates: {},
    exact_dedup.drop_exact_duplicates: {},
    simhash.near_duplicates: _NEAR_DEDUP_OPTIONS,
    simhash.drop_near_duplicates: _NEAR_DEDUP_OPTIONS,
    line_dedup.remove_repeated_lines: {"window_lines": int},
    mixing.mix_sources: _MIX_OPTIONS,
    mixing.resample_sources: _MIX_OPTIONS,
    bpe.encode: {"vocabulary": BpeVocabulary},
    bpe.decode: {"vocabulary": BpeVocabulary},
    token_counts.count_tokens: {"vocabulary": token_counts.read_vocabulary},
    identify_languages: {"max_examples": int, "steps": int, "filters_per_width": int},
    chat_layouts.layout_census: {},
    chat.format_conversations: _CHAT_OPTIONS,
    format_turns: _CHAT_OPTIONS,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m weirline.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for operator, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            operator.__name__.replace("_", "-"),
            help=operator.__doc__.splitlines()[0],
            description=operator.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(operator=operator)
        subparser.add_argument("--input", required=True, help="a Parquet table")
        subparser.add_argument("--output", required=True, help="a new Parquet folder")
        for name, parse_value in options.items():
            flag = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                flag, type=parse_value, required=name == "vocabulary"
            )
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    options = dict(vars(args))
    operator, input_path, output_path = (
        options.pop(name) for name in ("operator", "input", "output")
    )
    operator(spark.read.parquet(input_path), **options).write.parquet(output_path)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    run_command(build_session(f"weirline {args.operator.__name__}"), args)


if __name__ == "__main__":
    main()
