"""Command-line interface to load text files, initialize and train models, and score tables."""

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tiedmix.errors import MixtureError
from tiedmix.functions.gaussian import DEFAULT_SCORES
from tiedmix.mixture import Formulas
from tiedmix.operators.em import DEFAULT_ITERATIONS, DEFAULT_TOLERANCE
from tiedmix.operators.initialize import start_from_points
from tiedmix.operators.scoring import with_scores
from tiedmix.operators.training import train
from tiedmix.sources.models import load_model, save_model
from tiedmix.sources.tables import (
    validate_output_path,
    read_table,
    replace_table,
    resolve_vector_column,
)
from tiedmix.sources.text import load_text


def _load(spark: SparkSession, call: argparse.Namespace) -> dict:
    """Load text files of `id | {v, v, ...}` lines into a point table."""
    points_df = load_text(spark, call.files, call.output, call.quarantine)
    return {
        "points": points_df.count(),
        "bad_lines": read_table(spark, call.quarantine).count(),
    }


def _run_init(spark: SparkSession, call: argparse.Namespace) -> dict:
    """Build a starting model by k-means++."""
    df = read_table(spark, call.table)
    init_result = start_from_points(
        df, resolve_vector_column(df, call.column), call.k, seed=call.seed
    )
    save_model(spark, init_result.model, call.output)
    return {"k": init_result.model.k, "d": init_result.model.d}


def _run_train(spark: SparkSession, call: argparse.Namespace) -> dict:
    """Fit a mixture and store it."""
    io_args = (call.table, call.column, call.start, call.output)
    stopping_criteria = (call.max_iterations, call.tolerance)
    model_df = train(
        spark,
        *io_args,
        call.k,
        *stopping_criteria,
        formulas=call.formulas,
        ridge=call.ridge,
    )
    return model_df.drop("mean_matrix", "covariance_matrix").first().asDict()


def _score(spark: SparkSession, call: argparse.Namespace) -> dict:
    """Store a table with its memberships and scores under a model."""
    df = read_table(spark, call.table)
    model = load_model(spark, call.model)
    fields = ("memberships", *DEFAULT_SCORES)
    scored_df = with_scores(df, resolve_vector_column(df, call.column), model, fields)
    output_df = replace_table(scored_df, call.output)
    return (
        output_df.selectExpr("count(*) AS rows", "count(component) AS scored")
        .first()
        .asDict()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tiedmix",
        description="Gaussian mixtures on Spark.",
        epilog="A table is a Parquet path if it contains a slash, and else a catalog name.",
    )
    subparsers = parser.add_subparsers(required=True, dest="command")

    def add_command(name: str, handler, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        if "table" in positionals:
            subparser.add_argument(
                "--column", default="points", help="the vector column"
            )
        return subparser

    add_command("load", _load, "files", "output", "quarantine")
    init_parser = add_command("init", _run_init, "table", "output")
    init_parser.add_argument(
        "-k", type=int, required=True, help="the number of components"
    )
    init_parser.add_argument("--seed", type=int, default=0)
    train_parser = add_command("train", _run_train, "table", "output")
    train_parser.add_argument(
        "-k", type=int, required=True, help="the number of components"
    )
    train_parser.add_argument(
        "--start", help="the initial model table; built from the data if left out"
    )
    train_parser.add_argument("--max-iterations", type=int, default=DEFAULT_ITERATIONS)
    train_parser.add_argument("--tolerance", type=float, default=DEFAULT_TOLERANCE)
    train_parser.add_argument(
        "--formulas", choices=[mode.value for mode in Formulas], default="standard"
    )
    train_parser.add_argument(
        "--ridge", type=float, default=0.0, help="added to every variance"
    )
    add_command("score", _score, "table", "model", "output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, print a one-line JSON summary, and return the exit code."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    try:
        validate_output_path(spark, args.output)
        print(json.dumps(args.run(spark, args)))
    except MixtureError as error:
        print(f"tiedmix: {error}", file=sys.stderr)
        return 1
    return 0
