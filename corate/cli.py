"""Command-line interface. Run with ``python -m corate COMMAND ...`` or through ``spark-submit``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from corate.plans import chain, loads
from corate.queries import catalog
from corate.session import build_session
from corate.sources.files import require_paths_absent
from corate.sources.quarantine import MalformedLineError
from corate.sources.store import Store
from corate.sources.tables import write_table
from corate.streaming import ingest

# Maps each keyword-only job parameter to its CLI flag. Other job parameters are positional paths.
OPTIONS = {
    "strict": (
        "--strict",
        {"action": "store_true", "help": "fail on a malformed line"},
    ),
    "resume": (
        "--resume",
        {"action": "store_true", "help": "keep the finished stages"},
    ),
    "saved_matrix": (
        "--saved-matrix",
        {"help": "score with this matrix, not the fresh one"},
    ),
    "last_stage": (
        "--last-stage",
        {"choices": chain.STAGES, "help": "stop after this stage"},
    ),
    "rounded": (
        "--unrounded",
        {"action": "store_false", "help": "sum terms without rounding"},
    ),
    "min_score": ("--min-score", {"type": float, "help": "drop lower scores"}),
    "k": ("--top", {"type": int, "help": "keep this many movies per user"}),
    "after": (
        "--after",
        {"type": int, "help": "the last line_id that is already taken"},
    ),
    "interval": (
        "--interval",
        {"help": "keep running, with a batch every '1 minute', say"},
    ),
    "output": (
        "--output",
        {"help": "folder for the files, stores and models that it writes"},
    ),
    "result": (
        "--result",
        {"help": "Parquet folder for the result; without it, rows are shown"},
    ),
}


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    *,
    output: str | None = None,
    result: str | None = None,
) -> None:
    """Run a built-in query against a directory of Parquet tables."""
    query = catalog().get(name)
    if query is None:
        raise SystemExit(f"no query is called {name!r}; see the command 'list'")
    if output and "output" not in inspect.signature(query).parameters:
        raise SystemExit(f"{name} writes nothing but its result; use --result")
    require_paths_absent(spark, result)
    result_df = query(spark, data_dir, output) if output else query(spark, data_dir)
    if result:
        write_table(result_df, result)
    else:
        result_df.show(truncate=60)


def number_lines(
    spark: SparkSession, files: str, table: str, *, after: int = 0
) -> None:
    """Load text files into a table with one row per line, numbered in read order."""
    require_paths_absent(spark, table)
    write_table(loads.read_numbered_lines(spark, files, after), table)


def ingest_folder(
    spark: SparkSession, folder: str, store: str, *, interval: str | None = None
) -> None:
    """Append rating files from a landing directory to a store, each exactly once."""
    ingest.ingest_ratings(
        ingest.watch_folder(spark, folder), Store(spark, store), interval
    )


COMMANDS: dict[str, Callable] = {
    "chain": chain.run_chain,
    "histories": chain.histories_stage,
    "matrix": chain.matrix_stage,
    "scores": chain.scores_stage,
    "results": chain.results_stage,
    "extend-matrix": chain.extend_matrix,
    "number-lines": number_lines,
    "ingest": ingest_folder,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="corate", description="Recommend movies by co-rating."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the ready-made queries.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(job), description=inspect.getdoc(job)
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag, kwargs = OPTIONS[parameter.name]
                subparser.add_argument(
                    flag, dest=parameter.name, default=parameter.default, **kwargs
                )
            else:
                subparser.add_argument(parameter.name)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        print(
            "".join(
                f"{name}: {_docstring_summary(query)}\n"
                for name, query in catalog().items()
            ),
            end="",
        )
        return
    try:
        COMMANDS[command](
            SparkSession.getActiveSession() or build_session(), **arguments
        )
    except (FileExistsError, MalformedLineError, chain.ChangedInputError) as error:
        raise SystemExit(f"corate {command}: {error}") from error


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
