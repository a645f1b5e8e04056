"""Run a corpus operator with its production settings and write the result to a new directory."""

import argparse
from collections.abc import Sequence

from tillroll.llm import queries
from tillroll.session import get_session
from tillroll.sources.scratch import discarding_intermediates

COMMANDS = {
    "toxicity": queries.toxicity_scores,
    "line-dedup": queries.deduplicated_lines,
    "near-duplicates": queries.near_duplicates,
    "leaks": queries.benchmark_leaks,
    "licenses": queries.license_findings,
    "urls": queries.url_verdicts,
    "shards": queries.document_shards,
    "nearest": queries.nearest_vectors,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command on the Spark session."""
    parser = argparse.ArgumentParser(prog="tillroll.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, query in COMMANDS.items():
        command = subparsers.add_parser(name, help=query.__doc__)
        command.add_argument("data_dir")
        command.add_argument("output")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    with discarding_intermediates():
        args.query(get_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
