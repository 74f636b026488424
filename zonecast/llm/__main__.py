"""Command-line interface: ``python -m zonecast.llm QUERY --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from zonecast.llm import queries
from zonecast.session import build_session

_QUERIES = (
    queries.personal_data,
    queries.license_labels,
    queries.deduplicated_lines,
    queries.perplexity_verdicts,
    queries.secret_findings,
    queries.benchmark_leaks,
    queries.token_digests,
    queries.simhash_groups,
    queries.quality_verdicts,
    queries.archived_pages,
    queries.packed_tokens,
    queries.hard_negatives,
    queries.conversation_repairs,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query and write its whole result as Parquet."""
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = argparse.ArgumentParser("zonecast.llm", description=main.__doc__)
    parser.add_argument(
        "name", choices=queries_by_name, metavar="QUERY", help="one of: %(choices)s"
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit supplies it"
    )
    args = parser.parse_args(argv)
    queries_by_name[args.name](build_session(args.master), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
