"""CLI for the corpus queries: `python -m fleetsentry.llm NAME --data FOLDER`."""

import argparse
import logging

from fleetsentry.catalog import get_module_queries
from fleetsentry.llm import queries
from fleetsentry.session import build_session


def main() -> None:
    """Run the query named on the command line and show or save its result."""
    queries_by_name = get_module_queries(queries)
    parser = argparse.ArgumentParser(
        prog="fleetsentry.llm", description=queries.__doc__
    )
    parser.add_argument("name", choices=sorted(queries_by_name))
    parser.add_argument(
        "--data", required=True, help="the folder with the corpus tables"
    )
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    args = parser.parse_args()

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fleetsentry").setLevel(logging.INFO)
    result = queries_by_name[args.name](
        build_session(f"fleetsentry {args.name}"), args.data
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
