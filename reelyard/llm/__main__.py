"""Run a corpus operator with its production settings against a directory of tables."""

import argparse
from collections.abc import Sequence

from reelyard.llm import queries
from reelyard.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.languages,
        queries.boilerplate_lines,
        queries.near_duplicates,
        queries.repeated_bytes,
        queries.repeated_words,
        queries.source_mixture,
        queries.bpe_round_trip,
        queries.token_frames,
        queries.nearest_vectors,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelyard.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder of Parquet input tables")
    parser.add_argument(
        "--save",
        help="write all rows to this new Parquet folder instead of showing the first",
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.name](build_session(), args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
