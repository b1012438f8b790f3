"""`python -m trialmart.llm QUERY DATA OUT` runs one operator on a folder of corpus tables."""

import argparse
from collections.abc import Sequence

from trialmart.llm import queries
from trialmart.session import build_session
from trialmart.sources.scratch import scratch_scope

QUERIES = (
    queries.toxicity_scores,
    queries.text_languages,
    queries.document_licenses,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.nearest_neighbours,
    queries.conversation_chats,
    queries.training_mixture,
    queries.packed_sequences,
    queries.document_shards,
    queries.filter_interactions,
    queries.infilling_examples,
    queries.binary_token_records,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="trialmart.llm",
        epilog="\n".join(
            f"{name:22}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="query")
    parser.add_argument("data", help="folder of <table>.parquet")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    parser.add_argument(
        "--records", metavar="FOLDER", help="where binary_token_records keeps its files"
    )
    args = parser.parse_args(argv)
    query = queries_by_name[args.query]
    extra_args = [args.records] if args.records else []
    if (query is queries.binary_token_records) != bool(extra_args):
        parser.error(
            "binary_token_records needs --records, and no other query takes it"
        )
    spark = build_session()
    with scratch_scope(spark):
        query(spark, args.data, *extra_args).write.parquet(args.output)


if __name__ == "__main__":
    main()
