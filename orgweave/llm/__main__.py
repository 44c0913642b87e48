"""Run one corpus query on a folder of tables."""

import argparse
from collections.abc import Sequence

from orgweave.llm import queries
from orgweave.runtime import start_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.url_verdicts,
        queries.quality_verdicts,
        queries.personal_data_report,
        queries.toxicity_scores,
        queries.texts_without_templates,
        queries.duplicate_classes,
        queries.nearest_embeddings,
        queries.source_mix,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query given in ``argv``, which defaults to the process arguments."""
    parser = argparse.ArgumentParser(prog="python -m orgweave.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "tables", help="the folder that holds the input tables as <name>.parquet"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    options = parser.parse_args(argv)
    QUERIES[options.query](
        start_session(f"orgweave {options.query}"), options.tables
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
