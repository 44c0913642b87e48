"""Pack a whole corpus into sequences as a single bin-packing problem.

Only the histogram of piece lengths, at most one row per length, is collected to the driver. Best-two-fit turns it
into runs of identical bins. A piece's rank among pieces of the same length determines its sequence and offset.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.llm.packing.best_two_fit import best_two_fit
from orgweave.llm.packing.tokens import default_tokenizer_file, tokenize_pieces
from orgweave.llm.totals import with_prefix_sum
from orgweave.runtime import checkpoint_as_table, create_local_df

_BIN_RUN_TYPE = (
    "struct<first_piece: long, first_bin: long, per_bin: long, first_offset: long>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens using best-two-fit.

    Each document is encoded as its token ids followed by ``eos_id``. Only documents longer than a sequence are
    split, with the remainder first and full-length pieces after it. The result has one row per piece: ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids`` as in `tokenize_pieces`, a ``sequence_id`` (unique but not
    consecutive) and the ``offset`` within that sequence. Pieces are contiguous from offset 0.

    A null or empty text is encoded as just ``eos_id``. Every row is packed, including duplicates and rows with a
    null id, and pieces of equal length are assigned in arbitrary order. Empty input produces no pieces. Other
    columns are ignored, regardless of their names.
    """
    pieces = tokenize_pieces(
        docs, tokenizer_file or default_tokenizer_file(), capacity, eos_id
    )
    # Checkpoint the row numbers before using them, so that a task retry cannot change them.
    checkpointed = checkpoint_as_table(
        pieces.withColumn("row_no", F.monotonically_increasing_id()), compression="zstd"
    )
    short_pieces = checkpointed.filter(F.col("length") < capacity)
    histogram = dict(short_pieces.groupBy("length").count().collect())
    runs, num_bins = _build_packing_plan(histogram, capacity)
    plan = create_local_df(
        docs.sparkSession, runs.items(), f"length long, runs array<{_BIN_RUN_TYPE}>"
    )

    salt = F.pmod(
        F.xxhash64("row_no"), F.lit(math.isqrt(max(histogram.values(), default=1)))
    )
    packed = (
        with_prefix_sum(short_pieces, "length", salt, "row_no", F.lit(1))
        .join(F.broadcast(plan), "length")
        .withColumn(
            "run",
            F.expr("element_at(filter(runs, run -> run.first_piece <= before), -1)"),
        )
        .selectExpr(
            *pieces.columns,
            "run.first_bin + (before - run.first_piece) div run.per_bin AS sequence_id",
            "run.first_offset + (before - run.first_piece) % run.per_bin * length AS offset",
        )
    )
    full_pieces = checkpointed.filter(F.col("length") == capacity)
    return packed.union(
        full_pieces.selectExpr(*pieces.columns, f"{num_bins} + row_no", "0L")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output to one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("seats")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(seats.ids, binary(''), (so_far, ids) -> concat(so_far, ids)) AS ids",
            "seats.doc_id AS doc_ids",
            "seats.offset AS offsets",
        )
    )


def _build_packing_plan(
    histogram: Mapping[int, int], capacity: int
) -> tuple[dict[int, list[tuple]], int]:
    """Return the runs of bins for each piece length, ordered by piece rank, and the total number of bins."""
    runs = defaultdict(list)
    assigned_counts = Counter()
    first_bin = 0
    for pattern, num_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            runs[length].append((assigned_counts[length], first_bin, count, offset))
            assigned_counts[length] += count * num_bins
            offset += count * length
        first_bin += num_bins
    return runs, first_bin
