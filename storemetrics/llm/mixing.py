"""Mix a corpus's sources to target weights, in blocks with a fixed number of words.

The Sainte-Laguë method allocates blocks to sources one at a time, and each shard takes the next contiguous
range of that sequence. Every shard therefore has a whole number of blocks from each source, and every shard and
run of consecutive shards is close to the target weights. To select the blocks, each source's documents are put
in a seeded random order and split into blocks, which fill the quotas in sequence. A source starts another epoch
only after all its blocks are used, and a document is split only at a quota boundary.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemetrics.llm.apportionment import capped_shares, sainte_lague
from storemetrics.llm.joins import settle
from storemetrics.llm.text import WORD, sanitize_text, word_count
from storemetrics.operators.ordering import with_running_values
from storemetrics.session import create_local_df

# Quotas are computed on the driver and broadcast, so a mix that needs more than this raises an error.
MOST_QUOTAS = 1_000_000
_MAX_BLOCK_WORDS = 2048
_BLOCKS_PER_TARGET = 256
_SOURCE_PLAN_DDL = """
    planned string, source_size bigint, target double, drawn bigint,
    stretches array<struct<shard: int, epoch: int, start: bigint, stop: bigint>>
"""

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class Mix:
    """A planned mix. `quotas` holds each source's block count per shard.

    `selection` has one row per input row: its `size` in words, its source's `source_size` and `target`, the number
    of words `taken` from it (including repeats), and the selected spans as `pieces`. Each piece records its shard,
    its epoch, the source block it starts in, and its word offset and length within the document.
    """

    block_words: int
    quotas: Mapping[Source, Sequence[int]]
    selection: DataFrame
    seed: int


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 1,
    shards: int = 8,
    block_words: int | None = None,
    seed: int = 0,
) -> Mix:
    """Plan a mix with `volume` times the word count of `docs`, using each input word at most `max_epochs` times.

    `weights` maps sources to weights, or is a callable that builds the mapping from the sources (in code point
    order, null last). Null is a separate source, and sources without a weight are excluded. If a source is too
    small, its shortfall is redistributed by weight; if all are exhausted, the mix is smaller than requested.
    The block size defaults to 2,048 words, reduced as needed to meet the smallest target within about 0.4%.

    Duplicate rows are separate documents, and texts without words contribute nothing. The result is deterministic
    for the same rows and seed, regardless of partitioning.
    """
    if (
        volume < 0
        or max_epochs < 1
        or shards < 1
        or (block_words is not None and block_words < 1)
    ):
        raise ValueError(
            "volume must not be negative, and max_epochs, shards and block_words must be positive"
        )
    # `ticket` is only a tiebreaker for duplicate rows, which lets a large group of them be spread across tasks.
    doc_sizes = settle(
        docs.select(
            "doc_id",
            F.col("source").cast("string"),
            word_count(sanitize_text()).alias("size"),
            _sampling_hash(docs, seed).alias("lot"),
            F.monotonically_increasing_id().alias("ticket"),
        )
    )
    sizes = _source_sizes(doc_sizes, MOST_QUOTAS // (shards + max_epochs))
    caps = [size * max_epochs for size in sizes.values()]
    targets = capped_shares(
        Fraction(volume) * sum(sizes.values()),
        _source_weights(list(sizes), weights),
        caps,
    )
    block_words = block_words or _choose_block_size(targets)
    quotas = dict(
        zip(sizes, _shard_quotas(targets, caps, block_words, shards), strict=True)
    )
    plans = [
        (
            source,
            size,
            float(target),
            sum(blocks) * block_words,
            list(_stretches(blocks, block_words, size)),
        )
        for (source, size), target, blocks in zip(
            sizes.items(), targets, quotas.values(), strict=True
        )
    ]
    selection = _build_selection(
        doc_sizes,
        create_local_df(docs.sparkSession, plans, _SOURCE_PLAN_DDL),
        block_words,
    )
    return Mix(block_words, quotas, selection, seed)


def apply_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each row of `docs` unchanged, once per epoch that selects it. `mix` must be planned for the same `docs`.

    Documents are never split: a source's last document, along with its duplicates, is included if over half of it is
    selected. Texts without words are dropped. No text is shuffled, because each epoch selects by a hash cutoff.
    """
    epochs = mix.selection.filter("copies > 0").select(
        "source", "lot", F.expr("explode(sequence(1, copies)) AS epoch")
    )
    cutoffs = F.broadcast(
        settle(epochs.groupBy("source", "epoch").agg(F.max("lot").alias("lot")))
    )
    nonempty_docs = docs.filter(docs["text"].rlike(WORD))
    is_selected = nonempty_docs["source"].cast("string").eqNullSafe(
        cutoffs["source"]
    ) & (_sampling_hash(nonempty_docs, mix.seed) <= cutoffs["lot"])
    return nonempty_docs.join(cutoffs, is_selected).select(nonempty_docs["*"])


def _sampling_hash(docs: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(f"{seed}:mix"), docs["doc_id"], docs["text"])


def _source_sizes(doc_sizes: DataFrame, max_sources: int) -> dict[Source, int]:
    sizes = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
        .take(max_sources + 1)
    )
    if len(sizes) > max_sources:
        raise ValueError(
            f"a mix of this many shards can have {max_sources} sources; group the sources first"
        )
    return dict(sizes)


def _source_weights(sources: Sequence[Source], weights: Weights) -> list[Fraction]:
    weight_by_source = weights(sources) if callable(weights) else weights
    if any(weight < 0 for weight in weight_by_source.values()):
        raise ValueError("weights must not be negative")
    return [Fraction(weight_by_source.get(source, 0)) for source in sources]


def _choose_block_size(targets: Sequence[Fraction]) -> int:
    return max(
        1,
        min(
            [
                _MAX_BLOCK_WORDS,
                *(target // _BLOCKS_PER_TARGET for target in targets if target),
            ]
        ),
    )


def _shard_quotas(
    targets: Sequence[Fraction], caps: Sequence[int], block_words: int, shards: int
) -> list[list[int]]:
    """Return each source's block count per shard. Shard totals differ by at most one block."""
    limits = [cap // block_words for cap in caps]
    target_blocks = [
        min(target / block_words, limit)
        for target, limit in zip(targets, limits, strict=True)
    ]
    total_blocks = round(sum(target_blocks))
    cumulative_quotas = [
        sainte_lague(target_blocks, total_blocks * i // shards, limits)
        for i in range(shards + 1)
    ]
    return [
        [after - before for before, after in pairwise(source_totals)]
        for source_totals in zip(*cumulative_quotas)
    ]


def _stretches(
    quotas: Sequence[int], block_words: int, size: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the (shard, epoch, start, stop) word ranges that fill a source's quotas, as offsets in its seeded order."""
    position = 0
    for shard, blocks in enumerate(quotas):
        end = position + blocks * block_words
        while position < end:
            epoch, start = divmod(position, size)
            stop = min(size, start + end - position)
            yield shard, epoch, start, stop
            position += stop - start


def _build_selection(
    doc_sizes: DataFrame, plans: DataFrame, block_words: int
) -> DataFrame:
    offset, size = F.col("offset"), F.col("size")

    def build_piece(word_range: Column) -> Column:
        start = F.greatest(offset, word_range["start"])
        return F.struct(
            word_range["shard"].alias("shard"),
            word_range["epoch"].alias("epoch"),
            F.floor(
                (word_range["epoch"] * F.col("source_size") + start) / block_words
            ).alias("block"),
            (start - offset).alias("first_word"),
            (F.least(offset + size, word_range["stop"]) - start).alias("words"),
        )

    return (
        with_running_values(
            doc_sizes, ["lot", "ticket"], by=["source"], sums={"offset": size}
        )
        .join(F.broadcast(plans), F.expr("source <=> planned"))
        .withColumn(
            "pieces",
            F.filter(
                F.transform("stretches", build_piece), lambda piece: piece["words"] > 0
            ),
        )
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "aggregate(pieces, 0L, (total, part) -> total + part.words) AS taken",
            "source",
            "pieces",
            "if(size > 0, ceil((drawn - offset - size / 2) / source_size), 0) AS copies",
            "lot",
        )
    )
