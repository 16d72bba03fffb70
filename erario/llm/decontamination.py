"""Benchmark contamination detection using greedy string tiling, which also matches reordered passages.

1. A *seed* is a word n-gram of the minimum tile length. A size-bounded Bloom filter of the benchmark's seeds is
   broadcast to every task, so documents only emit seeds that are likely to match.
2. These are joined with the benchmark's seeds. A document-item pair is a candidate if its shared seeds could meet the
   coverage threshold. Seed coverage is an upper bound on tile coverage, so there are no false negatives.
3. Each candidate pair is verified by tiling its full texts.

The benchmark is a regular DataFrame and may be of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from erario.llm.documents import ROW_KEY, ROW_KEY_TYPE, TEXT, annotate, filter_documents
from erario.llm.kernels.batches import collect_texts, iter_row_slices
from erario.llm.kernels.tiling import find_greedy_tiles
from erario.llm.kernels.words import Words, shingles
from erario.operators.frames import extend, project, summarize
from erario.operators.skew import Lookup
from erario.sources.scratch import materialize, working_tables

# A seed found in more items than this is boilerplate, such as a preamble shared by all questions of a test.
STOCK_ITEMS = 16
# The Bloom filter has one 64-bit block per seed, clamped to these limits. The upper limit is 32 MB.
_BLOOM_BLOCK_LIMITS = (2**12, 2**22)
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)

_TILES_TYPE = pa.list_(
    pa.struct(
        [
            ("item_start", pa.int32()),
            ("text_start", pa.int32()),
            ("n_words", pa.int32()),
        ]
    )
)
_MATCH_SCHEMA = f"""key {ROW_KEY_TYPE}, item {ROW_KEY_TYPE}, n_words INT, n_covered INT,
    tiles ARRAY<STRUCT<item_start: INT, text_start: INT, n_words: INT>>"""


@dataclass(frozen=True)
class OverlapConfig:
    """Match thresholds: tiles of at least ``min_tile_words`` must cover ``min_percent`` of the item's words."""

    min_tile_words: int = 5
    min_percent: int = 50

    def __post_init__(self) -> None:
        if self.min_tile_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(f"not a usable overlap: {self}")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``contaminated``, the match count ``n_items``, and the best match's ``item_id``, ``coverage`` and ``tiles``.

    ``benchmark`` has ``item_id`` and ``text``. Words are case-insensitive runs of letters and digits. Tiles may appear
    anywhere in the document and in any order, but cannot overlap. Coverage ties are broken by the lowest item id.
    The last three columns are null for uncontaminated documents.

    Null and empty texts, and items shorter than a tile, match nothing. Ids may be null. Duplicate documents get the
    same result, and duplicate items count once.
    """
    return annotate(
        docs,
        _find_contamination(docs, benchmark, config),
        contaminated="n_items IS NOT NULL",
        n_items="coalesce(n_items, 0)",
        item_id="best.item_id",
        coverage="-best.rank",
        tiles="best.tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that match any benchmark item, leaving the rest unchanged."""
    return filter_documents(
        docs, _find_contamination(docs, benchmark, config), "n_items IS NULL"
    )


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> Lookup:
    texts = project(docs, key=ROW_KEY, text=TEXT)
    with working_tables() as stage_table:
        items = project(
            project(benchmark, "text", doc_id="item_id"), key=ROW_KEY, text=TEXT
        )
        items = stage_table(items.distinct(), "items")
        seeds = stage_table(
            _extract_seeds(items, config.min_tile_words).withColumnRenamed(
                "key", "item"
            ),
            "item-seeds",
        )
        candidates = stage_table(_candidates(texts, seeds, config), "candidates")

        with_item = Lookup.of(
            project(items, item="key", item_text="text"), ["item"]
        ).join(candidates, spread_by="key")
        pairs = Lookup.of(with_item, ["key"]).join(texts, spread_by=None)
        tiled_pairs = pairs.mapInArrow(
            partial(_compute_pair_tiles, config.min_tile_words), _MATCH_SCHEMA
        )
        matches = tiled_pairs.where(
            f"100L * n_covered >= {config.min_percent}L * n_words"
        )
        best_match = (
            "min(struct(-n_covered / n_words AS rank, item.id AS item_id, tiles))"
        )
        return Lookup.computed(
            summarize(
                matches, ["key"], n_items="count(DISTINCT item)", best=best_match
            ),
            ["key"],
        )


def _candidates(texts: DataFrame, seeds: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return the (``key``, ``item``) pairs whose shared seeds could meet the coverage threshold.

    Joining on a boilerplate seed would produce the Cartesian product of its documents and items. These seeds skip the
    join and are assumed to occur in every document, except for items whose boilerplate alone meets the threshold.
    """

    def meets_threshold(starts: str) -> str:
        words = f"array_distinct(flatten(transform({starts}, at -> sequence(at, at + {config.min_tile_words - 1}))))"
        return f"100L * size({words}) >= {config.min_percent}L * n_words"

    boilerplate = summarize(seeds, ["seed"], n_items="count(DISTINCT item)").where(
        f"n_items > {STOCK_ITEMS}"
    )
    flagged = Lookup.computed(boilerplate, ["seed"]).join(
        seeds, spread_by="item", how="left"
    )
    by_item = summarize(
        flagged,
        ["item", "n_words"],
        granted="collect_list(start) FILTER (WHERE n_items IS NOT NULL)",
    )
    by_item = materialize(
        extend(by_item, granted=f"if({meets_threshold('granted')}, array(), granted)"),
        "stock-phrases",
    )
    join_seeds = (
        flagged.drop("n_words")
        .join(by_item, "item")
        .where("n_items IS NULL OR size(granted) = 0")
    )
    lookup = Lookup.computed(
        summarize(join_seeds, ["seed", "item"], starts="collect_list(start)"), ["seed"]
    )

    seed_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(lookup.entries)
    )
    doc_seeds = (
        _extract_seeds(texts, config.min_tile_words, seed_filter)
        .select("key", "seed")
        .distinct()
    )
    shared_seeds = lookup.join(
        doc_seeds if lookup.is_small else materialize(doc_seeds, "text-seeds"),
        spread_by="key",
    )
    pairs = summarize(
        shared_seeds, ["key", "item"], starts="flatten(collect_list(starts))"
    )
    enriched_pairs = Lookup.of(by_item, ["item"]).join(pairs, spread_by="key")
    return enriched_pairs.where(meets_threshold("concat(starts, granted)")).select(
        "key", "item"
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets a few bits of a single block."""
    n_blocks = int(np.clip(2 ** seeds.count().bit_length(), *_BLOOM_BLOCK_LIMITS))
    mask = " | ".join(
        f"shiftleft(1L, CAST(shiftright(seed, {shift}) & 63 AS INT))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    block_bits = summarize(
        extend(seeds, cell=f"seed & {n_blocks - 1}"), ["cell"], bits=f"bit_or({mask})"
    ).toArrow()
    blocks = np.zeros(n_blocks, np.int64)
    blocks[block_bits["cell"].to_numpy()] = block_bits["bits"].to_numpy()
    return blocks


def _extract_seeds(
    texts: DataFrame, width: int, seed_filter: Broadcast | None = None
) -> DataFrame:
    """Extract seeds from the texts, keeping only those that pass ``seed_filter`` if one is given."""
    schema = f"key {ROW_KEY_TYPE}, n_words BIGINT, start BIGINT, seed BIGINT"
    return texts.mapInArrow(partial(_extract_seed_batches, width, seed_filter), schema)


def _extract_seed_batches(
    width: int, seed_filter: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_row_slices(batches):
        words = Words.folded(texts)
        seeds = shingles(words.hashes(), width).view(np.int64)
        starts = np.arange(len(seeds))
        if seed_filter is not None:
            blocks = seed_filter.value[seeds & len(seed_filter.value) - 1]
            for shift in _BLOOM_HASH_SHIFTS:
                hits = np.flatnonzero(blocks >> (seeds >> shift & 63) & 1)
                starts = starts[hits]
                seeds = seeds[hits]
                blocks = blocks[hits]
        text_idx = words.bounds.searchsorted(starts, "right") - 1
        columns = {
            "key": rows["key"].take(text_idx),
            "n_words": words.counts[text_idx],
            "start": starts - words.bounds[text_idx],
            "seed": seeds,
        }
        yield pa.record_batch(columns).filter(
            starts + width <= words.bounds[text_idx + 1]
        )


def _compute_pair_tiles(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_row_slices(batches):
        items = Words.folded(collect_texts(rows["item_text"]))
        pairs = zip(items.hashes_by_text(), Words.folded(texts).hashes_by_text())
        tilings = [
            find_greedy_tiles(item_words, text_words, min_length)
            for item_words, text_words in pairs
        ]
        yield pa.record_batch(
            {
                "key": rows["key"],
                "item": rows["item"],
                "n_words": items.counts.astype(np.int32),
                "n_covered": pa.array(
                    [sum(length for *_, length in tiles) for tiles in tilings],
                    pa.int32(),
                ),
                "tiles": pa.array(tilings, _TILES_TYPE),
            }
        )
