"""Mix sources to target weights, producing shards of fixed-length token blocks.

1. Each source's documents are concatenated in hash order and split into equal-length blocks.
2. Each output shard samples a block count for each source. The multinomial draws are conditioned
   on the source totals (sampling without replacement), so shards vary but every source meets its
   target.
3. A source's n-th draw is mapped to a block by a pseudorandom permutation that is reseeded for
   each epoch.
4. Slots and blocks are joined on source and block index.

Planning uses only token counts, so text is shuffled only when the blocks themselves are requested.
All randomness is hash-based, so reruns and task retries are deterministic. No window spans all of
a source's documents: running totals are computed across buckets and then within them. The sources
table is also ranked in blocks, so it scales to high cardinality, such as one source per web host.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from rosterspark.functions.lists import named_struct
from rosterspark.llm.expressions import (
    WORD_PATTERN,
    all_matches,
    let,
    prefix_sums,
    text_or_empty,
)
from rosterspark.llm.scaling import materialize, shuffle_partitions
from rosterspark.operators import ordered

_SHUFFLE_ROUNDS = 48
# Number of shards per window partition when computing a source's running total of draws.
_WINDOW_SHARDS = 16_384
# Sum weights as decimals so the result does not depend on summation order.
_WEIGHT_DECIMAL_TYPE = "decimal(38, 22)"


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``volume`` times the corpus size, capped at ``max_epochs`` per source.

    A token is a match of ``token_pattern``, a block has ``block_tokens`` tokens, and a shard has
    ``shard_blocks`` blocks. Documents within a block are joined with ``separator``.
    """

    volume: float = 1.0
    max_epochs: int = 2
    block_tokens: int = 1024
    shard_blocks: int = 1024
    token_pattern: str = WORD_PATTERN
    separator: str = "\n\n"
    seed: int = 0


def permute_index(index: Column, size: Column, *key: Column) -> Column:
    """Pseudorandomly permute ``0 .. size - 1`` using swap-or-not (Hoang et al., 2012)."""

    def shuffle(seed: Column) -> Column:
        def swap_or_not(x: Column, step: Column) -> Column:
            partner = pmod(pmod(xxhash64(seed, step), size) - x, size)
            return when(
                xxhash64(seed, step, greatest(x, partner)) < 0, partner
            ).otherwise(x)

        return aggregate(
            sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
        )

    return let(xxhash64(*key), shuffle)


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def _source_key() -> Column:
    """Return a non-null join key for the source that sorts by code point, nulls last."""
    return coalesce(concat(lit("0"), "source"), lit("1")).alias("source_key")


def _with_running_aggregates(
    sources: DataFrame,
    order_by: Sequence[str],
    **aggregates: ordered.BlockWindowFunction,
) -> DataFrame:
    """Add running aggregates over all rows of ``sources``. The input is read multiple times."""
    blocks = ordered.split_large_groups(
        sources.withColumn("_all", lit(0)), ["_all"], order_by
    )
    return ordered.with_window_columns(blocks, ["_all"], order_by, **aggregates).drop(
        "_all", *ordered.BLOCK_COLUMNS
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigned round-robin in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct()).select(
        "source", _source_key()
    )
    numbered = _with_running_aggregates(
        sources, ["source_key"], number=ordered.position()
    )
    weight = lit(list(cycle))[col("number") % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the token budget by weight, redistributing any excess over a source's cap.

    Uses water-filling: with sources sorted by saturation point, each row computes the level at
    which only the preceding sources are capped. The highest of these levels exhausts the budget.
    """
    cap = when(col("weight") > 0, col("source_size") * settings.max_epochs).otherwise(0)
    sources = materialize(sources.withColumn("cap", cap))
    weight = col("weight").cast(_WEIGHT_DECIMAL_TYPE)
    corpus_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    cumulative = _with_running_aggregates(
        sources.filter("weight > 0").withColumn("full_at", try_divide("cap", "weight")),
        ["full_at", "source_key"],
        cap_before=ordered.sum_preceding(col("cap")),
        weight_before=ordered.sum_preceding(weight),
    )
    remaining_budget = settings.volume * (corpus_size or 0) - col("cap_before")
    remaining_weight = (lit(total_weight) - col("weight_before")).cast("double")
    level = (
        cumulative.agg(F.max(try_divide(remaining_budget, remaining_weight))).first()[0]
        or 0.0
    )
    return sources.withColumn("target", least(level * col("weight"), "cap")).drop("cap")


class SourceMix:
    """A mix of ``docs`` (``doc_id``, ``text``, ``source``) by ``weights`` (``source``, ``weight``).

    Null is treated as a regular source. A source without a positive weight contributes nothing,
    and a duplicated source uses its highest weight. Null or blank text has size 0. Every row is a
    separate document, even if it is a duplicate or has no ``doc_id``, and long documents span
    multiple blocks. Other columns are ignored, and empty input produces an empty mix.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
    ):
        self._settings = settings
        self._spark = docs.sparkSession
        self._rows = docs.select(
            "doc_id",
            "text",
            _source_key(),
            xxhash64(lit(settings.seed), "doc_id", "text").alias("place"),
            F.size(self._tokens()).cast("long").alias("size"),
        )
        self._sizes = materialize(self._rows.drop("text"))
        n_buckets = 4 * math.isqrt(self._sizes.count()) + 1
        self._bucket = pmod("place", lit(n_buckets)).alias("bucket")
        self._sources = materialize(self._plan_sources(weights))

    def _tokens(self) -> Column:
        return all_matches(text_or_empty("text"), self._settings.token_pattern)

    def _plan_sources(self, weights: DataFrame) -> DataFrame:
        """Compute each source's target, slot ``quota`` and index range start (``first_ticket``)."""
        block_size = self._settings.block_tokens
        weight = greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight")
        sources = (
            self._sizes.groupBy("source_key")
            .agg(F.sum("size").alias("source_size"))
            .join(weights.groupBy(_source_key()).agg(weight), "source_key", "left")
            .fillna(0.0, "weight")
        )
        quota = f"wanted DIV source_size * n_blocks + ceil(wanted % source_size / {block_size})"
        plan = (
            _with_targets(sources, self._settings)
            .withColumn(
                "source", expr("if(source_key = '1', NULL, substr(source_key, 2))")
            )
            .withColumn("wanted", F.round("target").cast("long"))
            .withColumn("n_blocks", ceil(col("source_size") / block_size))
            .withColumn("quota", expr(f"if(wanted > 0, {quota}, 0)"))
        )
        return _with_running_aggregates(
            plan, ["source_key"], first_ticket=ordered.sum_preceding(col("quota"))
        )

    def _shard_counts(self) -> DataFrame:
        """Count the slots per shard and source, as ``(shard, source_key, count)``.

        Each slot gets a permuted index (``ticket``) that falls in one source's range. Binning
        these indices (``book``) turns the range join into an equi-join.
        """
        n_slots = self._sources.agg(F.sum("quota")).first()[0] or 0
        bin_size = math.isqrt(n_slots) // 4 + 1
        draws = self._spark.range(n_slots).select(
            expr(f"id DIV {self._settings.shard_blocks}").alias("shard"),
            permute_index(col("id"), lit(n_slots), lit(self._settings.seed)).alias(
                "ticket"
            ),
        )
        bin_bounds = (
            f"first_ticket DIV {bin_size}, (first_ticket + quota - 1) DIV {bin_size}"
        )
        source_bins = self._sources.filter("quota > 0").selectExpr(
            "source_key",
            "first_ticket",
            "quota",
            f"explode(sequence({bin_bounds})) AS book",
        )
        return (
            draws.withColumn("book", expr(f"ticket DIV {bin_size}"))
            .join(source_bins.hint("merge"), "book")
            .filter("ticket >= first_ticket AND ticket < first_ticket + quota")
            .groupBy("shard", "source_key")
            .count()
        )

    def _slots(self) -> DataFrame:
        """Assign a block to each slot.

        Spark underestimates the size from the unexploded counts, so a merge hint prevents a
        broadcast join.
        """
        block_size = self._settings.block_tokens
        seed = lit(self._settings.seed)
        shard_window = Window.partitionBy("shard")
        counts = self._shard_counts().selectExpr(
            "*", "true AS _is_cut", f"shard DIV {_WINDOW_SHARDS} AS _block"
        )
        preceding_draws = ordered.sum_preceding(col("count"))
        draws = (
            ordered.with_window_columns(
                materialize(counts),
                ["source_key"],
                ["shard"],
                first_draw=preceding_draws,
            )
            .join(self._sources, "source_key")
            .withColumn(
                "first_slot",
                _exclusive_running_sum("count", shard_window.orderBy("source_key")),
            )
            .withColumn("shard_size", F.sum("count").over(shard_window))
            .repartition(shuffle_partitions(self._spark))
            .withColumn("nth", expr("explode(sequence(0, count - 1))"))
            .withColumn("epoch", expr("(first_draw + nth) DIV n_blocks"))
            .withColumn("turn", expr("(first_draw + nth) % n_blocks"))
        )
        draw_index = col("turn")
        n_full = expr(f"source_size DIV {block_size}")
        shuffled = permute_index(
            draw_index, n_full, seed, col("source_key"), col("epoch")
        )
        slot = permute_index(
            expr("first_slot + nth"), col("shard_size"), seed, col("shard")
        )
        remaining = expr(
            f"least(source_size, wanted - epoch * source_size) - turn * {block_size}"
        )
        return draws.select(
            "shard",
            slot.alias("slot"),
            "source_key",
            "source",
            "epoch",
            when(draw_index < n_full, shuffled).otherwise(draw_index).alias("block"),
            least(remaining, lit(block_size)).alias("n_tokens"),
        ).hint("merge")

    def slots(self) -> DataFrame:
        """Return each slot's block, as ``(shard, slot, source, epoch, block, n_tokens)``.

        Blocks are full, except a source's last block per epoch and the one truncated at its target.
        """
        return self._slots().drop("source_key")

    def _laid_out(self, docs: DataFrame) -> DataFrame:
        """Add the source plan and each document's starting token ``offset`` within its source.

        Running totals have three levels: bucket groups (``shelf``) within a source, buckets within
        a group, and documents within a bucket.
        """
        buckets = (
            self._sizes.groupBy("source_key", self._bucket)
            .agg(F.sum("size").alias("n"))
            .withColumn("shelf", expr("bucket DIV 32"))
        )
        bucket_groups = (
            buckets.groupBy("source_key", "shelf")
            .agg(F.sum("n").alias("n"))
            .join(
                self._sources.select("source_key", "source", "source_size", "target"),
                "source_key",
            )
            .withColumn(
                "offset",
                _exclusive_running_sum(
                    "n", Window.partitionBy("source_key").orderBy("shelf")
                ),
            )
        )
        group_window = Window.partitionBy("source_key", "shelf").orderBy("bucket")
        buckets = buckets.join(bucket_groups.drop("n"), ["source_key", "shelf"])
        buckets = buckets.withColumn(
            "offset", col("offset") + _exclusive_running_sum("n", group_window)
        )
        bucket_window = Window.partitionBy("source_key", "bucket").orderBy(
            "place", "doc_id", "size"
        )
        return (
            docs.select("*", self._bucket)
            .join(buckets.drop("n", "shelf").hint("merge"), ["source_key", "bucket"])
            .withColumn(
                "offset", col("offset") + _exclusive_running_sum("size", bucket_window)
            )
            .withColumn("rank", row_number().over(bucket_window))
        )

    def _pieces(self) -> Column:
        """Split a document into spans with a ``block``, in-block offset ``at`` and token range."""
        block_size = self._settings.block_tokens
        offset = col("offset")
        size = col("size")

        def build_span(block: Column) -> Column:
            first = greatest(block * block_size - offset, lit(0))
            n = least((block + 1) * block_size - offset, size) - first
            return named_struct(
                block=block, at=offset + first - block * block_size, first=first, n=n
            )

        blocks = f"sequence(offset DIV {block_size}, (offset + greatest(size - 1, 0)) DIV {block_size})"
        return transform(expr(blocks), build_span)

    def taken(self) -> DataFrame:
        """Return each document's ``size``, tokens ``taken``, and source size and ``target``."""
        doc_columns = (
            "source_key",
            "bucket",
            "rank",
            "doc_id",
            "size",
            "source_size",
            "target",
            "source",
        )
        spans = self._laid_out(self._sizes).select(*doc_columns, inline(self._pieces()))
        slots = self._slots().select("source_key", "block", "n_tokens")
        return (
            spans.join(slots, ["source_key", "block"], "left")
            .groupBy(*doc_columns)
            .agg(
                expr("sum(greatest(least(coalesce(n_tokens, 0) - at, n), 0))").alias(
                    "taken"
                )
            )
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def blocks(self) -> DataFrame:
        """Return the slots with their ``text``, ``doc_ids`` and document spans (``pieces``).

        A span maps a document's token range (``first_token``, ``n_tokens``) to its position in the
        text (``start`` and ``end``, in code points). Tokens keep their leading whitespace, so
        concatenating a document's spans reproduces its text through the last token.
        """
        separator = self._settings.separator
        token_pattern = self._settings.token_pattern

        def tokenize_with_whitespace(text: Column) -> Column:
            return all_matches(text, rf"\G(?s:.)*?(?:{token_pattern})")

        def join_tokens(tokens: Column, first: Column, n: Column) -> Column:
            return array_join(F.slice(tokens, first.cast("int") + 1, n.cast("int")), "")

        def split_into_spans(tokens: Column) -> Column:
            return transform(
                self._pieces(),
                lambda s: s.withField("text", join_tokens(tokens, s["first"], s["n"])),
            )

        def truncate_to_slot(span: Column) -> Column:
            remaining = col("n_tokens") - span["at"]
            text = join_tokens(
                tokenize_with_whitespace(span["text"]), lit(0), remaining
            )
            truncated = span.withField("n", remaining).withField("text", text)
            return when(span["n"] > remaining, truncated).otherwise(span)

        def locate_span(span: Column, next_start: Column) -> Column:
            end = next_start - len(separator)
            return named_struct(
                doc_id=span["doc_id"],
                first_token=span["first"],
                n_tokens=span["n"],
                start=end - length(span["text"]),
                end=end,
            )

        spans = let(tokenize_with_whitespace(text_or_empty("text")), split_into_spans)
        sorted_spans = sort_array(
            collect_list(struct("at", "n", "first", "doc_id", "text"))
        )
        packed_blocks = (
            self._laid_out(self._rows)
            .select("source_key", "doc_id", inline(spans))
            .filter("n > 0")
            .repartition("source_key", "block")
            .groupBy("source_key", "block")
            .agg(sorted_spans.alias("pieces"))
        )
        used_spans = F.filter("pieces", lambda span: span["at"] < col("n_tokens"))
        lengths = transform("pieces.text", lambda text: length(text) + len(separator))
        return (
            self._slots()
            .join(packed_blocks, ["source_key", "block"])
            .withColumn("pieces", transform(used_spans, truncate_to_slot))
            .select(
                *("shard", "slot", "source", "epoch", "block", "n_tokens"),
                col("pieces.doc_id").alias("doc_ids"),
                zip_with("pieces", prefix_sums(lengths), locate_span).alias("pieces"),
                array_join("pieces.text", separator).alias("text"),
            )
        )
