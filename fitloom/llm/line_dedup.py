"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Uses only Spark SQL functions. Lines are compared in two *units*: characters and words. A *variant*
of a line has one gap per allowed edit, and each gap deletes zero or one unit. Two lines are within
the edit distance threshold if and only if they share a variant. Gap positions are part of the
variant, so all lines that share one are near duplicates of each other. Each line therefore only
needs comparing with the earliest line in the group, which avoids enumerating all pairs.

Each line has many variants, so two lossless pruning steps run first: exact duplicates are reduced
to their first occurrence, and lines that share no long segment with another line are skipped.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_size,
    bit_get,
    bit_or,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    left,
    levenshtein,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    replace,
    reverse,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from fitloom.functions.columns import named
from fitloom.llm.rows import ROW, first_per_key, pack_columns, unpack_columns
from fitloom.runtime.workspace import Store, store_table, temporary_tables

# In shorter lines, changing one word changes the meaning rather than producing a near duplicate.
MIN_WORDS = 8

# Size, in 64-bit words, of the broadcast bitmap that filters out most lines before the shuffle.
_BITMAP_WORDS = 1 << 20


def drop_duplicate_lines(
    documents: DataFrame,
    max_edits: int = 1,
    text: str = "text",
    doc_id: str = "doc_id",
    max_word_edits: int | None = None,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus.

    An edit inserts, deletes or replaces one unit. Lines are near duplicates if they are within
    ``max_edits`` character edits, or if both have at least ``min_words`` words and are within
    ``max_word_edits`` word edits, ignoring whitespace differences. ``max_word_edits`` defaults to
    ``max_edits``; set it to 0 to disable word-level comparison.

    Lines are split on line feeds and ordered by document id, then by position in the document.
    An earlier line counts as a match even if it is itself removed. Blank lines are always kept to
    preserve layout.

    Returns each document with its deduplicated text and the non-blank line counts ``lines_kept``
    and ``lines_removed``. Null text stays null. Rows with the same id and text collapse to one row.
    Different texts with the same id are ordered by hash, and null ids sort last. Empty input gives
    empty output. With a threshold of k, a line of n units that shares a segment with another line
    generates about ``(2n) ** k`` variants.
    """
    max_word_edits = max_edits if max_word_edits is None else max_word_edits
    if min(max_edits, max_word_edits) < 0:
        raise ValueError("max_edits and max_word_edits must not be negative")
    units = [_CharacterUnit(max_edits), _WordUnit(max_word_edits, min_words)]
    units = [unit for unit in units if unit.max_edits]
    document_key = struct(
        named(doc_id).isNull().alias("is_last"),
        named(doc_id).alias("id"),
        xxhash64(named(text), named(text).isNull()).alias("hash"),
    )
    rows = pack_columns(documents, document=document_key)
    # Compute the key in a separate projection from the explode to avoid rehashing the text per line.
    texts = documents.select(document_key.alias("document"), named(text).alias("text"))
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.where(~_is_blank(col("line")))

    with temporary_tables(documents.sparkSession, "line-dedup") as store:
        distinct_lines = store(_distinct_lines(lines, units))
        if units:
            candidates = store(
                _find_candidate_lines(distinct_lines, lines, units, store)
            )
            for unit in units:
                duplicates = store(_find_near_duplicate_lines(candidates, unit)).where(
                    "is_close"
                )
                distinct_lines = distinct_lines.join(duplicates, "line_id", "anti")
        kept_lines = distinct_lines.groupBy("document").agg(
            collect_list("line_no").alias("kept")
        )
        kept_lines = store_table(kept_lines, "kept-lines")

    rows = first_per_key(rows, "document", col("document")).join(
        kept_lines, "document", "left"
    )
    return _rebuild_documents(rows, text)


@dataclass(frozen=True)
class _CharacterUnit:
    """Character-level comparison, with lines represented as strings."""

    max_edits: int
    name = "characters"
    fewest = 0

    def of(self, line: Column) -> Column:
        return line

    def condensed(self, line: Column) -> Column:
        return line

    def length(self, line: Column) -> Column:
        return F.length(line)

    def part(self, line: Column, start: Column, length: Column) -> Column:
        return substring(line, start + 1, length)

    def compared(self, pairs: DataFrame) -> DataFrame:
        """Flag whether each ``line`` is within ``max_edits`` character edits of ``earliest``."""
        trimmed_pairs = _trim_prefix_and_reverse(_trim_prefix_and_reverse(pairs))
        distance = levenshtein("line", "earliest", self.max_edits)
        return trimmed_pairs.select("line_id", (distance >= 0).alias("is_close"))


@dataclass(frozen=True)
class _WordUnit:
    """Word-level comparison for lines of at least ``fewest`` words, represented as word arrays."""

    max_edits: int
    fewest: int
    name = "words"

    def of(self, line: Column) -> Column:
        # Splitting on a single literal character is much faster than splitting on a regex.
        normalized = line
        has_other_whitespace = lit(False)
        for char in "\t\r\f\v":
            normalized = replace(normalized, lit(char), lit(" "))
            has_other_whitespace |= line.contains(char)
        return array_remove(
            split(when(has_other_whitespace, normalized).otherwise(line), " "), ""
        )

    def condensed(self, line: Column) -> Column:
        """Hash each word, since variant generation slices and hashes integers faster than text."""
        return transform(line, lambda word: xxhash64(word))

    def length(self, line: Column) -> Column:
        return array_size(line)

    def part(self, line: Column, start: Column, length: Column) -> Column:
        return F.slice(line, greatest(start, lit(0)) + 1, greatest(length, lit(0)))

    def compared(self, pairs: DataFrame) -> DataFrame:
        """Flag whether each ``line`` is within ``max_edits`` word edits of ``earliest``.

        For each edit count, ``reached`` holds the number of words in the line that can be aligned
        on each diagonal (Ukkonen, 1985).
        """
        max_edits = self.max_edits
        length = array_size("line")

        def extend_match(start: Column, diag: Column) -> Column:
            def is_mismatch(index: Column) -> Column:
                is_equal = get("line", index) == get("earliest", index + diag)
                return ~coalesce(is_equal, lit(False))

            return array_min(F.filter(sequence(start, length), is_mismatch))

        def advance_diagonal(diag: Column, index: Column) -> Column:
            lower, current, upper = (
                get("reached", index + step) for step in (-1, 0, 1)
            )
            return extend_match(greatest(lower, current + 1, upper + 1), diag)

        diagonals = sequence(lit(-max_edits), lit(max_edits))
        initial = transform(
            diagonals, lambda diag: extend_match(when(diag == 0, 0), diag)
        )
        pairs = pairs.withColumn("reached", initial)
        for _ in range(max_edits):
            pairs = pairs.withColumn("reached", transform(diagonals, advance_diagonal))
        n_aligned = get("reached", array_size("earliest") - length + max_edits)
        return pairs.select("line_id", n_aligned.eqNullSafe(length).alias("is_close"))


_Unit = _CharacterUnit | _WordUnit


def _is_blank(line: Column) -> Column:
    return btrim(line, lit(" \t\r\f\v")) == ""


def _distinct_lines(lines: DataFrame, units: list[_Unit]) -> DataFrame:
    """Return the first position of each distinct line, with an id that increases in corpus order.

    The result has one column of segment keys per unit.
    """
    for unit in units:
        lines = (
            lines.withColumn("units", unit.of(col("line")))
            .withColumn("length", unit.length(col("units")))
            .withColumn(
                unit.name, when(col("length") >= unit.fewest, _segment_keys(unit))
            )
        )
    position = struct("document", "line_no", *[unit.name for unit in units])
    digests = lines.select(
        unhex(sha2("line", 224)).alias("digest"), position.alias("place")
    )
    first_seen = (
        digests.groupBy("digest").agg(F.min("place").alias("place")).select("place.*")
    )
    ordered = first_seen.orderBy(
        "document.is_last", "document.id", "document.hash", "line_no"
    )
    return ordered.withColumn("line_id", monotonically_increasing_id())


def _segment_keys(unit: _Unit) -> Column:
    """Build blocking keys such that any two lines within the edit threshold share at least one.

    If the shorter line is split into ``max_edits + 1`` segments, at least one is unedited. Its
    shift in the longer line is bounded by the number of edits before and after it (Li et al.,
    "Pass-Join", 2011). Each line emits keys for every possible length of the shorter line.
    """
    n_segments, keys = unit.max_edits + 1, []
    for length_diff in range(n_segments):
        shorter_length = col("length").cast("long") - length_diff
        for segment in range(n_segments):
            start = floor(shorter_length * segment / n_segments).cast("int")
            end = floor(shorter_length * (segment + 1) / n_segments).cast("int")
            edits_after = unit.max_edits - segment
            for shift in range(
                max(-segment, length_diff - edits_after),
                min(segment, length_diff + edits_after) + 1,
            ):
                content = unit.part(col("units"), start + shift, end - start)
                keys.append(xxhash64(shorter_length, lit(segment), content))
    return array_distinct(array(*keys))


def _find_candidate_lines(
    distinct_lines: DataFrame, lines: DataFrame, units: list[_Unit], store: Store
) -> DataFrame:
    """Return the id, text and matching ``units`` of each line that shares a segment with another."""

    def find_candidate_ids(unit: _Unit) -> DataFrame:
        keys = distinct_lines.select("line_id", explode(unit.name).alias("key"))
        shared_keys = store(
            keys.groupBy("key").count().where(col("count") > 1).select("key")
        )
        ids = store(keys.join(shared_keys, "key", "semi").select("line_id"))
        return ids.withColumn("unit", lit(unit.name))

    candidates = reduce(DataFrame.union, map(find_candidate_ids, units)).groupBy(
        "line_id"
    )
    candidates = candidates.agg(collect_set("unit").alias("units"))
    positions = distinct_lines.select("line_id", "document", "line_no").join(
        candidates, "line_id"
    )
    return (
        _lookup_lines(store(positions), lines)
        .select("line_id", "line", "units")
        .distinct()
    )


def _lookup_lines(positions: DataFrame, lines: DataFrame) -> DataFrame:
    """Join a small set of positions to all lines, prefiltered with a fixed-size Bloom filter."""
    key_hash = xxhash64("document", "line_no")
    word = pmod(key_hash, lit(_BITMAP_WORDS)).alias("word")
    bit = shiftrightunsigned(key_hash, 58).cast("int")
    bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit)).alias("bits")
    probed = lines.select("*", word).join(
        broadcast(positions.groupBy(word).agg(bits)), "word"
    )
    return probed.where(bit_get("bits", bit) == 1).join(
        positions, ["document", "line_no"]
    )


def _block_numbers(length: Column) -> Column:
    return sequence(lit(0), sqrt(length).cast("int"))


def _blocks(line: Column, unit: _Unit) -> Column:
    """Split a line into blocks at perfect-square offsets, each with the preceding prefix's hash."""
    return transform(
        _block_numbers(unit.length(line)),
        lambda block: struct(
            xxhash64(unit.part(line, lit(0), block * block)).alias("before"),
            unit.part(line, block * block, 2 * block + 1).alias("content"),
        ),
    )


def _prefix_hash(blocks: Column, length: Column, unit: _Unit) -> Column:
    """Hash the first ``length`` units of a line in O(sqrt(length)) time."""
    block = sqrt(length).cast("int")
    remainder = unit.part(blocks[block]["content"], lit(0), length - block * block)
    return xxhash64(blocks[block]["before"], remainder)


def _generate_variants(candidates: DataFrame, unit: _Unit) -> DataFrame:
    """Generate one row per line and variant, with the variant hashed into ``key``."""
    n_partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    line = col("line")
    variants = (
        candidates.withColumn("line", unit.condensed(line))
        .repartition(n_partitions, "line_id")
        .withColumns({"length": unit.length(line), "reversed": reverse(line)})
        .withColumns(
            {"heads": _blocks(line, unit), "tails": _blocks(col("reversed"), unit)}
        )
    )
    length = col("length")
    start = lit(0)
    hashes = []
    for gap_col in (f"hole_{index}" for index in range(unit.max_edits)):
        # A gap value of 2p sits before unit p; a value of 2p + 1 replaces unit p.
        variants = variants.withColumn(
            gap_col, explode(sequence(2 * start, 2 * length))
        )
        position = shiftright(gap_col, 1)
        segment_hash = xxhash64(unit.part(line, start, position - start))
        hashes.append(
            segment_hash if hashes else _prefix_hash(col("heads"), position, unit)
        )
        start = position + col(gap_col) % 2
    key = xxhash64(*hashes, _prefix_hash(col("tails"), length - start, unit))
    return variants.select("line_id", key.alias("key"))


def _find_near_duplicate_lines(candidates: DataFrame, unit: _Unit) -> DataFrame:
    """Find lines that share a variant with an earlier line; ``is_close`` flags verified matches."""
    # Filter null ids explicitly. Otherwise Spark adds the null check to only one side of the join
    # and shuffles each side separately.
    candidates = candidates.where(
        array_contains("units", unit.name) & isnotnull("line_id")
    )
    candidates = candidates.select("line_id", unit.of(col("line")).alias("line"))
    # Nearly all keys are unique, so reuse one shuffle for both sides of the join. The number of
    # lines per key is bounded by the number of ways to fill its gaps.
    variants = _generate_variants(candidates, unit).repartition("key")
    shared_keys = variants.groupBy("key").agg(
        F.min("line_id").alias("earliest_id"), F.max("line_id").alias("latest_id")
    )
    shared_keys = shared_keys.where(col("earliest_id") < col("latest_id"))
    pairs = variants.join(shared_keys.hint("shuffle_hash"), "key")
    pairs = pairs.where(col("earliest_id") < col("line_id")).select(
        "line_id", "earliest_id"
    )
    earliest = candidates.toDF("earliest_id", "earliest")
    return unit.compared(
        pairs.distinct().join(candidates, "line_id").join(earliest, "earliest_id")
    )


def _trim_prefix_and_reverse(pairs: DataFrame) -> DataFrame:
    """Strip the common leading blocks from each pair and reverse both lines.

    This preserves the edit distance and makes it cheaper to compute.
    """
    line, earliest = col("line"), col("earliest")
    offsets = transform(_block_numbers(F.length(line)), lambda block: block * block)
    prefix_length = array_max(
        F.filter(offsets, lambda n: left(line, n) == left(earliest, n))
    )
    return pairs.withColumn("common", prefix_length).select(
        "line_id",
        reverse(substr(line, col("common") + 1)).alias("line"),
        reverse(substr(earliest, col("common") + 1)).alias("earliest"),
    )


def _rebuild_documents(rows: DataFrame, text: str) -> DataFrame:
    """Rebuild each document from its blank lines and the line numbers listed in ``kept``."""
    lines = col("lines")
    kept_indices = coalesce("kept", array().cast("array<int>"))
    blank_indices = array_compact(
        transform(lines, lambda line, i: when(_is_blank(line), i))
    )
    rows = rows.withColumn("lines", split(col(ROW)[text], "\n")).withColumn(
        "blanks", blank_indices
    )
    output_lines = transform(
        sort_array(concat(kept_indices, "blanks")), lambda i: lines[i]
    )
    n_non_blank = zeroifnull(array_size(lines) - array_size("blanks"))
    rebuilt = rows.select(
        col(ROW).withField(f"`{text}`", array_join(output_lines, "\n")).alias(ROW),
        array_size(kept_indices).alias("lines_kept"),
        (n_non_blank - array_size(kept_indices)).alias("lines_removed"),
    )
    return unpack_columns(rebuilt, ["lines_kept", "lines_removed"])
